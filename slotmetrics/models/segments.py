"""Clustering of slots into segments that convert requests to revenue in a similar way."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, least, lit, log, stddev_pop, struct

from slotmetrics.functions.numbers import safe_divide
from slotmetrics.operators.facts import current_typed_facts
from slotmetrics.schemas import SUMMED_METRICS
from slotmetrics.sources.storage import materialize

RATIOS = {
    "fill_ratio": ("impressions", "requests"),
    "click_ratio": ("clicks", "impressions"),
    "click_value": ("revenue", "clicks"),
}

# A standard deviation below this is floating-point error, so the feature is treated as constant.
_STDDEV_EPSILON = 1e-12


def segment_slots(
    facts: DataFrame, num_segments: int = 5, num_runs: int = 3
) -> DataFrame:
    """Cluster slots with k-means on the standardised logarithms of their three ratios.

    Only facts whose four metrics are all positive are used. K-means can converge to a poor local optimum,
    so the lowest-cost model of ``num_runs`` seeded runs is kept.
    """
    valid_facts = (
        current_typed_facts(facts, *SUMMED_METRICS)
        .dropna()
        .filter(least(*SUMMED_METRICS) > 0)
    )
    ratios = [
        safe_divide(F.sum(numerator), F.sum(denominator)).alias(name)
        for name, (numerator, denominator) in RATIOS.items()
    ]
    slots = materialize(valid_facts.groupBy("pid").agg(*ratios))
    feature_stats = slots.agg(
        *(struct(avg(log(name)), stddev_pop(log(name))) for name in RATIOS)
    ).first()
    scaled_features = [
        (log(name) - mean) / stddev
        for name, (mean, stddev) in zip(RATIOS, feature_stats)
        if (stddev or 0) > _STDDEV_EPSILON
    ]
    if not scaled_features:
        return slots.withColumn("segment", lit(0))

    features_df = slots.withColumn("features", array_to_vector(array(*scaled_features)))
    k_means = KMeans(k=num_segments, maxIter=100, predictionCol="segment")
    models = (k_means.setSeed(seed).fit(features_df) for seed in range(num_runs))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).select("pid", *RATIOS, "segment")
