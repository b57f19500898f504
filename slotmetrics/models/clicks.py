"""Anomaly scoring for click patterns that may indicate invalid traffic."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log1p,
    percentile,
    percentile_approx,
    sqrt,
    when,
)

from slotmetrics.functions.numbers import safe_divide
from slotmetrics.operators.facts import current_typed_facts
from slotmetrics.operators.joins import join_lookup
from slotmetrics.sources.storage import materialize

QUARTILES = [0.25, 0.5, 0.75]
# Daily peer quartiles have a relative rank error of up to 1 / accuracy, which keeps the quantile sketches small.
PERCENTILE_ACCURACY = 500
# Interquartile range of a normal distribution, in standard deviations.
IQR_PER_STDDEV = 1.349
# Floor on the standard deviation of a log click ratio, so that very stable slots are not flagged for tiny changes.
MIN_STDDEV = 0.05
# On days when fewer slots have enough history, a slot is scored against its own history only.
MIN_PEERS = 5
ANOMALY_THRESHOLD = 5.0


def score_click_anomalies(
    facts: DataFrame, min_history_days: int = 7, min_peers: int = MIN_PEERS
) -> DataFrame:
    """Score each current fact by how far its clicks per impression exceed the baseline, on a log scale.

    A day's ``rise`` is its deviation from the slot's median. ``own_z`` is a robust z-score against the slot's own
    spread, and ``peer_z`` against the deviations of all slots on that day. ``score`` is the lower of the two, so
    neither a volatile slot nor a market-wide spike is flagged. A slot with insufficient history has only ``peer_z``,
    which then compares the ratio itself with those of its peers. Rows without valid counts score 0.
    """
    slot_scores = materialize(
        _score_against_slot_history(_compute_click_ratios(facts), min_history_days)
    )
    quartiles = [
        percentile_approx(col_name, QUARTILES, PERCENTILE_ACCURACY).alias(
            f"peer_{col_name}"
        )
        for col_name in ("rise", "value")
    ]
    peer_stats = slot_scores.groupBy("day").agg(
        *quartiles, count("rise").alias("peers")
    )

    def score_against_peers(col_name: str) -> Column:
        q1, median, q3 = (col(f"peer_{col_name}")[index] for index in range(3))
        return _z_score(col(col_name) - median, q3 - q1)

    peer_z = when(
        col("peers") >= min_peers,
        coalesce(score_against_peers("rise"), score_against_peers("value")),
    )
    return (
        join_lookup(slot_scores, peer_stats, ["day"])
        .select(
            "pid",
            "day",
            "click_ratio",
            "usual_click_ratio",
            "own_z",
            peer_z.alias("peer_z"),
        )
        .withColumn("score", greatest(least("own_z", "peer_z"), lit(0.0)))
        .withColumn("is_suspect", col("score") >= ANOMALY_THRESHOLD)
    )


def _compute_click_ratios(facts: DataFrame) -> DataFrame:
    """Compute each click ratio, its smoothed log (``value``), and that log's Poisson standard error (``chance``)."""
    has_valid_counts = (col("clicks") >= 0) & (col("impressions") >= 0)
    return current_typed_facts(facts, "impressions", "clicks").select(
        "pid",
        "day",
        safe_divide(col("clicks"), col("impressions")).alias("click_ratio"),
        when(has_valid_counts, log1p("clicks") - log1p("impressions")).alias("value"),
        when(has_valid_counts, 1 / sqrt(greatest("clicks", lit(0.1)))).alias("chance"),
    )


def _score_against_slot_history(ratios: DataFrame, min_history_days: int) -> DataFrame:
    """Add each day's ``rise`` and ``own_z``, and the slot's baseline ratio. All are null if history is too short."""
    slot_window = Window.partitionBy("pid")
    has_history = count("value").over(slot_window) >= min_history_days
    quartiles = when(has_history, percentile("value", QUARTILES).over(slot_window))
    q1, median, q3 = (col("quartiles")[index] for index in range(3))
    return (
        ratios.withColumn("quartiles", quartiles)
        .withColumn("rise", col("value") - median)
        .withColumns(
            {"usual_click_ratio": exp(median), "own_z": _z_score(col("rise"), q3 - q1)}
        )
        .drop("quartiles")
    )


def _z_score(deviation: Column, iqr: Column) -> Column:
    return deviation / greatest(iqr / IQR_PER_STDDEV, "chance", lit(MIN_STDDEV))
