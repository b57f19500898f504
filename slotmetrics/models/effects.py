"""Two-way fixed effects model that decomposes revenue into slot levels and day factors by least squares on logs.

Given the day effects, each slot effect is a simple mean. Substituting it back leaves one equation per day, which
the conjugate gradient method solves in a few iterations, even when slots overlap so little that alternating between
slot and day means would take thousands. Each iteration is one Spark aggregation; only vectors with one entry per
calendar day are collected to the driver.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    collect_list,
    count,
    exp,
    explode,
    log,
    sort_array,
    transform,
    unix_date,
)

from slotmetrics.functions.arrays import array_mean, constant_array
from slotmetrics.operators.facts import current_typed_facts
from slotmetrics.sources.storage import materialize

# The fit has converged once every day's mean residual is below this in absolute value.
TOLERANCE = 1e-7


def fit_slot_and_day_effects(facts: DataFrame) -> DataFrame:
    """Return ``slot_level``, ``day_factor`` and their product for each current fact with positive revenue."""
    slot_window = Window.partitionBy("pid")
    observations = materialize(
        current_typed_facts(facts, "revenue")
        .filter(col("revenue") > 0)
        .select(
            "pid",
            "day",
            "revenue",
            (log("revenue") - avg(log("revenue")).over(slot_window)).alias("deviation"),
        )
    )
    daily_stats = sorted(
        observations.groupBy(unix_date("day"))
        .agg(count("*"), F.sum("deviation"))
        .collect()
    )
    epoch_days, slot_counts, deviation_sums = (
        np.array(daily_stats, dtype=float).reshape(-1, 3).T
    )
    day_index = (
        array_position(
            constant_array(epoch_days.astype(int), "int"), unix_date("day")
        ).cast("int")
        - 1
    )

    # Slots that report on the same days contribute identical terms, so collapse them into one row with a count.
    day_patterns = observations.groupBy("pid").agg(
        sort_array(collect_list(day_index)).alias("days")
    )
    day_patterns = materialize(
        day_patterns.groupBy("days").agg(count("*").alias("slots"))
    )

    effects = _solve_conjugate_gradient(
        lambda x: slot_counts * x - _sum_slot_means_by_day(day_patterns, x),
        deviation_sums,
        slot_counts,
    )
    effects -= slot_counts @ effects / max(slot_counts.sum(), 1)

    day_effect = constant_array(effects, "double")[day_index]
    return (
        observations.select("pid", "day", "revenue")
        .withColumn(
            "slot_level", exp(avg(log("revenue") - day_effect).over(slot_window))
        )
        .withColumn("day_factor", exp(day_effect))
        .withColumn("expected_revenue", col("slot_level") * col("day_factor"))
    )


def _sum_slot_means_by_day(
    day_patterns: DataFrame, day_effects: np.ndarray
) -> np.ndarray:
    """For each day, sum the mean day effect of every slot that reports on that day."""
    effect_lookup = constant_array(day_effects, "double")
    weighted_mean = array_mean(transform("days", lambda day: effect_lookup[day])) * col(
        "slots"
    )
    per_day = (
        day_patterns.withColumn("absorbed", weighted_mean)
        .withColumn("day", explode("days"))
        .groupBy("day")
    )
    return np.array([total for _, total in sorted(per_day.sum("absorbed").collect())])


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    preconditioner: np.ndarray,
) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` by conjugate gradients with a diagonal ``preconditioner``."""
    solution, residual = np.zeros_like(rhs), rhs
    direction = scaled_residual = residual / preconditioner
    for _ in range(10 * len(rhs) + 1):
        if np.abs(scaled_residual).max(initial=0) < TOLERANCE:
            return solution
        matvec_direction = matvec(direction)
        rho = residual @ scaled_residual
        step_size = rho / (direction @ matvec_direction)
        solution = solution + step_size * direction
        residual = residual - step_size * matvec_direction
        scaled_residual = residual / preconditioner
        direction = scaled_residual + (residual @ scaled_residual) / rho * direction
    raise ArithmeticError("the day effects did not converge")
