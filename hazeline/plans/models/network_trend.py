"""Estimate the network's monthly level, adjusted for bias from sensors joining and leaving.

A two-way fixed effects model, fitted by least squares, expresses each sensor's monthly mean as a month level plus a
sensor offset. Eliminating the offsets leaves one equation per month. The system is solved with matrix-free conjugate
gradients, so memory is linear rather than quadratic in the number of months.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazeline.functions.screening import is_measured
from hazeline.limits import EDGES_PER_TASK
from hazeline.operators.components import connected_components
from hazeline.plans.history.trends import monthly_means
from hazeline.sources.catalog import load
from hazeline.workspace import materialize

MatVec = Callable[[np.ndarray], np.ndarray]

_TOLERANCE = 1e-13
_MAX_ITERATIONS_PER_MONTH = 10


def adjusted_trend(readings: DataFrame) -> DataFrame:
    """Return the sensor count, unadjusted mean of sensor means, and adjusted mean for each month."""
    sensor_window = Window.partitionBy("sensor_id")
    observations = materialize(
        monthly_means(readings.filter(is_measured())).withColumns(
            {
                "key": F.unix_seconds("month"),
                "first_key": F.unix_seconds(F.min("month").over(sensor_window)),
                "share": 1 / F.count("*").over(sensor_window),
                "excess": F.col("avg_value") - F.avg("avg_value").over(sensor_window),
            }
        )
    )
    monthly = observations.groupBy("key").agg(
        F.count("*").alias("sensors"),
        F.avg("avg_value").alias("raw_mean"),
        F.sum("excess").alias("excess"),
        F.sum("share").alias("share"),
        F.sum(F.col("share") * F.col("avg_value")).alias("shared_value"),
    )
    edges = observations.select("first_key", "key").distinct().toDF("a", "b")
    components = connected_components(edges).toDF("key", "group")
    monthly_table = monthly.join(components, "key").toArrow().sort_by("key")
    month_keys, demeaned_sums, weights, weighted_sums = (
        monthly_table[name].to_numpy()
        for name in ("key", "excess", "share", "shared_value")
    )
    component_ids = np.unique(monthly_table["group"].to_numpy(), return_inverse=True)[1]

    levels = _conjugate_gradients(
        _normal_equations(observations, month_keys), demeaned_sums, component_ids
    )
    # Levels are identified only up to a constant per connected component; choose it so the sensor offsets sum to zero.
    levels += (
        np.bincount(component_ids, weighted_sums - weights * levels)
        / np.bincount(component_ids, weights)
    )[component_ids]
    adjusted = readings.sparkSession.createDataFrame(
        monthly_table.append_column("adjusted_mean", pa.array(levels))
    )
    return adjusted.select(
        F.timestamp_seconds("key").alias("month"),
        "sensors",
        "raw_mean",
        "adjusted_mean",
    )


def _normal_equations(observations: DataFrame, month_keys: np.ndarray) -> MatVec:
    """Return a function that computes the matrix-vector product for the normal equations.

    Each month's entry is its level minus a sensor's mean level, summed over that month's sensors. Sensors with the
    same reporting pattern (set of months) are grouped. If the patterns fit in one task, they are collected to the
    driver once; otherwise each product is a distributed pass over them.
    """
    sensor_months = observations.groupBy("sensor_id").agg(
        F.sort_array(F.collect_list("key")).alias("months")
    )
    patterns = materialize(sensor_months.groupBy("months").count())

    def local_matvec(
        batches: Iterator[pa.RecordBatch], levels: np.ndarray
    ) -> np.ndarray:
        total = np.zeros(len(month_keys))
        for batch in batches:
            pattern_idx = batch["months"].value_parent_indices().to_numpy()
            month_idx = np.searchsorted(
                month_keys, batch["months"].flatten().to_numpy()
            )
            means = np.bincount(pattern_idx, levels[month_idx]) / np.bincount(
                pattern_idx
            )
            weighted_deviations = (levels[month_idx] - means[pattern_idx]) * batch[
                "count"
            ].to_numpy()[pattern_idx]
            total += np.bincount(month_idx, weighted_deviations, len(month_keys))
        return total

    def distributed_matvec(levels: np.ndarray) -> np.ndarray:
        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield pa.record_batch(
                {
                    "month": np.arange(len(month_keys)),
                    "part": local_matvec(batches, levels),
                }
            )

        totals = (
            patterns.mapInArrow(compute_partial_sums, "month bigint, part double")
            .groupBy("month")
            .agg(F.sum("part"))
        )
        return totals.toArrow().sort_by("month").column(1).to_numpy()

    if (patterns.agg(F.sum(F.size("months"))).first()[0] or 0) > EDGES_PER_TASK.of(
        patterns
    ):
        return distributed_matvec
    collected_batches = patterns.toArrow().to_batches()
    return lambda levels: local_matvec(collected_batches, levels)


def _conjugate_gradients(
    matvec: MatVec, rhs: np.ndarray, component_ids: np.ndarray
) -> np.ndarray:
    """Solve ``matvec(levels) == rhs``, projecting out the null space (one constant per connected component)."""

    def demean(values: np.ndarray) -> np.ndarray:
        return (
            values
            - (np.bincount(component_ids, values) / np.bincount(component_ids))[
                component_ids
            ]
        )

    levels, residual = np.zeros(len(rhs)), demean(rhs)
    direction = residual
    squared_norm = residual @ residual
    threshold = _TOLERANCE**2 * max(squared_norm, 1)
    for _ in range(_MAX_ITERATIONS_PER_MONTH * (len(rhs) + 1)):
        if squared_norm <= threshold:
            return levels
        product = matvec(direction)
        step_size = squared_norm / (direction @ product)
        levels = levels + step_size * direction
        residual = demean(residual - step_size * product)
        direction = residual + (residual @ residual) / squared_norm * direction
        squared_norm = residual @ residual
    raise ArithmeticError("the monthly levels did not converge")


def network_adjusted_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the network-wide monthly mean, both unadjusted and adjusted for which sensors were reporting.

    Adding sensors in a polluted area raises the unadjusted mean even if air quality is unchanged.
    """
    return adjusted_trend(load(spark, data_dir, "readings"))
