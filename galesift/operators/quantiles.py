"""Exact per-group quantiles, computed without shuffling all of a large group's values to one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from galesift.operators.layout import PartitionLayout
from galesift.operators.relational import look_up
from galesift.session import materialize

SKETCH_ACCURACY = 10_000


def interpolated_quantile(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    q: float,
    layout: PartitionLayout,
) -> DataFrame:
    """Return ``n_values`` and the linearly interpolated ``quantile`` at probability ``q`` for each group."""
    position = (F.col("n_values") - 1) * q
    ranks = {"low": F.floor(position) + 1, "high": F.ceil(position) + 1}
    quantile = F.col("low") + (position - F.floor(position)) * (
        F.col("high") - F.col("low")
    )
    return _values_at_ranks(df, keys, value_col, q, ranks, layout).select(
        *keys, "n_values", quantile.alias("quantile")
    )


def nearest_rank_percentile(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percent: int,
    layout: PartitionLayout,
) -> DataFrame:
    """Return ``n_values`` and ``quantile`` per group: the smallest value with at least ``percent``% at or below it."""
    rank = F.expr(f"({percent} * n_values + 99) DIV 100")
    return _values_at_ranks(
        df, keys, value_col, percent / 100, {"quantile": rank}, layout
    )


def _values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    q: float,
    ranks: Mapping[str, Column],
    layout: PartitionLayout,
) -> DataFrame:
    """Return each group's values at the given ranks, ignoring nulls. The ranks must be adjacent to quantile ``q``."""
    values = df.select(*keys, F.col(value_col).alias("value")).where(
        "value IS NOT NULL"
    )
    if layout.split:
        values = _clamp_to_quantile_bounds(values, keys, q)
    window = Window.partitionBy(*keys)
    value_counts = values.groupBy(*keys, "value").agg(F.count("*").alias("n"))
    ranked = value_counts.withColumns(
        {
            "reached": F.sum("n").over(window.orderBy("value")),
            "n_values": F.sum("n").over(window),
        }
    )
    agg_exprs = [
        F.min(F.when(F.col("reached") >= rank, F.col("value"))).alias(name)
        for name, rank in ranks.items()
    ]
    return ranked.groupBy(*keys, "n_values").agg(*agg_exprs)


def _clamp_to_quantile_bounds(
    df: DataFrame, keys: Sequence[str], q: float
) -> DataFrame:
    """Clamp the values of large groups to a narrow range guaranteed to contain the target ranks.

    The sketch's rank error is at most ``1 / SKETCH_ACCURACY``. Clamping preserves the ranks inside the
    range, and all other values collapse to the two bounds before the shuffle.
    """
    margin = 3 / SKETCH_ACCURACY
    bounds = F.percentile_approx(
        "value", [max(q - margin, 0.0), min(q + margin, 1.0)], SKETCH_ACCURACY
    )
    group_stats = df.groupBy(*keys).agg(F.count("*").alias("n"), bounds.alias("edges"))
    large_groups = materialize(group_stats.where(F.col("n") >= SKETCH_ACCURACY))
    clamped = F.least(F.greatest("value", F.col("edges")[0]), F.col("edges")[1])
    return look_up(df, large_groups, keys, "left", large_groups.count()).select(
        *keys, clamped.alias("value")
    )
