"""Stratified sampling of training data, with a hard limit on sample size regardless of corpus size."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from galesift.session import materialize

# Rows are hashed to sampling levels. Raising the minimum level by this amount halves the expected sample size.
LEVELS_PER_HALVING = 16


@dataclass(frozen=True)
class StratifiedSample:
    """The sampled ``rows`` and the row count of each label before sampling (``totals``), in ascending label order."""

    rows: DataFrame
    totals: dict


def sample_per_label(
    df: DataFrame, max_per_label: int, max_labels: int
) -> StratifiedSample:
    """Sample at most ``max_per_label`` rows for each non-null ``label``.

    Labels within the limit keep all their rows; larger ones are downsampled to nearly the limit. Rows are selected by
    a hash of ``id``, so the sample does not depend on partitioning. One aggregation finds each label's threshold,
    and the input rows are not shuffled. Rows with the same id are included or excluded together.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64("id"), 11) + 1) / float(1 << 53)
    rows_with_level = df.where(F.isnotnull("label")).withColumn(
        "level", F.floor(-LEVELS_PER_HALVING * F.log2(uniform))
    )
    level_window = Window.partitionBy("label").orderBy(F.desc("level"))
    thresholds = materialize(
        rows_with_level.groupBy("label", "level")
        .count()
        .withColumn("fits", F.sum("count").over(level_window) <= max_per_label)
        .groupBy("label")
        .agg(
            F.min(F.when(F.col("fits"), F.col("level"))).alias("lowest"),
            F.sum("count").alias("total"),
        )
    )
    totals = dict(
        thresholds.select("label", "total")
        .orderBy("label")
        .limit(max_labels + 1)
        .collect()
    )
    if len(totals) > max_labels:
        raise ValueError(f"there are more than {max_labels} distinct labels")
    sampled = rows_with_level.join(F.broadcast(thresholds), "label").where(
        "level >= lowest"
    )
    return StratifiedSample(sampled.select(*df.columns), totals)
