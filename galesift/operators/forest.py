"""Per-park Isolation Forest fitting and scoring.

Each tree samples by position from all of the park's complete rows in time order, so a forest depends
only on those rows and the seed. A park that fits in one task is fitted, scored and thresholded in one
step. For a larger park, only the sampled rows are shuffled to one task for fitting. It is scored in
parallel slices, and its threshold comes from a distributed exact quantile. Both paths give the same results.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from galesift.functions.numeric import null_to_false, is_finite
from galesift.operators.layout import PartitionLayout, row_weight
from galesift.operators.quantiles import interpolated_quantile
from galesift.operators.relational import union_all
from galesift.operators.trees import (
    LEAF,
    IsolationForest,
    draw_samples,
    grow_forest,
    grow_forest_from_samples,
    compute_anomaly_scores,
)
from galesift.session import materialize
from galesift.settings import ForestSpec

TREE_SCHEMA = "tree_no INT, n_sample INT, nodes ARRAY<STRUCT<node_no: INT, feature: STRING, split_value: DOUBLE, n_rows: INT>>"

# Target number of tree nodes per scoring task, assuming every forest reaches its maximum size.
NODES_PER_TASK = 4_000_000


def fit_and_flag(
    df: DataFrame, spec: ForestSpec, contamination: float, layout: PartitionLayout
) -> DataFrame:
    """Fit a forest per park, and add ``score``, ``threshold`` and ``forest_flag`` to each row.

    Rows with a missing feature, and parks with too few complete rows, get null scores and are not flagged.
    """
    df, has_large_parks = _check_park_sizes(df, layout)
    if has_large_parks:
        _, scored = _fit_large_parks(df, spec, layout)
        return with_forest_flag(
            layout.attach(scored, thresholds(scored, contamination, layout))
        )

    def fit_and_score(park: pa.Table) -> pa.Table:
        scored = _with_scores(park, _fit_park(park, spec), spec)
        return _with_threshold(scored, scored, contamination)

    return with_forest_flag(
        _apply_per_park(
            df,
            fit_and_score,
            _extend_schema(df, "score DOUBLE, threshold DOUBLE"),
            layout,
        )
    )


def fit_and_flag_per_seed(
    df: DataFrame,
    spec: ForestSpec,
    seeds: Sequence[int],
    contamination: float,
    layout: PartitionLayout,
) -> DataFrame:
    """Run `fit_and_flag` once per seed.

    Returns each scored row's park and timestamp, with ``score_<k>, flag_<k>`` for the k-th seed.
    A park that fits in one task is shuffled only once for all of its forests.
    """
    key_columns = ["park_id", spec.time]
    specs = [replace(spec, seed=seed) for seed in seeds]
    df, has_large_parks = _check_park_sizes(
        df.select(*key_columns, *spec.features), layout
    )

    def score_per_seed(park: pa.Table) -> pa.Table:
        columns = {name: park[name] for name in key_columns}
        for i, seed_spec in enumerate(specs):
            scored = _with_scores(park, _fit_park(park, seed_spec), seed_spec)
            threshold = _with_threshold(scored, scored, contamination)["threshold"]
            columns |= {
                f"score_{i}": scored["score"],
                f"flag_{i}": pc.greater(scored["score"], threshold),
            }
        return pa.table(columns)

    if has_large_parks:
        results = (
            fit_and_flag(df, seed_spec, contamination, layout) for seed_spec in specs
        )
        unioned = union_all(
            result.selectExpr(
                *key_columns, f"score AS score_{i}", f"forest_flag AS flag_{i}"
            )
            for i, result in enumerate(results)
        )
        flagged = unioned.groupBy(*key_columns).agg(
            *[F.max(name).alias(name) for name in unioned.drop(*key_columns).columns]
        )
    else:
        seed_columns_ddl = ", ".join(
            f"score_{i} DOUBLE, flag_{i} BOOLEAN" for i in range(len(specs))
        )
        flagged = _apply_per_park(
            df,
            score_per_seed,
            _extend_schema(df.select(*key_columns), seed_columns_ddl),
            layout,
        )
    return flagged.where("score_0 IS NOT NULL")


def fit_forests(
    df: DataFrame, spec: ForestSpec, contamination: float, layout: PartitionLayout
) -> DataFrame:
    """Return the forests of `fit_and_flag`: one row per park and tree, with its nodes and the park's ``threshold``."""
    df, has_large_parks = _check_park_sizes(
        df.select("park_id", spec.time, *spec.features), layout
    )
    if has_large_parks:
        trees, scored = _fit_large_parks(df, spec, layout)
        return layout.attach(trees, thresholds(scored, contamination, layout))

    def fit_trees(park: pa.Table) -> pa.Table:
        trees = _fit_park(park, spec)
        if trees is None:
            return pa.table({})
        return _with_threshold(
            _trees_to_rows(park["park_id"][0], trees, spec),
            _with_scores(park, trees, spec),
            contamination,
        )

    return _apply_per_park(
        df,
        fit_trees,
        _extend_schema(df.select("park_id"), f"{TREE_SCHEMA}, threshold DOUBLE"),
        layout,
    )


def score(
    df: DataFrame, trees: DataFrame, spec: ForestSpec, layout: PartitionLayout
) -> DataFrame:
    """Add each row's ``score`` using its park's ``trees``, or null if there are no trees or a feature is missing.

    Each park's rows are hashed into task-sized slices, and the trees are replicated to every slice. ``df``
    is read twice and should be stored or materialized. A forest is often larger than the data it scores,
    so the number of tasks also scales with forest size.
    """
    if layout.n_tasks and layout.n_parks:
        n_nodes = layout.n_parks * spec.trees * 2 * spec.sample_rows
        layout = replace(
            layout, n_tasks=max(layout.n_tasks, math.ceil(n_nodes / NODES_PER_TASK))
        )
    input_columns = df.columns
    slice_counts = df.groupBy("park_id").agg(
        F.ceil(F.sum(row_weight(df)) / layout.task_rows).alias("_slices")
    )
    sliced = layout.attach(df, slice_counts).select(
        *input_columns, F.pmod(F.xxhash64(spec.time), "_slices").alias("_slice")
    )
    slice_expr = "explode(sequence(0, _slices - 1)) AS _slice"
    replicated_trees = layout.attach(trees, slice_counts, "inner").selectExpr(
        "park_id", "n_sample", "nodes", slice_expr
    )

    def group_by_slice(side: DataFrame) -> GroupedData:
        # Both sides share lineage, so the cogroup needs fresh column references to avoid ambiguity.
        return (
            layout.spread(side, "park_id", "_slice")
            .toDF(*side.columns)
            .groupBy("park_id", "_slice")
        )

    def score_slice(slice_rows: pa.Table, tree_rows: pa.Table) -> pa.Table:
        return _with_scores(
            slice_rows.select(input_columns),
            _trees_from_rows(tree_rows, spec) if len(tree_rows) else None,
            spec,
        )

    return (
        group_by_slice(sliced)
        .cogroup(group_by_slice(replicated_trees))
        .applyInArrow(score_slice, _extend_schema(df, "score DOUBLE"))
    )


def thresholds(
    scored: DataFrame, contamination: float, layout: PartitionLayout
) -> DataFrame:
    """Compute each park's ``threshold`` as the ``1 - contamination`` quantile of its scores."""
    quantiles = interpolated_quantile(
        scored, ["park_id"], "score", 1 - contamination, layout
    )
    return quantiles.select("park_id", F.col("quantile").alias("threshold"))


def with_forest_flag(scored: DataFrame) -> DataFrame:
    return scored.withColumn(
        "forest_flag", null_to_false(F.col("score") > F.col("threshold"))
    )


def _check_park_sizes(df: DataFrame, layout: PartitionLayout) -> tuple[DataFrame, bool]:
    """Return the DataFrame and whether any park in it is too large for one task.

    A split layout is rechecked because a park with many readings may have few hourly rows.
    """
    if not layout.split:
        return df, False
    df = materialize(df)
    park_sizes = df.groupBy("park_id").agg(F.sum(row_weight(df)).alias("size"))
    return df, not park_sizes.where(F.col("size") > layout.task_rows).isEmpty()


def _fit_large_parks(
    df: DataFrame, spec: ForestSpec, layout: PartitionLayout
) -> tuple[DataFrame, DataFrame]:
    """Fit each park's forest from its sampled rows, and return the trees and all rows with their scores."""
    complete_rows = df.select("park_id", spec.time, *spec.features)
    for name in spec.features:
        complete_rows = complete_rows.where(is_finite(name))
    park_sizes = (
        complete_rows.groupBy("park_id")
        .agg(F.count("*").alias("_n"))
        .where(F.col("_n") >= spec.min_rows)
    )

    def sample_positions(park: pa.Table) -> np.ndarray:
        return draw_samples(
            park["_n"][0].as_py(), spec.trees, spec.sample_rows, spec.seed
        )

    def build_sample_keys(park_size: pa.Table) -> pa.Table:
        positions = np.unique(sample_positions(park_size))
        return park_size.take(np.zeros_like(positions)).append_column(
            "_position", pa.array(positions)
        )

    def fit_trees(park: pa.Table) -> pa.Table:
        park = park.sort_by("_position")
        samples, _ = _extract_features(
            park.take(np.searchsorted(park["_position"], sample_positions(park))), spec
        )
        return _trees_to_rows(
            park["park_id"][0],
            grow_forest_from_samples(samples, spec.trees, spec.seed),
            spec,
        )

    sample_keys = _apply_per_park(
        park_sizes,
        build_sample_keys,
        _extend_schema(park_sizes, "_position BIGINT"),
        layout,
    )
    indexed_rows = layout.count_before(complete_rows, "_position", order=spec.time)
    sampled_rows = indexed_rows.join(
        sample_keys.hint("shuffle_hash"), ["park_id", "_position"]
    )
    trees = materialize(
        _apply_per_park(
            sampled_rows,
            fit_trees,
            _extend_schema(df.select("park_id"), TREE_SCHEMA),
            layout,
        )
    )
    return trees, materialize(score(df, trees, spec, layout))


def _apply_per_park(
    df: DataFrame,
    func: Callable[[pa.Table], pa.Table],
    schema: StructType,
    layout: PartitionLayout,
) -> DataFrame:
    return layout.spread(df, "park_id").groupBy("park_id").applyInArrow(func, schema)


def _extend_schema(df: DataFrame, columns_ddl: str) -> StructType:
    return StructType(df.schema.fields + StructType.fromDDL(columns_ddl).fields)


# The functions below run on executors.


def _extract_features(
    table: pa.Table, spec: ForestSpec
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature matrix of the complete rows, and a boolean mask that selects those rows."""
    features = np.array(
        [table[name].to_numpy() for name in spec.features], dtype=np.float64
    )
    is_complete = np.isfinite(features).all(axis=0)
    return features[:, is_complete], is_complete


def _fit_park(park: pa.Table, spec: ForestSpec) -> IsolationForest | None:
    features, is_complete = _extract_features(park, spec)
    if features.shape[1] < spec.min_rows:
        return None
    time_order = np.argsort(park[spec.time].to_numpy().view(np.int64)[is_complete])
    return grow_forest(features[:, time_order], spec.trees, spec.sample_rows, spec.seed)


def _with_scores(
    table: pa.Table, trees: IsolationForest | None, spec: ForestSpec
) -> pa.Table:
    scores = np.full(len(table), np.nan)
    if trees is not None:
        features, is_complete = _extract_features(table, spec)
        scores[is_complete] = compute_anomaly_scores(trees, features)
    return table.append_column("score", pa.array(scores, from_pandas=True))


def _with_threshold(
    table: pa.Table, scored: pa.Table, contamination: float
) -> pa.Table:
    """Add the park's score threshold, using the same arithmetic as `thresholds` for a bit-identical result."""
    scores = np.sort(scored["score"].drop_null().to_numpy())
    threshold = None
    if len(scores):
        position = (len(scores) - 1) * (1 - contamination)
        low = scores[math.floor(position)]
        high = scores[math.ceil(position)]
        threshold = low + (position - math.floor(position)) * (high - low)
    return table.append_column(
        "threshold", pa.repeat(pa.scalar(threshold, pa.float64()), len(table))
    )


def _trees_to_rows(
    park_id: pa.Scalar, trees: IsolationForest, spec: ForestSpec
) -> pa.Table:
    node_exists = trees.n_rows > 0
    feature = trees.feature[node_exists]
    fields = {
        "node_no": pa.array(np.nonzero(node_exists)[1], pa.int32()),
        "feature": pa.array(spec.features).take(
            pa.array(feature, mask=feature == LEAF)
        ),
        "split_value": pa.array(trees.split[node_exists], mask=feature == LEAF),
        "n_rows": pa.array(trees.n_rows[node_exists], pa.int32()),
    }
    offsets = pa.array(np.append(0, np.cumsum(node_exists.sum(axis=1))), pa.int32())
    return pa.table(
        {
            "park_id": pa.repeat(park_id, spec.trees),
            "tree_no": pa.array(range(spec.trees), pa.int32()),
            "n_sample": pa.repeat(pa.scalar(trees.n_sample, pa.int32()), spec.trees),
            "nodes": pa.ListArray.from_arrays(
                offsets, pa.StructArray.from_arrays(fields.values(), list(fields))
            ),
        }
    )


def _trees_from_rows(tree_rows: pa.Table, spec: ForestSpec) -> IsolationForest:
    nodes = tree_rows["nodes"].combine_chunks()
    node_no, feature, split_value, n_rows = nodes.flatten().flatten()
    node_indices = pc.list_parent_indices(nodes).to_numpy(), node_no.to_numpy()
    trees = IsolationForest.blank(len(tree_rows), tree_rows["n_sample"][0].as_py())
    trees.feature[node_indices] = (
        pc.index_in(feature, pa.array(spec.features)).fill_null(LEAF).to_numpy()
    )
    trees.split[node_indices] = split_value.fill_null(math.inf).to_numpy()
    trees.n_rows[node_indices] = n_rows.to_numpy()
    return trees
