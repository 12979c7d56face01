"""Join each park to the weather of its nearest forecast cell.

Many records share a mesh, so the nearest-neighbour search runs once per distinct mesh rather than once
per record. The resulting cell indices are joined back to the records and used to index their grid arrays.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galesift.operators.forecasts import cell_values, get_grid_columns
from galesift.session import materialize

# Target number of parks and meshes per search task, and the maximum site-cell pairs for a brute-force search.
PARKS_PER_SHARD = 10_000
MESHES_PER_SHARD = 16
DIRECT_PAIRS = 1 << 16


def park_weather(forecasts: DataFrame, parks: DataFrame) -> DataFrame:
    """Return ``ts``, ``source_file`` and the nearest cell's values per forecast record and park with coordinates."""
    forecasts = materialize(
        _with_mesh_id(
            forecasts.select("ts", "source_file", *get_grid_columns(forecasts))
        )
    )
    shards = _assign_nearest_cells(forecasts, parks).groupBy("mesh_id", "park_shard")
    assignments = shards.agg(
        F.collect_list(F.struct("park_id", "cell_pos")).alias("picks")
    )

    # Nearly all records usually share one mesh, so salt the join by timestamp to avoid skew. Repartition
    # explicitly: Spark would size partitions from the inputs, which are far smaller than the output.
    n_partitions = 2 * forecasts.sparkSession.sparkContext.defaultParallelism
    join_keys = ["mesh_id", "salt"]
    forecasts = forecasts.withColumn(
        "salt", F.pmod(F.hash("ts"), F.lit(4 * n_partitions))
    )
    salts = forecasts.groupBy("mesh_id").agg(F.collect_set("salt").alias("salts"))
    replicated = (
        assignments.join(salts, "mesh_id")
        .repartition(n_partitions)
        .selectExpr("mesh_id", "explode(salts) AS salt", "picks")
    )
    joined = (
        forecasts.repartition(n_partitions, *join_keys)
        .join(replicated.hint("merge"), join_keys)
        .select("*", F.inline("picks"))
    )
    return joined.select("park_id", "ts", "source_file", *cell_values(forecasts))


def map_parks_to_cells(forecasts: DataFrame, parks: DataFrame) -> DataFrame:
    """Return each park's assigned cells with distance and time range, to detect bad coordinates and mesh changes."""
    forecasts = materialize(_with_mesh_id(forecasts.select("ts", "lat", "lon")))
    mesh_stats = forecasts.groupBy("mesh_id").agg(
        F.count("*").alias("n"), F.min("ts").alias("first"), F.max("ts").alias("last")
    )
    by_park_cell = (
        _assign_nearest_cells(forecasts, parks)
        .join(mesh_stats, "mesh_id")
        .groupBy("park_id", "cell_lat", "cell_lon")
    )
    return by_park_cell.agg(
        F.min("distance_deg").alias("distance_deg"),
        F.sum("n").alias("n_times"),
        F.min("first").alias("first_ts"),
        F.max("last").alias("last_ts"),
    )


def find_nearest_cells(sites: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Return the index of each site's nearest cell by Euclidean distance in degrees; ties go to the first cell.

    For a cluster of sites with radius r, a cell cannot be nearest to any site if it is more than 2r farther from
    the centre than the centre's nearest cell. Recursively bisecting the sites therefore prunes most cells.
    """
    if len(sites) == 1 or len(sites) * len(cells) <= DIRECT_PAIRS:
        return _euclidean_distance(sites[:, None], cells).argmin(axis=1)
    nearest_idx = np.zeros(len(sites), int)
    for cluster in np.array_split(
        np.argsort(sites[:, np.ptp(sites, axis=0).argmax()]), 2
    ):
        centre = np.median(sites[cluster], axis=0)
        distances = _euclidean_distance(centre, cells)
        max_distance = (
            distances.min() + 2 * _euclidean_distance(centre, sites[cluster]).max()
        ) * (1 + 1e-9)
        candidates = np.flatnonzero(~(distances > max_distance))
        nearest_idx[cluster] = candidates[
            find_nearest_cells(sites[cluster], cells[candidates])
        ]
    return nearest_idx


def _euclidean_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(a[..., 0] - b[..., 0]) + np.square(a[..., 1] - b[..., 1]))


def _with_mesh_id(forecasts: DataFrame) -> DataFrame:
    """Add ``mesh_id``, a hash of the coordinates. The hash skips nulls, so they become NaN to keep their position."""
    filled_coords = [
        F.transform(name, lambda value: F.coalesce(value, F.lit(math.nan)))
        for name in ("lat", "lon")
    ]
    return forecasts.withColumn("mesh_id", F.xxhash64(*filled_coords))


def _assign_nearest_cells(forecasts: DataFrame, parks: DataFrame) -> DataFrame:
    """Find the nearest cell in each distinct mesh for every park that has both coordinates.

    Parks and meshes are hash-partitioned into shards of bounded size, with one search per pair of shards.
    """
    sites = parks.where("lat IS NOT NULL AND lon IS NOT NULL").select(
        "park_id", "lat", "lon"
    )
    meshes = materialize(
        forecasts.select("mesh_id", "lat", "lon").dropDuplicates(["mesh_id"])
    )
    n_park_shards = sites.count() // PARKS_PER_SHARD + 1
    n_mesh_shards = meshes.count() // MESHES_PER_SHARD + 1
    sites = sites.withColumn(
        "park_shard", F.pmod(F.hash("park_id"), F.lit(n_park_shards))
    )
    sites = sites.withColumn(
        "mesh_shard", F.explode(F.sequence(F.lit(0), F.lit(n_mesh_shards - 1)))
    )
    meshes = meshes.withColumn(
        "mesh_shard", F.pmod(F.hash("mesh_id"), F.lit(n_mesh_shards))
    )
    meshes = meshes.withColumn(
        "park_shard", F.explode(F.sequence(F.lit(0), F.lit(n_park_shards - 1)))
    )

    def search_shard(shard_sites: pa.Table, shard_meshes: pa.Table) -> pa.Table:
        if not len(shard_sites) or not len(shard_meshes):
            return pa.table({})
        site_coords = np.column_stack(
            [shard_sites[name].to_numpy() for name in ("lat", "lon")]
        )
        results = []
        for mesh_id, *axes in zip(
            shard_meshes["mesh_id"], shard_meshes["lat"], shard_meshes["lon"]
        ):
            cell_coords = np.column_stack(
                [axis.values.to_numpy(zero_copy_only=False) for axis in axes]
            )
            valid_idx = np.flatnonzero(np.isfinite(cell_coords).all(axis=1))
            nearest_idx = valid_idx[
                find_nearest_cells(site_coords, cell_coords[valid_idx])
            ]
            columns = {
                "park_id": shard_sites["park_id"],
                "park_shard": shard_sites["park_shard"],
                "mesh_id": pa.repeat(mesh_id, len(nearest_idx)),
                "cell_pos": pa.array(nearest_idx, pa.int32()),
                "cell_lat": cell_coords[nearest_idx, 0],
                "cell_lon": cell_coords[nearest_idx, 1],
                "distance_deg": _euclidean_distance(
                    site_coords, cell_coords[nearest_idx]
                ),
            }
            results.append(pa.table(columns))
        return pa.concat_tables(results)

    schema = (
        f"park_id {dict(parks.dtypes)['park_id']}, park_shard INT, mesh_id BIGINT, cell_pos INT, "
        "cell_lat DOUBLE, cell_lon DOUBLE, distance_deg DOUBLE"
    )
    shard_keys = ("park_shard", "mesh_shard")
    return (
        sites.groupBy(*shard_keys)
        .cogroup(meshes.groupBy(*shard_keys))
        .applyInArrow(search_shard, schema)
    )
