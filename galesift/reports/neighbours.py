"""Validate a park's output against nearby parks, which see similar wind. Useful when weather data is missing."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from galesift.fleet import Fleet
from galesift.functions.numeric import is_finite, round_aggregate
from galesift.operators.detectors import aggregate_accepted_hours
from galesift.session import materialize

# Cell sizes in degrees of progressively coarser square grids, from about 0.1 m up to a single global cell.
GRID_CELL_SIZES = [2.0**exponent for exponent in range(-20, 11)] + [math.inf]


def find_nearest_parks(sites: DataFrame, k: int) -> DataFrame:
    """Return ``park_id, neighbour_id`` for each site's ``k`` nearest neighbours.

    Distance is Euclidean in degrees, and ties are broken by lowest id.

    Each site uses the finest grid in which its cell contains ``k`` other sites. Those lie within one cell diagonal,
    so only cells up to two steps away need to be searched. This keeps the candidates per site few in both dense and
    sparse regions. Among sites with identical coordinates, only the ``k + 1`` lowest ids are candidates.
    """
    cell_key = ["side", "row", "column"]

    def explode_grid_cells(df: DataFrame) -> DataFrame:
        exploded = df.select(
            "park_id", "lat", "lon", F.explode(F.lit(GRID_CELL_SIZES)).alias("side")
        )
        return exploded.selectExpr(
            "*", "rint(lat / side) AS row", "rint(lon / side) AS column"
        )

    colocated_rank = F.row_number().over(
        Window.partitionBy("lat", "lon").orderBy("park_id")
    )
    candidates = explode_grid_cells(
        sites.withColumn("place", colocated_rank).where(F.col("place") <= k + 1)
    )
    eligible_cells = (
        candidates.groupBy(*cell_key)
        .count()
        .where((F.col("count") > k) | (F.col("side") == math.inf))
    )
    site_grids = (
        explode_grid_cells(sites)
        .join(eligible_cells, cell_key)
        .groupBy("park_id", "lat", "lon")
        .agg(F.min("side").alias("side"))
    )
    search_cells = site_grids.selectExpr(
        "*", "explode(sequence(-2, 2)) AS up", "explode(sequence(-2, 2)) AS across"
    ).selectExpr(
        "park_id",
        "lat",
        "lon",
        "side",
        "rint(lat / side) + up AS row",
        "rint(lon / side) + across AS column",
    )
    neighbours = candidates.toDF(
        "neighbour_id", "neighbour_lat", "neighbour_lon", *cell_key
    )
    pairs = (
        search_cells.distinct()
        .join(neighbours, cell_key)
        .where("park_id != neighbour_id")
    )
    distance = round_aggregate(
        F.expr("sqrt(pow(lat - neighbour_lat, 2) + pow(lon - neighbour_lon, 2))")
    )
    distance_rank = F.row_number().over(
        Window.partitionBy("park_id").orderBy(distance, "neighbour_id")
    )
    return (
        pairs.withColumn("place", distance_rank)
        .where(F.col("place") <= k)
        .select("park_id", "neighbour_id")
    )


def compare_load_with_neighbours(
    fleet: Fleet, k: int = 10, min_neighbours: int = 3, tolerance: float = 0.3
) -> DataFrame:
    """Compare each park's hourly ``load_factor`` with the median of its ``k`` nearest neighbours for that hour.

    The load factor is accepted power divided by capacity, for parks with coordinates and a positive capacity.
    ``verdict`` is LOW or HIGH if the deviation exceeds ``tolerance`` and OK otherwise, or UNCHECKED if fewer than
    ``min_neighbours`` neighbours have data for the hour.
    """
    is_valid = (
        is_finite("lat")
        & is_finite("lon")
        & is_finite("capacity_mw")
        & (F.col("capacity_mw") > 0)
    )
    valid_parks = fleet.parks.where(is_valid)
    load_factor = (round_aggregate("mw") / F.col("capacity_mw")).alias("load_factor")
    hours = fleet.by_part(
        lambda part: part.with_capacity(
            aggregate_accepted_hours(part.among(valid_parks))
        )
    )
    loads = materialize(hours.select("park_id", "hour_ts", load_factor))
    hour_counts = loads.groupBy("park_id").agg(F.count("*").alias("n_hours"))
    sites = materialize(
        valid_parks.select("park_id", "lat", "lon").join(hour_counts, "park_id")
    )

    nearest = (
        find_nearest_parks(sites, k)
        .groupBy("park_id")
        .agg(F.collect_list("neighbour_id").alias("neighbours"))
    )
    partitioned_loads = _repartition_by_hour(
        loads.join(nearest, "park_id", "left"), sites, k + 1, fleet
    )
    n_neighbours = F.count("their_load")
    compared = (
        _with_neighbour_loads(partitioned_loads)
        .groupBy("park_id", "hour_ts", "load_factor")
        .agg(
            n_neighbours.alias("n_neighbours"),
            F.when(n_neighbours >= min_neighbours, F.median("their_load")).alias(
                "neighbour_load"
            ),
        )
    )
    diff = F.col("load_factor") - F.col("neighbour_load")
    verdict = (
        F.when(diff.isNull(), "UNCHECKED")
        .when(diff < -tolerance, "LOW")
        .when(diff > tolerance, "HIGH")
    )
    return compared.withColumn("verdict", verdict.otherwise("OK"))


def _repartition_by_hour(
    loads: DataFrame, sites: DataFrame, fanout: int, fleet: Fleet
) -> DataFrame:
    """Repartition ``loads`` by hour, sizing partitions for each row to explode into ``fanout`` rows.

    Parks are compared within an hour, so the exploded rows need no shuffle. If there are so many sites that one hour
    might not fit in a task, ``loads`` is returned unchanged and Spark shuffles the exploded rows by park and hour.
    """
    n_sites, n_loads = sites.selectExpr("count(*)", "nvl(sum(n_hours), 0)").collect()[0]
    if n_sites * fanout > fleet.settings.max_task_rows:
        return loads
    n_partitions = max(
        math.ceil(n_loads * fanout / fleet.layout.task_rows), fleet.layout.n_tasks or 1
    )
    return loads.repartition(n_partitions, "hour_ts")


def _with_neighbour_loads(loads: DataFrame) -> DataFrame:
    """Explode each row into one per neighbour with data for that hour (``their_load``), plus one with a null load.

    Uses a window because it can reuse the partitioning by hour; a join on park and hour would shuffle again.
    """
    lookup_ids = F.array_append(F.coalesce("neighbours", F.array()), F.col("park_id"))
    is_self = F.col("asked_id") == F.col("park_id")
    matched_loads = F.collect_list(F.when(is_self, F.col("load_factor"))).over(
        Window.partitionBy("asked_id", "hour_ts")
    )
    return (
        loads.select(
            "park_id", "hour_ts", "load_factor", F.explode(lookup_ids).alias("asked_id")
        )
        .withColumn("answers", matched_loads)
        .withColumn("their_load", F.explode_outer(F.when(~is_self, F.col("answers"))))
        .where(is_self | F.isnotnull("their_load"))
        .drop("asked_id", "answers")
    )
