"""Connect all 64-bit fingerprints within a Hamming distance, using distances to reference fingerprints (pivots).

By the triangle inequality, near-duplicate fingerprints have similar distances to every pivot. A pair is therefore
pruned if its distances to any pivot differ by more than the threshold, and the exact Hamming distance is computed
only for the remaining candidates.

Pivot distances also serve as blocking keys. The bits are split into ``max_distance + 1`` bands, so a near-duplicate
pair matches exactly on at least one band. Each band has a family of pivots that differ from a common base pivot only
within that band. For the matching band, both fingerprints have the same distances to the family after subtracting
their distance to the base. These coordinates identify a cell, and only rows in the same cell are compared. Oversized
cells are split recursively with new families, so no edge is lost and no cell exceeds the size limit.
"""

from __future__ import annotations

import random
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galesift.llm.components import EDGE_SCHEMA, assign_bucket, build_star_edges
from galesift.llm.groups import GroupTable
from galesift.operators.relational import union_all
from galesift.session import materialize

FILTER_PIVOTS = 32
PIVOTS_PER_FAMILY = 8
# With more than eight bands, each has too few bits for its cells to be selective.
MAX_DISTANCE = 7


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, max_cell_rows: int = 1024
) -> DataFrame:
    """Return ``node, parent`` edges whose connected components are the clusters of near-duplicate fingerprints.

    Nodes are distinct ``fingerprint`` values. A dense cluster has far more matching pairs than members, so each task
    reduces its pairs to star graphs, which preserves connectivity exactly.
    """
    if not 0 <= max_distance <= MAX_DISTANCE or max_cell_rows < 2:
        raise ValueError(
            f"the distance must lie between 0 and {MAX_DISTANCE}, and a cell must be able to hold a pair"
        )
    cells = materialize(
        _partition_into_cells(fingerprints, max_distance, max_cell_rows)
    )

    def build_edges(bucket: pa.Table) -> pa.Table:
        return build_star_edges(
            *find_pairs_within_distance(
                bucket["cell"].to_numpy(),
                bucket["fingerprint"].to_numpy(),
                max_distance,
            )
        )

    return cells.groupBy(
        assign_bucket(F.col("cell"), cells.count(), cells)
    ).applyInArrow(build_edges, EDGE_SCHEMA)


def find_pairs_within_distance(
    cells: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fingerprint pairs in each cell whose Hamming distance is at most ``max_distance``.

    Each cell is sorted by distance to the first pivot, so a row only needs to be compared with the next few rows.
    """
    rng = random.Random("filter")
    pivots = np.array([rng.getrandbits(64) for _ in range(FILTER_PIVOTS)], np.uint64)
    bits = fingerprints.view(np.uint64)
    pivot_distances = np.stack(
        [np.bitwise_count(bits ^ pivot).view(np.int8) for pivot in pivots], axis=1
    )
    order = np.lexsort((pivot_distances[:, 0], cells))
    cells, bits, pivot_distances = cells[order], bits[order], pivot_distances[order]

    rows = np.arange(len(bits))
    pairs = [(bits[:0], bits[:0])]
    for lag in count(1):
        rows = rows[rows + lag < len(bits)]
        rows = rows[
            (cells[rows] == cells[rows + lag])
            & (
                pivot_distances[rows + lag, 0] - pivot_distances[rows, 0]
                <= max_distance
            )
        ]
        if not len(rows):
            return tuple(np.concatenate(side).view(np.int64) for side in zip(*pairs))
        candidates = rows[
            np.abs(pivot_distances[rows + lag] - pivot_distances[rows]).max(axis=1)
            <= max_distance
        ]
        matches = candidates[
            np.bitwise_count(bits[candidates] ^ bits[candidates + lag]) <= max_distance
        ]
        pairs.append((bits[matches], bits[matches + lag]))


def _partition_into_cells(
    fingerprints: DataFrame, max_distance: int, max_cell_rows: int
) -> DataFrame:
    """Assign fingerprints to cells of at most ``max_cell_rows`` rows so that each near-duplicate pair shares a cell."""
    pending = fingerprints.select("fingerprint", F.lit(0).alias("cell"))
    completed = []
    for level in count():
        assignments = pending.select(
            "fingerprint",
            F.explode(_subcell_hashes(max_distance + 1, level)).alias("cell"),
        )
        cell_sizes = assignments.groupBy("cell").agg(F.count("*").alias("members"))
        oversized_cells = GroupTable(
            cell_sizes.where(F.col("members") > max_cell_rows), ["cell"]
        )
        if not oversized_cells.n_groups:
            return union_all([*completed, assignments])
        flagged = materialize(
            oversized_cells.attach(assignments, spread_by="fingerprint")
        )
        completed.append(flagged.where(F.isnull("members")).drop("members"))
        pending = flagged.where(F.isnotnull("members"))


def _subcell_hashes(n_families: int, level: int) -> Column:
    """Return one hash per pivot family at this level, combining the row's ``cell`` with its pivot coordinates."""
    rng = random.Random(level)
    base_pivot = rng.getrandbits(64)
    bit_positions = rng.sample(range(64), 64)

    def hamming_distance(pivot: int) -> Column:
        signed_pivot = int.from_bytes(pivot.to_bytes(8), signed=True)
        return F.bit_count(F.col("fingerprint").bitwiseXOR(signed_pivot))

    def hash_subcell(family: int) -> Column:
        band_mask = sum(1 << bit for bit in bit_positions[family::n_families])
        pivots = [
            base_pivot ^ (band_mask & rng.getrandbits(64))
            for _ in range(PIVOTS_PER_FAMILY)
        ]
        return F.xxhash64(
            "cell",
            F.lit(family),
            *[
                hamming_distance(pivot) - hamming_distance(base_pivot)
                for pivot in pivots
            ],
        )

    return F.array(*map(hash_subcell, range(n_families)))
