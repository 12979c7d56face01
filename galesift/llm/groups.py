"""Join group-level aggregates back to their rows when group sizes may be heavily skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galesift.operators.relational import can_broadcast
from galesift.session import materialize

MAX_HOT_GROUPS = 20_000


class GroupTable:
    """A materialized table with one row per group, along with its total group and member counts.

    Args:
        table: the ``keys``, a ``members`` column with the group's row count, and narrow aggregate columns.
        keys: the join key columns, which must not contain nulls.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]) -> None:
        self.table = materialize(table)
        self.keys = list(keys)
        self.n_groups, self.n_members = self.table.selectExpr(
            "count(*)", "nvl(sum(members), 0)"
        ).first()

    def attach(self, df: DataFrame, spread_by: str, how: str = "left") -> DataFrame:
        """Join each row of ``df`` to its group.

        A small group table is broadcast. Otherwise a sort-merge join is used, and groups above a size threshold are
        salted by the ``spread_by`` column. The threshold ensures that at most `MAX_HOT_GROUPS` groups are salted.
        """
        if can_broadcast(self.n_groups):
            return df.join(F.broadcast(self.table), self.keys, how)
        rows_per_salt = self.n_members // MAX_HOT_GROUPS + 1
        n_salts = F.greatest(F.ceil(F.col("members") / rows_per_salt), F.lit(1))
        hot_keys_df = self.table.select(*self.keys, n_salts.alias("n_salts")).where(
            "n_salts > 1"
        )
        salt = F.pmod(F.xxhash64(spread_by), F.coalesce("n_salts", F.lit(1)))
        salted_df = df.join(F.broadcast(hot_keys_df), self.keys, "left").withColumn(
            "salt", salt
        )
        replicated_df = self.table.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        return salted_df.join(
            replicated_df.hint("merge"), [*self.keys, "salt"], how
        ).drop("salt", "n_salts")
