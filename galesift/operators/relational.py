"""Union, join and projection helpers that work around incorrect or inefficient Spark query plans."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 200_000
N_SALTS = 64


def can_broadcast(n_rows: int | None) -> bool:
    """Return whether a narrow table's row count is known and within the broadcast threshold."""
    return n_rows is not None and n_rows <= BROADCAST_ROWS


def quoted(name: str) -> str:
    """Quote and escape a column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with null.

    Always use this instead of a bare union. Spark 4.1 omits the shuffle after a union of co-partitioned
    tables, but can still concatenate them when an exchange is reused, which silently splits groups across
    partitions. Unpivoting one constant leaves the rows unchanged and discards their output partitioning,
    regardless of the session configuration.
    """
    first, *rest = tables
    if not rest:
        return first
    unpivoted = (
        table.unpivot(
            list(map(quoted, table.columns)), F.lit(0), "_name", "_value"
        ).drop("_name", "_value")
        for table in (first, *rest)
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), unpivoted
    )


def look_up(
    df: DataFrame,
    lookup_table: DataFrame,
    join_keys: Sequence[str],
    how: str,
    size: int | None,
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with unique keys and at most ``size`` rows.

    Uses a broadcast join if ``size`` is known and small, and a salted sort-merge join otherwise.
    """
    if can_broadcast(size):
        return df.join(F.broadcast(lookup_table), list(join_keys), how)
    scalar_cols = [quoted(name) for name, dtype in df.dtypes if "<" not in dtype]
    salted = df.withColumn("_salt", F.pmod(F.hash(*scalar_cols), F.lit(N_SALTS)))
    replicated = lookup_table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(N_SALTS - 1)))
    )
    return salted.join(replicated.hint("merge"), [*join_keys, "_salt"], how).drop(
        "_salt"
    )


def with_columns_computed_once(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add expensive columns through a generator so that Spark does not inline them into every filter that uses them."""
    struct_col = F.struct(*[expr.alias(f"_{name}") for name, expr in exprs.items()])
    expanded = df.select("*", F.inline(F.array(struct_col))).drop(*exprs)
    return expanded.withColumnsRenamed({f"_{name}": name for name in exprs})
