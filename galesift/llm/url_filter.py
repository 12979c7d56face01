"""Allow or block web pages using host and path rules, without joining the pages to the rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galesift.llm.bloom_cascade import BloomCascade
from galesift.llm.columns import (
    ascii_lower,
    pack_input_columns,
    null_to_empty,
    unpack_input_columns,
)
from galesift.operators.relational import with_columns_computed_once

VERDICTS = ("allow", "block")
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow", url_col: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` (or null) and the ``verdict`` to every row of ``pages``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains if its
    path is a prefix of the URL's path; a null path matches every path. The longest rule wins, with ties going to the
    longer host. A rule listed with both verdicts blocks. If no rule matches, ``default`` applies.

    Each URL expands to a few candidate keys, one for each combination of host label count and path length in the
    rules. One Bloom filter cascade, built over the keys of all pages, identifies the keys that are rules, and a
    second identifies the rules that block. Both are exact, so computing the verdict is just a projection. ``pages``
    is read more than once and must not change between reads.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, including port and user info, with A-Z lowercased.
    A URL that is null or lacks ``://`` has an empty host and path. URLs can be any length, and duplicate rows get
    the same verdict. Other columns pass through unless their names collide with an output column. Empty input
    returns an empty result.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default verdict must be one of {VERDICTS}")
    rules = rules.select(
        ascii_lower(F.col("host")).alias("host"),
        null_to_empty("path").alias("path"),
        "verdict",
    )
    n_rules, key_lengths = _validate_and_summarize_rules(rules)
    rules = rules.withColumn("key", F.concat("host", "path"))

    url = null_to_empty(url_col)
    parsed = pack_input_columns(
        pages,
        host=F.regexp_extract(url, HOST_AND_PATH_PATTERN, 1),
        path=F.regexp_extract(url, HOST_AND_PATH_PATTERN, 2),
    )
    keyed = parsed.withColumn("host", ascii_lower(F.col("host"))).withColumn(
        "keys", _candidate_rule_keys(key_lengths)
    )
    rule_filter = BloomCascade.of(
        rules,
        keyed.select(F.explode("keys").alias("key")),
        pages.count() * len(key_lengths),
    )
    block_filter = BloomCascade.of(rules.where("verdict = 'block'"), rules, n_rules)

    def select_longer_key(acc: Column, key: Column) -> Column:
        return F.when(F.length(acc) > F.length(key), acc).otherwise(key)

    rule = F.col("rule")
    longest_match = F.aggregate(
        F.filter("keys", rule_filter.contains),
        F.lit(None).cast("string"),
        select_longer_key,
    )
    verdict = (
        F.when(rule.isNull(), default)
        .when(block_filter.contains(rule), "block")
        .otherwise("allow")
    )
    with_rule = with_columns_computed_once(keyed, rule=longest_match)
    return unpack_input_columns(
        with_rule,
        {
            "host": F.col("host"),
            "path": F.col("path"),
            "rule": rule,
            "verdict": verdict,
        },
    )


def _validate_and_summarize_rules(
    rules: DataFrame,
) -> tuple[int, list[tuple[int, int]]]:
    """Validate the rules and return their count and sorted, distinct (host label count, path length) pairs."""
    is_valid = (
        F.col("host").rlike(r"^[^/?#]+\z")
        & F.col("path").rlike(r"^(/|\z)")
        & F.col("verdict").isin(*VERDICTS)
    )
    length_pair = F.struct(F.size(F.split("host", r"\.")), F.length("path"))
    n_rules, n_valid, key_lengths = rules.agg(
        F.count("*"), F.count_if(is_valid), F.collect_set(length_pair)
    ).first()
    if n_valid < n_rules:
        raise ValueError(
            f"a rule needs a host, a path that is empty or starts with '/', and a verdict of {VERDICTS}"
        )
    return n_rules, sorted(map(tuple, key_lengths))


def _candidate_rule_keys(key_lengths: list[tuple[int, int]]) -> Column:
    """Build the array of rule keys (host suffix plus path prefix) that could match a URL."""
    keys = [
        F.concat(
            F.substring_index("host", ".", -n_labels), F.substring("path", 1, n_chars)
        )
        for n_labels, n_chars in key_lengths
    ]
    return F.array(*keys).cast("array<string>")
