import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from galesift.llm import mixing, queries
from galesift.llm.mixing import (
    Curriculum,
    Schedule,
    allocate_capped_shares,
    mix,
    plan_mix,
    with_stored_order,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, data_dir, to_sorted_pandas, table

SIZED_DOCS_SCHEMA = "doc_id BIGINT, source STRING, words INT"


def steady(sources):
    return [Schedule((1, 1))] * len(sources)


def reference_capped_allocation(budget, weights, caps):
    capped = np.zeros(len(caps), bool)
    while True:
        shares = np.where(
            capped,
            caps,
            (budget - caps[capped].sum()) * weights / weights[~capped].sum(),
        )
        if (shares <= caps).all():
            return shares
        capped |= shares > caps


def test_allocated_shares_respect_caps():
    assert allocate_capped_shares(90, [3, 1, 2, 0, 1], [10, 100, 50, 9, 0]) == [
        10,
        30,
        50,
        0,
        0,
    ]
    assert allocate_capped_shares(90, [1, 1], [10, 20]) == [10, 20]


@pytest.mark.parametrize("sample", [False, True], ids=["odd rows", "sample tables"])
def test_query_meets_each_target_within_half_max_document_size(
    spark, corpus_dir, sample
):
    input_dir = data_dir("sf0.01") if sample else corpus_dir
    docs = queries.read_table(spark, input_dir, "documents")
    rows = to_sorted_pandas(
        queries.source_mixing(spark, input_dir).join(
            docs.select("doc_id", "text").fillna(""), "doc_id"
        )
    )
    assert len(rows) == docs.count() and list(rows["size"]) == [
        len(text.encode().split()) for text in rows.text
    ]
    assert rows.eval("taken == 0 or taken == size or taken == 2 * size").all()

    sources = rows.groupby("source", dropna=False)
    sizes = sources["size"].sum().to_numpy()
    targets = reference_capped_allocation(
        1.5 * sizes.sum(), np.resize([3, 1, 2], len(sizes)), 2 * sizes
    )
    assert list(sources.source_size.max()) == list(
        sizes
    ) and sources.target.max().to_numpy() == pytest.approx(targets)
    assert (abs(sources.taken.sum() - targets) <= sources["size"].max() / 2).all()


def test_source_consumption_follows_schedules(spark):
    schedules = [Schedule((4, 0, 0)), Schedule((0, 0, 3, 0)), Schedule((1, 1))]
    docs = spark.range(6000).selectExpr(
        "id AS doc_id", "id % 3 AS source", "id % 7 + 1 AS words"
    )
    mixed_df = mix(
        docs, Curriculum(lambda _: schedules, budget=1.5), F.col("words")
    ).toPandas()
    assert (
        mixed_df.position.is_monotonic_increasing
        and mixed_df.position.between(0, 1).all()
    )
    grid = np.linspace(0, 1, 6001)
    for (_, rows), schedule in zip(mixed_df.groupby("source"), schedules):
        cum_weights = np.interp(
            grid, np.linspace(0, 1, len(schedule.weights)), schedule.weights
        ).cumsum()
        actual_cdf = rows.words.cumsum() / rows.words.sum()
        assert np.interp(
            rows.position, grid, cum_weights / cum_weights[-1]
        ) == pytest.approx(actual_cdf.to_numpy(), abs=0.002)
        assert rows.epoch.is_monotonic_increasing and set(rows.epoch) == {0, 1}


def test_plan_depends_on_seed_but_not_partitioning(spark):
    def build_plan(session, seed):
        docs = session.range(900).selectExpr("id AS doc_id", "id % 3 = 0 AS source")
        return plan_mix(
            docs, Curriculum(steady, budget=0.7, seed=seed), F.col("doc_id") % 9
        )

    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "37")
    assert_same_rows(build_plan(other_session, 0), build_plan(spark, 0), tolerance=0)
    assert not build_plan(spark, 1).subtract(build_plan(spark, 0)).isEmpty()


def test_handles_nulls_empty_documents_duplicates_and_conflicting_columns(spark):
    rows = [
        (1, "a", 5),
        (1, "a", 5),
        (None, None, 5),
        (None, None, 5),
        (2, "a", None),
        (3, "empty", 0),
    ]
    docs = with_conflicting_columns(
        table(spark, rows, SIZED_DOCS_SCHEMA), "position", "size", "target"
    )
    mixed_df = mix(docs, Curriculum(steady), F.col("words"))
    assert_conflicting_columns_preserved(mixed_df)
    assert mixed_df.select("doc_id", "position", "TARGET").collect() == [
        (doc_id, position, "mine") for position in (0.25, 0.75) for doc_id in (None, 1)
    ]


def test_parquet_round_trip_preserves_order(spark, tmp_path):
    df = spark.range(20_000, numPartitions=5).selectExpr(
        "id", "repeat(sha(string(id)), int(id / 2000)) AS text"
    )
    df.write.option("parquet.block.size", 20_000).parquet(str(tmp_path / "sorted"))
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "70k")
    small_split_session.conf.set("spark.sql.files.openCostInBytes", "0")
    numbered = to_sorted_pandas(
        with_stored_order(
            small_split_session.read.parquet(str(tmp_path / "sorted")), "number"
        )
    )
    assert list(numbered.number) == list(numbered.id) == list(range(20_000))
    assert to_sorted_pandas(
        with_stored_order(df, "number")
    ).number.is_monotonic_increasing


def test_preserves_order_beyond_five_digit_part_numbers_without_broadcast(
    spark, tmp_path, salted_joins
):
    for i, part_number in enumerate([0, 9, 20_000, 99_999, 100_000, 1_000_000]):
        rows = pa.table({"id": range(50 * i, 50 * i + 50)})
        pq.write_table(rows, tmp_path / f"part-{part_number:05d}-0a12-c000.parquet")
    numbered = to_sorted_pandas(
        with_stored_order(spark.read.parquet(str(tmp_path)), "number")
    )
    assert list(numbered.number) == list(numbered.id) == list(range(300))


def test_empty_input(spark):
    assert mix(
        table(spark, [], SIZED_DOCS_SCHEMA), Curriculum(steady), F.col("words")
    ).isEmpty()


def test_rejects_negative_weights_and_too_many_sources(spark, monkeypatch):
    with pytest.raises(ValueError, match="negative"):
        Schedule((1, -1))
    monkeypatch.setattr(mixing, "MAX_SOURCES", 1)
    with pytest.raises(ValueError, match="at most 1 sources"):
        plan_mix(
            table(spark, [(1, "a", 1), (2, "b", 1)], SIZED_DOCS_SCHEMA),
            Curriculum(steady),
            F.col("words"),
        )
