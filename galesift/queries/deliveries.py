"""Jobs that incrementally apply a new delivery of readings to stored results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galesift.plans.deliveries import CleanedStore, ReadingStore, find_revised_flags
from galesift.session import new_workspace_path
from galesift.sources.stores import save
from galesift.sources.tables import Tables


def production_delta_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored readings after merging the delivery twice. The merge is idempotent, so the repeat adds nothing."""
    tables = Tables(spark, data_dir)
    store = ReadingStore(spark, new_workspace_path(spark))
    initial_batch = store.merge(tables.production)
    store.merge(tables.delivery)
    store.merge(tables.delivery)
    origin = F.when(F.col("batch") == initial_batch, "STORED").otherwise("DELTA")
    return store.readings.read().withColumn("origin", origin).drop("day", "batch")


def reclean_changed_parks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the fleet, reprocess only the parks with new readings in the delivery, and report on every park.

    The delivery is then applied a second time, which is a no-op.
    """
    tables = Tables(spark, data_dir)
    store = CleanedStore(spark, new_workspace_path(spark), tables.parks)
    store.apply(tables.production)
    report = store.apply(tables.delivery)
    store.apply(tables.delivery)
    return report


def flag_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flags that the delivery added, raised or cleared to the ``revisions`` table."""
    tables = Tables(spark, data_dir)
    return save(
        find_revised_flags(tables.fleet(), tables.delivery),
        new_workspace_path(spark),
        "revisions",
    )
