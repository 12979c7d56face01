"""Jobs that audit detector assumptions per park, and cross-check or repair data using other meters, hours and parks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galesift.operators.relational import union_all
from galesift.plans.repair import write_repaired_hours
from galesift.reports import audits, neighbours
from galesift.session import new_workspace_path
from galesift.sources.tables import Tables


def clock_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the clock offset, in hours, of each park's PRODUCTION and SCADA meters relative to the forecast."""
    tables = Tables(spark, data_dir)
    fleets = {"PRODUCTION": tables.fleet(weather=True), "SCADA": tables.second_meters()}
    offsets = union_all(
        audits.clock_offsets(fleet).withColumn("meter", F.lit(meter))
        for meter, fleet in fleets.items()
    )
    return offsets.select("park_id", "meter", *offsets.drop("park_id", "meter").columns)


def frozen_plateau_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each run of frozen readings and whether the park was operating at rated power."""
    return audits.frozen_plateaus(Tables(spark, data_dir).fleet())


def band_sensitivity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the smallest detectable jump per park and detector band, and how often no jump is detectable."""
    return audits.band_sensitivity(Tables(spark, data_dir).fleet())


def standstill_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each park's monthly idle hours in good wind, which no rule flags, and the resulting energy loss."""
    return audits.standstill_losses(Tables(spark, data_dir).fleet(weather=True))


def neighbour_power_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each park's hourly load factor with that of its ten nearest neighbours. Needs no weather data."""
    return neighbours.compare_load_with_neighbours(Tables(spark, data_dir).fleet())


def hourly_power_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each park's hourly power with invalid and missing hours imputed, recording the source of every value."""
    tables = Tables(spark, data_dir)
    return write_repaired_hours(
        tables.fleet(weather=True), tables.second_meters(), new_workspace_path(spark)
    )
