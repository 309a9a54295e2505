"""Retention job: read the catalog tables and population file, then write the retention curves."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from tillwise.plans.retention.cohorts import Ledger, StudyConfig, build_cohort_members
from tillwise.plans.retention.curves import (
    compute_monthly_retention,
    compute_retention_curve,
)
from tillwise.plans.retention.history import RetentionTable
from tillwise.sources.csv_files import read_csv_typed
from tillwise.sources.store import publish
from tillwise.sources.tables import register_view, scan_table

POPULATION_VIEW = "town_population"

# Population file schema: unit and branch codes, followed by six numeric town statistics.
POPULATION_TYPES = [StringType()] * 2 + [DoubleType()] * 6


def load_population(
    spark: SparkSession, path: str, view_name: str = POPULATION_VIEW
) -> DataFrame:
    """Read the manually maintained, semicolon-delimited town population file and create or replace its view."""
    return register_view(
        read_csv_typed(spark, path, POPULATION_TYPES, multiline=True), view_name
    )


def read_retention_inputs(
    spark: SparkSession,
    accounts_table: str,
    closures_table: str,
    population_file: str,
    renames: Mapping[str, str] | None = None,
) -> Ledger:
    """Read both catalog tables and the population file. `renames` maps source column names to canonical ones."""
    tables = scan_table(spark, accounts_table), scan_table(spark, closures_table)
    inputs = (*tables, load_population(spark, population_file))
    return Ledger(*(df.withColumnsRenamed(dict(renames or {})) for df in inputs))


def run_retention_job(
    spark: SparkSession,
    accounts_table: str,
    closures_table: str,
    population_file: str,
    output: str,
    study: StudyConfig = StudyConfig(),
    renames: Mapping[str, str] | None = None,
    keep_months: bool = False,
) -> DataFrame:
    """Compute the curves for all cohorts in one plan, write them to `<output>/curve` and return them.

    With `keep_months`, the underlying monthly retention table is also written to `<output>/months`. It is
    backfilled until it contains all cohorts, then refreshed on later runs.
    """
    inputs = read_retention_inputs(
        spark, accounts_table, closures_table, population_file, renames
    )
    if keep_months:
        table = RetentionTable(spark, f"{output}/months")
        update_table = (
            table.refresh
            if set(study.cohorts) <= set(table.end_months())
            else table.backfill
        )
        retention = update_table(inputs, study).filter(
            F.col("cohort").isin(study.cohorts)
        )
    else:
        retention = compute_monthly_retention(
            build_cohort_members(inputs, study), study
        )
    return publish(compute_retention_curve(retention), f"{output}/curve")
