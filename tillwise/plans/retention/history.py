"""Backfill and monthly refresh of the stored monthly retention table."""

from collections.abc import Iterator, Sequence
from dataclasses import replace
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators.joins import union_by_name
from tillwise.plans.retention.cohorts import (
    SEGMENT_COLUMNS,
    Ledger,
    StudyConfig,
    build_cohort_members,
)
from tillwise.plans.retention.curves import compute_monthly_retention
from tillwise.sources.store import VersionedTable, TableVersion

ROW_KEY = ["cohort", *SEGMENT_COLUMNS, "month"]
METRIC_COLUMNS = ["members", "closed", "closed_total"]


class RetentionTable:
    """Versioned retention table with per-cohort overwrites.

    Each version records the cohorts it covers, and a cohort is read from the latest version that covers it.
    A single cohort can therefore be overwritten, even with no rows, and an interrupted run never duplicates one.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path)

    def read(self) -> DataFrame:
        """Return the current rows for all cohorts."""
        dfs = [
            self.table.read(v).filter(F.col("cohort").isin(cohorts))
            for v, cohorts in self._current()
        ]
        return union_by_name(*dfs) if dfs else self.table.read()

    def end_months(self) -> dict[str, str]:
        """Map each stored cohort to the last month of its observation period."""
        return {
            c: version.labels["end_month"]
            for version, cohorts in self._current()
            for c in cohorts
        }

    def rebuild(
        self, inputs: Ledger, study: StudyConfig, cohorts: Sequence[str]
    ) -> None:
        """Recompute and overwrite `cohorts`, reading only the accounts opened in their date range."""
        batch_study = replace(
            study, first_cohort=min(cohorts), last_cohort=max(cohorts)
        )
        members = build_cohort_members(inputs, batch_study).filter(
            F.col("cohort").isin(*cohorts)
        )
        self.table.publish(
            compute_monthly_retention(members, batch_study),
            cohorts=list(cohorts),
            end_month=study.end_month,
        )

    def backfill(
        self, inputs: Ledger, study: StudyConfig, cohorts_per_step: int = 24
    ) -> DataFrame:
        """Rebuild every cohort that is missing or has a different end month, and return the table.

        A restart repeats at most one batch. Each batch scans the closures once, so larger batches are faster
        and smaller ones lose less work on failure.
        """
        stored_end_months = self.end_months()
        pending = [
            cohort
            for cohort in study.cohorts
            if stored_end_months.get(cohort) != study.end_month
        ]
        for cohorts in batched(pending, cohorts_per_step):
            self.rebuild(inputs, study, cohorts)
        return self.read()

    def refresh(self, inputs: Ledger, study: StudyConfig) -> DataFrame:
        """Refresh the study's cohorts, record each row's change type in `change`, and return the table.

        A new end month changes the holder's age for every open account, which can shift age bands and past
        months, so all cohorts are recomputed. Stored rows missing from the new result are removed.
        """
        recomputed = compute_monthly_retention(
            build_cohort_members(inputs, study), study
        )
        stored = self.read().select(*ROW_KEY, F.struct(*METRIC_COLUMNS).alias("stored"))
        change_type = (
            F.when(F.col("stored").isNull(), "inserted")
            .when(F.col("stored") != F.struct(*METRIC_COLUMNS), "updated")
            .otherwise("unchanged")
        )
        merged = recomputed.join(stored, ROW_KEY, "left").select(
            *recomputed.columns, change_type.alias("change")
        )
        self.table.publish(merged, cohorts=study.cohorts, end_month=study.end_month)
        return self.read()

    def _current(self) -> Iterator[tuple[TableVersion, list[str]]]:
        """Yield each active version with the cohorts that no later version has overwritten."""
        seen_cohorts = set()
        for version in self.table.versions():
            if cohorts := sorted(set(version.labels["cohorts"]) - seen_cohorts):
                seen_cohorts.update(cohorts)
                yield version, cohorts
