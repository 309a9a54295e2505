"""Assign customers to monthly cohorts.

The study covers adult individuals whose town population is known. Two of its rules are easy to miss:
an account whose closures all fall before its opening month or after the end month is excluded rather than
treated as open, and age is computed at closure, or at the end of the study for an open account.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions import dates
from tillwise.functions.arrays import count_below
from tillwise.functions.columns import present
from tillwise.functions.labels import Bins, band, pad_code
from tillwise.operators.aggregates import merge_entity_records
from tillwise.operators.joins import join_lookup, prevent_broadcast
from tillwise.operators.selection import derive_columns
from tillwise.runtime import get_shuffle_partitions

ACCOUNT_KEY = ["account_id", "branch"]
UNIT_KEY = ["unit", "branch"]
SEGMENT_COLUMNS = ["age_band", "pop_band"]
REASON_KEPT = "kept"

# Maximum number of copies of a row that a task generates from one chunk.
COPIES_PER_CHUNK = 4096

# Eligibility criteria, and the age and town population bands that segment the retention curves.
PERSON_TYPE_INDIVIDUAL = 1
ADULT_AGE = 18
UNIT_WIDTH = 2
AGE_BANDS = Bins((18, 25, 50, math.inf), ("18-25 anos", "25-50 anos", "50-100 anos"))
TOWN_BANDS = Bins((-math.inf, 400_000, math.inf), ("0-400k hab", "400k-12M hab"))


@dataclass(frozen=True)
class StudyConfig:
    """Study settings: the cohort range and last observed month (all `yyyyMM`), and the segmentation bands."""

    first_cohort: str = "201201"
    last_cohort: str = "201512"
    end_month: str = "201704"
    age_bands: Bins = AGE_BANDS
    town_bands: Bins = TOWN_BANDS

    def __post_init__(self):
        first, last, end = map(
            dates.first_day, (self.first_cohort, self.last_cohort, self.end_month)
        )
        if not first <= last <= end:
            raise ValueError("a study needs first cohort <= last cohort <= end month")

    @property
    def cohorts(self) -> list[str]:
        """All cohort months in the study."""
        return dates.month_keys(self.first_cohort, self.last_cohort)

    @property
    def end_day(self) -> Column:
        """The last day of the observation period."""
        return F.lit(dates.last_day(self.end_month))

    def covers_opening(self, date_col: Column) -> Column:
        """Check whether a date is in a cohort month. Uses a plain date range to allow predicate pushdown."""
        return date_col.between(
            dates.first_day(self.first_cohort), dates.last_day(self.last_cohort)
        )

    def observes(self, date_col: Column) -> Column:
        """Check whether a date is between the first cohort month and the end month, inclusive."""
        return date_col.between(F.lit(dates.first_day(self.first_cohort)), self.end_day)


class Ledger(NamedTuple):
    """Input tables for a retention study."""

    accounts: DataFrame
    closures: DataFrame
    populations: DataFrame


def filter_candidate_accounts(accounts: DataFrame, study: StudyConfig) -> DataFrame:
    """Return the rows for accounts opened by individuals in a cohort month."""
    return accounts.filter(
        (F.col("person_type") == PERSON_TYPE_INDIVIDUAL)
        & study.covers_opening(F.col("opened_on"))
    )


def counted_cohort_accounts(inputs: Ledger, study: StudyConfig) -> DataFrame:
    """Return every eligible combination of account row, closure date and population.

    `copies` is the number of matching closure rows, or 1 for an open account. Closures are aggregated
    before the join, which limits fan-out to one match per account and date, regardless of duplicates.
    """
    closed_on = F.col("closed_on")
    age = dates.age_years(F.col("born_on"), F.coalesce(closed_on, study.end_day))
    closure_counts_df = prevent_broadcast(
        inputs.closures.groupBy(*ACCOUNT_KEY, "closed_on").agg(
            F.count("*").alias("copies")
        )
    )
    towns_df = inputs.populations.select(*UNIT_KEY, "population").dropna()
    return (
        add_cohort_and_unit(
            join_lookup(
                filter_candidate_accounts(inputs.accounts, study),
                closure_counts_df,
                ACCOUNT_KEY,
            )
        )
        .join(towns_df, UNIT_KEY)
        .filter(
            dates.in_period_or_missing(closed_on, F.col("opened_on"), study.end_day)
            & (age > ADULT_AGE)
        )
        .select(
            "cohort",
            *ACCOUNT_KEY,
            "person_id",
            "closed_on",
            age.alias("age"),
            "population",
            "copies",
        )
        .fillna({"copies": 1})
    )


def replicate_rows(df: DataFrame) -> DataFrame:
    """Repeat each row `copies` times, splitting large counts into chunks distributed across tasks."""
    chunk_offsets = F.sequence(F.lit(0), F.col("copies") - 1, F.lit(COPIES_PER_CHUNK))
    # Salt with the source partition ID so identical rows from different partitions stay distributed.
    chunks_df = df.withColumn("first", F.explode(chunk_offsets)).withColumn(
        "origin", F.spark_partition_id()
    )
    repartitioned_df = chunks_df.repartition(
        get_shuffle_partitions(df.sparkSession), *chunks_df.columns
    )
    chunk_size = F.least(F.col("copies") - F.col("first"), F.lit(COPIES_PER_CHUNK))
    return repartitioned_df.withColumn(
        "copies", F.explode(F.sequence(F.lit(1), chunk_size))
    ).drop("copies", "first", "origin")


def cohort_accounts(inputs: Ledger, study: StudyConfig) -> DataFrame:
    """Return every eligible combination of account row, closure row and population.

    Duplicate rows and join keys cause fan-out here; plans built on `add_exclusion_reason` avoid it.
    """
    return replicate_rows(counted_cohort_accounts(inputs, study))


def summarize_closures(
    closures: DataFrame, study: StudyConfig, group_cols: Sequence[str] = ACCOUNT_KEY
) -> DataFrame:
    """Aggregate closures per account into an `all_dated` flag and sorted `closure_days` within the study.

    The array size is bounded by the number of days in the study, regardless of the closure row count.
    """
    closed_on = F.col("closed_on")
    return closures.groupBy(*group_cols).agg(
        F.bool_and(closed_on.isNotNull()).alias("all_dated"),
        F.sort_array(F.collect_set(F.when(study.observes(closed_on), closed_on))).alias(
            "closure_days"
        ),
    )


def add_exclusion_reason(
    inputs: Ledger, study: StudyConfig, closure_summary_df: DataFrame
) -> DataFrame:
    """Label each account row with its exclusion `reason`, or 'kept' if it is eligible.

    `closure_summary_df` has the columns of `summarize_closures`. Both it and the town lookup have one row per
    join key, so there is no fan-out. A row's first `early_days` closure dates are ineligible. For kept rows,
    `first_closed_on` and `last_closed_on` span the remaining dates, and are null if the account counts as open.
    `age` is as of `first_closed_on` (or the study end), and `population` is the minimum over its `town_rows`.
    """
    join_keys = [
        name for name in closure_summary_df.columns if name in inputs.accounts.columns
    ]
    population = present(inputs.populations, "population")
    towns_df = inputs.populations.groupBy(*UNIT_KEY).agg(
        F.min(population).alias("population"), F.count(population).alias("town_rows")
    )
    joined_df = join_lookup(
        inputs.accounts, prevent_broadcast(closure_summary_df), join_keys
    )
    joined_df = join_lookup(
        add_cohort_and_unit(joined_df), towns_df, UNIT_KEY, salt=False
    )

    born_on = F.col("born_on")
    closure_days = F.col("closure_days")
    cohort_start = F.trunc("opened_on", "month")
    is_closed = F.coalesce(F.col("all_dated"), F.lit(False))
    last_closed_on = F.when(is_closed, F.try_element_at(closure_days, F.lit(-1)))
    adult_on = F.date_add(born_on, ADULT_AGE * dates.DAYS_PER_YEAR + 1)
    reason = (
        F.when(
            _is_false_or_null(F.col("person_type") == PERSON_TYPE_INDIVIDUAL),
            "not_individual",
        )
        .when(
            _is_false_or_null(study.covers_opening(F.col("opened_on"))),
            "outside_cohorts",
        )
        .when(
            is_closed & _is_false_or_null(last_closed_on >= cohort_start),
            "closed_outside",
        )
        .when(F.col("population").isNull(), "no_population")
        .when(born_on.isNull(), "no_birth_date")
        .when(F.coalesce(last_closed_on, study.end_day) < adult_on, "too_young")
        .otherwise(REASON_KEPT)
    )
    derived_cols = {
        "reason": reason,
        "early_days": count_below(closure_days, F.greatest(cohort_start, adult_on)),
        "first_closed_on": F.when(is_closed, F.get(closure_days, "early_days")),
        "last_closed_on": last_closed_on,
        "age": dates.age_years(born_on, F.coalesce("first_closed_on", study.end_day)),
    }
    return derive_columns(joined_df, derived_cols).drop("closure_days", "all_dated")


def get_eligible_accounts(
    inputs: Ledger, study: StudyConfig, closure_summary_df: DataFrame
) -> DataFrame:
    """Return the 'kept' rows of `add_exclusion_reason`, prefiltering to skip accounts that cannot qualify."""
    reasons_df = add_exclusion_reason(
        inputs._replace(accounts=filter_candidate_accounts(inputs.accounts, study)),
        study,
        closure_summary_df,
    )
    return reasons_df.filter(F.col("reason") == REASON_KEPT)


def build_cohort_members(
    inputs: Ledger, study: StudyConfig, within: Sequence[str] = ()
) -> DataFrame:
    """Return one row per cohort and person, with `closed_month`, `age_band` and `pop_band`.

    A person is active if any account is open; otherwise the latest closure is used. Both bands come from
    the account with the lowest key. Membership is tracked separately for each value of the `within` columns,
    such as branch; any of those columns present in the closures table are added to the join key.
    """
    member_keys = ["cohort", *within, "person_id"]
    closure_keys = [
        name for name in inputs.closures.columns if name in (*ACCOUNT_KEY, *within)
    ]
    members_df = merge_entity_records(
        get_eligible_accounts(
            inputs, study, summarize_closures(inputs.closures, study, closure_keys)
        ),
        member_keys,
        ended="last_closed_on",
        attributes=["age", "population"],
        order_by=[*ACCOUNT_KEY, "first_closed_on"],
    )
    return members_df.select(
        *member_keys,
        dates.month_key(F.col("last_closed_on")).alias("closed_month"),
        band(F.col("age"), study.age_bands).alias("age_band"),
        band(F.col("population"), study.town_bands).alias("pop_band"),
    )


def add_cohort_and_unit(accounts: DataFrame) -> DataFrame:
    """Add the opening month as `cohort` and the service unit prefix of `unit_code` as `unit`."""
    cohort = dates.month_key(F.col("opened_on"))
    unit = pad_code(F.col("unit_code"), UNIT_WIDTH)
    return accounts.withColumns({"cohort": cohort, "unit": unit})


def _is_false_or_null(condition: Column) -> Column:
    return ~condition.eqNullSafe(True)
