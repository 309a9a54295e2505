"""Aggregate accounts, applications and loans into one row per person."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import all_of
from tillwise.operators.joins import union_by_name
from tillwise.runtime import get_shuffle_partitions

# Approximate maximum number of accounts and loans that a deduplication task holds in memory.
ITEMS_PER_TASK = 250_000


def summarize_persons(
    accounts: DataFrame, applications: DataFrame, loans: DataFrame
) -> DataFrame:
    """Count each person's distinct accounts, applications and distinct loans; null if absent from a source.

    The sources are unioned rather than joined. The first aggregation deduplicates by account and loan key,
    which avoids skew when one person has many of them. It holds nearly every input row in memory, so its
    partition count scales with the row count. Applications are only counted, so they skip deduplication.
    """
    combined_df = union_by_name(
        accounts.select(
            "person_id",
            F.lit("account").alias("kind"),
            "account_id",
            "branch",
            "opened_on",
        ),
        loans.select("person_id", F.lit("loan").alias("kind"), "loan_id", "defaulted"),
    )
    dedup_keys = ["person_id", "kind", "account_id", "branch", "loan_id"]
    num_partitions = max(
        get_shuffle_partitions(accounts.sparkSession),
        math.ceil(combined_df.count() / ITEMS_PER_TASK),
    )
    has_person_id = F.col("person_id").isNotNull()
    tagged_applications_df = applications.filter(has_person_id).select(
        "person_id", F.lit("application").alias("kind")
    )
    deduplicated_df = (
        combined_df.filter(has_person_id)
        .repartition(num_partitions, *dedup_keys)
        .groupBy(*dedup_keys)
        .agg(
            F.min("opened_on").alias("opened_on"),
            F.bool_or(F.col("defaulted").eqNullSafe(1)).cast("int").alias("bad"),
        )
    )

    def sum_for_kind(kind: str, value: Column | int) -> Column:
        return F.sum(F.when(F.col("kind") == kind, value))

    summary_df = (
        union_by_name(deduplicated_df, tagged_applications_df)
        .groupBy("person_id")
        .agg(
            sum_for_kind("account", 1).alias("accounts"),
            F.min("opened_on").alias("first_opened_on"),
            sum_for_kind("application", 1).alias("applications"),
            sum_for_kind("loan", 1).alias("loans"),
            sum_for_kind("loan", F.col("bad")).alias("bad_loans"),
        )
    )
    count_cols = ("accounts", "applications", "loans")
    return summary_df.withColumn(
        "in_all", all_of(F.col(name).isNotNull() for name in count_cols)
    )
