"""Compute monthly retention from cohort members and average it into curves across cohorts.

Members are aggregated first, so downstream row counts scale with the number of months, not customers.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.dates import month_ordinal, ordinal_to_month_key
from tillwise.functions.labels import join_labels
from tillwise.operators.ordering import running_sum
from tillwise.operators.reshape import zero_fill_series
from tillwise.operators.selection import drop_latest_period
from tillwise.plans.retention.cohorts import SEGMENT_COLUMNS, StudyConfig

# Sentinel month number for members who never churn, so they still count toward the initial cohort size.
NEVER_CLOSED = 0


def compute_monthly_retention(
    members: DataFrame,
    study: StudyConfig,
    segment_cols: Sequence[str] = SEGMENT_COLUMNS,
) -> DataFrame:
    """Return one row per cohort, segment and month through the end month, including months with no closures.

    `num_mes` starts at 1 in the cohort month, and closures in that month are counted. `members` is the
    initial size, `closed` the monthly churn, `closed_total` the cumulative churn and `active` the remainder.
    """
    group_cols = ["cohort", *segment_cols]
    month_offset = month_ordinal(F.col("cohort")) - 1
    closure_month_num = F.coalesce(
        month_ordinal(F.col("closed_month")) - month_offset, F.lit(NEVER_CLOSED)
    )
    closure_counts = members.groupBy(*group_cols, "closed_month").agg(
        F.count("*").alias("closed")
    )
    month_nums = F.sequence(
        F.lit(1), month_ordinal(F.lit(study.end_month)) - month_offset
    )
    series = zero_fill_series(
        closure_counts.withColumn("num_mes", closure_month_num),
        group_cols,
        "num_mes",
        month_nums,
        ["closed"],
    )
    active = F.col("members") - F.col("closed_total")
    return (
        series.withColumn(
            "members", F.sum("closed").over(Window.partitionBy(*group_cols))
        )
        .filter(F.col("num_mes") != NEVER_CLOSED)
        .withColumn("closed_total", running_sum("closed", group_cols, "num_mes"))
        .select(
            *group_cols,
            ordinal_to_month_key(month_offset + F.col("num_mes")).alias("month"),
            "num_mes",
            "members",
            "closed",
            "closed_total",
            active.alias("active"),
            (active / F.col("members")).alias("active_share"),
        )
    )


def average_over_cohorts(
    retention: DataFrame, segment_cols: Sequence[str]
) -> DataFrame:
    """Return the percentage of active members per segment and month number.

    `mean_pct` weights cohorts equally; `pooled_pct` weights them by size. Later months include fewer
    cohorts, so a curve may rise. The highest month number is dropped because it covers only the oldest cohort.
    """
    curves = retention.groupBy(*segment_cols, "num_mes").agg(
        F.count("*").alias("cohorts"),
        F.sum("members").alias("members"),
        (100 * F.avg("active_share")).alias("mean_pct"),
        (100 * (F.sum("active") / F.sum("members"))).alias("pooled_pct"),
    )
    return drop_latest_period(curves, "num_mes")


def compute_retention_curve(retention: DataFrame) -> DataFrame:
    """Return the curve of mean percent active (`med_perc_ativos`) per age and town-size segment (`grupo`)."""
    return average_over_cohorts(retention, SEGMENT_COLUMNS).select(
        join_labels(*map(F.col, SEGMENT_COLUMNS)).alias("grupo"),
        "num_mes",
        F.col("mean_pct").alias("med_perc_ativos"),
    )
