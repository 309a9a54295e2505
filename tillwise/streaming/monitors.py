"""Streaming aggregations of closures, loan outcomes and survey answers. See `sinks` for `folder` and `trigger`."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.dates import month_key
from tillwise.operators.cutoffs import (
    BUSINESS_METRICS,
    confusion_counts,
    confusion_metrics,
)
from tillwise.plans.retention.cohorts import ACCOUNT_KEY
from tillwise.plans.scores.loans import LABEL_COL, SCORE_COL, filter_known_outcomes
from tillwise.plans.survey.questionnaire import EXPORT_FORMAT, count_answers
from tillwise.sources.delimited import parse_lines
from tillwise.streaming.sinks import LiveTable, start_aggregate_sink


def deduplicate_stream(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Deduplicate a stream on `keys`, or on all columns by default.

    Streaming `dropDuplicates` has no partial aggregation before its shuffle, so all copies of a row would
    go to one task. To limit skew, exact duplicates are first dropped map-side within each Arrow batch.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(keys)


def track_closure_counts(
    closures: DataFrame, folder: str, trigger: str | None = None
) -> LiveTable:
    """Count closures per branch and month, deduplicated by account and date however late they arrive."""
    unique_closures = deduplicate_stream(
        closures.select(*ACCOUNT_KEY, "closed_on").filter(
            F.col("closed_on").isNotNull()
        )
    )
    month = month_key(F.col("closed_on")).alias("month")
    counts = unique_closures.groupBy("branch", month).agg(
        F.count("*").alias("closures")
    )
    return start_aggregate_sink(counts, folder, trigger, large_state=True)


def track_score_quality(
    loans: DataFrame, folder: str, trigger: str | None = None
) -> LiveTable:
    """Track confusion counts, approval rate and default rate per origination month, deduplicated by `loan_id`."""
    unique_loans = deduplicate_stream(
        filter_known_outcomes(loans).select("loan_id", "anomes", LABEL_COL, SCORE_COL),
        ["loan_id"],
    )
    rates = {
        name: rate
        for name, rate in confusion_metrics().items()
        if name in BUSINESS_METRICS
    }
    monthly_metrics = confusion_counts(
        unique_loans, LABEL_COL, SCORE_COL, by=["anomes"]
    ).withColumns(rates)
    return start_aggregate_sink(monthly_metrics, folder, trigger, large_state=True)


def track_answer_counts(
    lines: DataFrame, folder: str, trigger: str | None = None
) -> LiveTable:
    """Count responses per answer from raw survey export lines. Malformed lines do not fail the stream."""
    return start_aggregate_sink(
        count_answers(parse_lines(lines, EXPORT_FORMAT)), folder, trigger
    )
