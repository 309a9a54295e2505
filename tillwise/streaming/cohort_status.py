"""Incrementally maintain active customer counts per cohort from a stream of account closures.

A closure can end a membership, move the member to another segment or remove them, so the counts are not a
plain streaming aggregate. Each micro-batch instead finds the affected members, computes their state before
and after the batch, and applies the delta to the stored counts. Other members are not recomputed.

To avoid a full scan, the study's accounts are stored twice, bucketed by account key and by member, and the
closure history is bucketed by account key. A batch reads only the affected buckets.

A backlog affects so many members that looking them up and computing both states would move more rows than
a full recompute. Such a batch therefore recomputes all counts from the closure history.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.dates import month_key
from tillwise.operators.joins import join_lookup, union_by_name
from tillwise.plans.retention.cohorts import (
    ACCOUNT_KEY,
    SEGMENT_COLUMNS,
    Ledger,
    StudyConfig,
    filter_candidate_accounts,
    build_cohort_members,
)
from tillwise.runtime import temporary_folder
from tillwise.sources.store import VersionedTable
from tillwise.streaming.buckets import BucketedTable, BucketManifest
from tillwise.streaming.sinks import KEPT_VERSIONS, LiveTable, start

GROUP = ["cohort", *SEGMENT_COLUMNS]
CLOSURE = [*ACCOUNT_KEY, "closed_on"]
HOLDER = [*ACCOUNT_KEY, "person_id", "person_type", "born_on", "opened_on", "unit_code"]
BEFORE_FIRST_BATCH = -1

ACCOUNTS_PER_BUCKET = 250_000
MIN_BUCKETS = 8
MAX_BUCKETS = 65_536
# A batch averaging more closures per bucket than this triggers a full recompute.
LOOK_UPS_PER_BUCKET = ACCOUNTS_PER_BUCKET // 20


def track_cohort_status(
    inputs: Ledger,
    study: StudyConfig,
    folder: str,
    trigger: str | None = None,
    buckets: int | None = None,
) -> LiveTable:
    """Start a stream that maintains `members`, `active` and `active_share` per cohort and segment.

    `inputs.closures` is a stream, while accounts and populations must be static. Each table version
    records its batch ID and bucket manifests, so a replayed batch is skipped. The number of `buckets`
    is fixed on the first run and by default is derived from the account count.
    """
    spark = inputs.accounts.sparkSession
    status_table = VersionedTable(spark, f"{folder}/table", keep=KEPT_VERSIONS)
    closures = inputs.closures.select(*CLOSURE)
    # A struct join key still matches when person_id is null.
    member_key = F.struct(
        month_key(F.col("opened_on")).alias("cohort"), "person_id"
    ).alias("member")
    accounts = filter_candidate_accounts(inputs.accounts, study).select(
        *HOLDER, member_key
    )

    resume_version = status_table.latest()
    buckets = (
        len(resume_version.labels["closures"])
        if resume_version
        else buckets or _compute_bucket_count(accounts)
    )
    members_by_account = BucketedTable(
        accounts.select(*ACCOUNT_KEY, "member"),
        ACCOUNT_KEY,
        f"{folder}/owners",
        buckets,
    )
    accounts_by_member = BucketedTable(
        accounts, ["member"], f"{folder}/holdings", buckets
    )
    closure_history = BucketedTable(
        closures, ACCOUNT_KEY, f"{folder}/closures", buckets
    )

    def compute_full_counts(all_closures: DataFrame) -> DataFrame:
        return _compute_signed_member_counts(
            Ledger(
                _explode_signs(inputs.accounts, 1),
                _explode_signs(all_closures, 1),
                inputs.populations,
            ),
            study,
        )

    def compute_batch_deltas(
        new_closures: DataFrame, manifests: dict, temp_dir: str
    ) -> DataFrame:
        members = (
            _look_up(members_by_account, manifests["owners"], new_closures, ACCOUNT_KEY)
            .select("member")
            .distinct()
        )
        members = _materialize_to_path(f"{temp_dir}/members", members)
        affected_accounts = _materialize_to_path(
            f"{temp_dir}/affected",
            _look_up(accounts_by_member, manifests["holdings"], members, ["member"]),
        )
        prior_closures = _look_up(
            closure_history, manifests["closures"], affected_accounts, ACCOUNT_KEY
        )
        return _compute_member_deltas(
            Ledger(
                affected_accounts.drop("member"), prior_closures, inputs.populations
            ),
            new_closures,
            study,
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_version = status_table.latest()
        manifests = latest_version.labels
        if manifests["batch"] >= batch_id:
            return
        with temporary_folder(spark) as temp_dir:
            new_closures = _materialize_to_path(f"{temp_dir}/new", batch_df.distinct())
            merged_closures = (
                closure_history.read(
                    manifests["closures"], closure_history.touched_by(new_closures)
                )
                .union(new_closures)
                .distinct()
            )
            updated_manifest = closure_history.replace(
                manifests["closures"], merged_closures
            )
            if new_closures.count() > buckets * LOOK_UPS_PER_BUCKET:
                counts = compute_full_counts(
                    closure_history.read(updated_manifest, range(buckets))
                )
            else:
                counts = union_by_name(
                    status_table.read(latest_version),
                    compute_batch_deltas(new_closures, manifests, temp_dir),
                )
            status_table.write(
                _aggregate_cohort_totals(counts),
                **manifests | {"batch": batch_id, "closures": updated_manifest},
            )
        closure_history.tidy(updated_manifest)

    if not resume_version:
        empty_manifest = [None] * buckets
        manifests = {
            "owners": members_by_account.replace(empty_manifest, accounts),
            "holdings": accounts_by_member.replace(empty_manifest, accounts),
        }
        # limit(0) tells the optimizer there are no closures, so it can eliminate the join with accounts.
        initial_counts = compute_full_counts(
            closure_history.read(empty_manifest, []).limit(0)
        )
        status_table.write(
            _aggregate_cohort_totals(initial_counts),
            batch=BEFORE_FIRST_BATCH,
            closures=empty_manifest,
            **manifests,
        )
    return LiveTable(
        start(closures.writeStream.foreachBatch(process_batch), folder, trigger),
        status_table.read,
    )


def _compute_bucket_count(accounts: DataFrame) -> int:
    return min(
        max(math.ceil(accounts.count() / ACCOUNTS_PER_BUCKET), MIN_BUCKETS), MAX_BUCKETS
    )


def _materialize_to_path(path: str, rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet and read them back. Unlike a checkpoint, the files are deleted with the batch's temp folder."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _look_up(
    table: BucketedTable, layout: BucketManifest, wanted: DataFrame, keys: list[str]
) -> DataFrame:
    rows = table.read(layout, table.touched_by(wanted))
    return join_lookup(rows, wanted.select(*keys).distinct(), keys, "left_semi")


def _compute_member_deltas(
    affected_inputs: Ledger, new_closures: DataFrame, study: StudyConfig
) -> DataFrame:
    """Retract each affected member's previous state (-1) and add their state after `new_closures` (+1)."""
    closures = _explode_signs(affected_inputs.closures, -1, 1).unionByName(
        _explode_signs(new_closures, 1)
    )
    return _compute_signed_member_counts(
        Ledger(
            _explode_signs(affected_inputs.accounts, -1, 1),
            closures,
            affected_inputs.populations,
        ),
        study,
    )


def _explode_signs(df: DataFrame, *signs: int) -> DataFrame:
    return df.withColumn("sign", F.explode(F.lit(list(signs))))


def _compute_signed_member_counts(inputs: Ledger, study: StudyConfig) -> DataFrame:
    active = F.when(F.col("closed_month").isNull(), F.col("sign")).otherwise(0)
    members = build_cohort_members(inputs, study, within=["sign"])
    return members.select(
        *GROUP, F.col("sign").alias("members"), active.alias("active")
    )


def _aggregate_cohort_totals(counts: DataFrame) -> DataFrame:
    totals = counts.groupBy(*GROUP).agg(
        F.sum("members").alias("members"), F.sum("active").alias("active")
    )
    return totals.filter(F.col("members") > 0).withColumn(
        "active_share", F.col("active") / F.col("members")
    )
