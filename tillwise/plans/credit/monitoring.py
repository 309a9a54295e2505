"""Model monitoring: monthly performance, calibration and the latest score per person."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.arrays import count_below
from tillwise.functions.columns import array_literal
from tillwise.operators.aggregates import get_latest_per_key
from tillwise.operators.discrimination import compute_score_metrics
from tillwise.operators.drift import OVERALL_PERIOD
from tillwise.plans.credit.model import PROBABILITY, CreditModel
from tillwise.plans.credit.preparation import KEY, LABEL, filter_labelled
from tillwise.runtime import checkpoint
from tillwise.sources.store import VersionedTable
from tillwise.sources.tables import create_local_dataframe

SCORE_BANDS = 25


def validate_by_month(model: CreditModel, applicants: DataFrame) -> DataFrame:
    """Compute AUC, KS, loss and approval rate on labelled rows per `period`: each month, plus 'all' for overall."""
    scored_df = checkpoint(
        model.score(filter_labelled(applicants)).select("anomes", LABEL, PROBABILITY)
    )
    periods = F.array_compact(
        F.array(F.col("anomes").cast("string"), F.lit(OVERALL_PERIOD))
    )
    metrics = compute_score_metrics(
        scored_df.withColumn("period", F.explode(periods)),
        LABEL,
        PROBABILITY,
        ["period"],
    )
    overall_period_df = create_local_dataframe(
        applicants.sparkSession, [(OVERALL_PERIOD,)], "period string"
    )
    report = metrics.join(overall_period_df, "period", "full").fillna(
        {"n": 0, "bad": 0}
    )
    return report.select("period", "n", "bad", "auc", "ks", "loss", "approval_rate")


def build_calibration_table(
    scored_df: DataFrame, keep_rate: float, bands: int = SCORE_BANDS
) -> DataFrame:
    """Compare observed and predicted default rates on labelled rows per equal-width `band`; band 0 is the total.

    Non-defaulters were downsampled to the fraction `keep_rate` for training, which inflates the odds by
    1 / `keep_rate`. `corrected_rate` is the predicted rate corrected for this sampling bias.
    """
    p = F.col(PROBABILITY)
    score_band = count_below(array_literal(np.arange(1, bands) / bands), p) + 1
    banded_df = filter_labelled(scored_df).withColumn(
        "band", F.explode(F.array(F.lit(0), score_band))
    )
    rates = banded_df.groupBy("band").agg(
        F.count("*").alias("n"),
        F.sum(LABEL).alias("bad"),
        F.avg(LABEL).alias("observed_rate"),
        F.avg(p).alias("predicted_rate"),
        F.avg(F.try_divide(keep_rate * p, keep_rate * p + (1 - p))).alias(
            "corrected_rate"
        ),
    )
    edges = [(band, band / bands or 1.0) for band in range(bands + 1)]
    grid = create_local_dataframe(
        scored_df.sparkSession, edges, "band int, upper_edge double"
    )
    return grid.join(rates, "band", "left").fillna({"n": 0, "bad": 0})


def upsert_scores(
    model: CreditModel, applicants: DataFrame, batch_id: str, path: str
) -> DataFrame:
    """Score the batch named `batch_id`, upsert it into the stored scores, and return the updated table.

    Keeps the row with the latest month for each person. Ties go to the batch whose first load was most
    recent, then to the highest row ID, so replaying any batch is idempotent.
    """
    table = VersionedTable(applicants.sparkSession, path)
    current_version = table.latest()
    batch_ids = current_version.labels["deliveries"] if current_version else []
    if batch_id not in batch_ids:
        batch_ids = [*batch_ids, batch_id]

    valid_df = applicants.dropna(subset=["person_id", "anomes"])
    scored_df = model.score(valid_df).select(
        "person_id", F.lit(batch_id).alias("origin"), KEY, "anomes", PROBABILITY
    )
    if current_version:
        scored_df = scored_df.unionByName(table.read(current_version))
    ranked_df = scored_df.withColumn(
        "arrival", F.array_position(F.lit(batch_ids), F.col("origin"))
    )
    latest_df = get_latest_per_key(
        ranked_df, ["person_id"], ["anomes", "arrival", KEY]
    ).drop("arrival")
    return table.publish(latest_df, deliveries=batch_ids)
