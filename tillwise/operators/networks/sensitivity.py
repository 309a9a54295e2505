"""Sensitivity analysis for single-output networks: compare predictions with features at -1 and +1 standard deviation.

`features_df` maps each `feature` of the network to its vector index, `slot`. The network takes standardized
vectors, so the all-zero vector represents the average record.
"""

from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise.operators.blocks import to_matrix
from tillwise.operators.networks.layers import Network, predict
from tillwise.operators.networks.scoring import make_scoring_udf

PROBE_VALUES = {"low": -1.0, "high": 1.0}
REASON_SCHEMA = "source_column string, probability double, prob_neutral double, effect double, ranking int"


def compute_feature_sensitivity(
    features_df: DataFrame, network: Network, ties_by: str = "slot"
) -> DataFrame:
    """Score each feature alone at -1 (`prob_inf`) and +1 (`prob_sup`), and rank by absolute difference (`amp_prob`)."""
    score_udf = make_scoring_udf(features_df.sparkSession, network)
    prob_low, prob_high = (
        score_udf(_probe(network, slot=value))[0] for value in PROBE_VALUES.values()
    )
    return (
        features_df.withColumns({"prob_inf": prob_low, "prob_sup": prob_high})
        .withColumn("amp_prob", F.abs(F.col("prob_sup") - F.col("prob_inf")))
        .withColumn(
            "ranking", F.row_number().over(Window.orderBy(F.desc("amp_prob"), ties_by))
        )
        .select(
            F.col("feature").alias("variavel"),
            "prob_inf",
            "prob_sup",
            "amp_prob",
            "ranking",
        )
    )


def compute_pair_sensitivity(features_df: DataFrame, network: Network) -> DataFrame:
    """Score each feature pair at all four low/high combinations; `amp_prob` is the range of the probabilities."""
    score_udf = make_scoring_udf(features_df.sparkSession, network)
    prob_exprs = {
        f"p_{a}_{b}": score_udf(
            _probe(network, slot_a=PROBE_VALUES[a], slot_b=PROBE_VALUES[b])
        )[0]
        for a, b in product(PROBE_VALUES, repeat=2)
    }
    a_df, b_df = (
        features_df.select("feature", "slot").toDF(
            f"feature_{suffix}", f"slot_{suffix}"
        )
        for suffix in "ab"
    )
    preceding_slots = F.explode(F.sequence(F.lit(0), F.col("slot_b") - 1))
    pairs_df = (
        b_df.filter(F.col("slot_b") > 0)
        .withColumn("slot_a", preceding_slots)
        .join(a_df, "slot_a")
    )
    prob_range = F.greatest(*prob_exprs) - F.least(*prob_exprs)
    return pairs_df.withColumns(prob_exprs).select(
        "feature_a", "feature_b", *prob_exprs, prob_range.alias("amp_prob")
    )


def compute_portfolio_sensitivity(
    df: DataFrame, vector_col: str, features_df: DataFrame, network: Network
) -> DataFrame:
    """Set each feature to -1 and +1 in every record; return the mean probabilities and mean absolute difference.

    Each task perturbs its own batches and emits partial sums, so perturbed vectors are never materialized as rows.
    """
    architecture = network.architecture
    broadcast_params = df.sparkSession.sparkContext.broadcast(network.parameters)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        float64_network = Network(
            architecture, broadcast_params.value.astype(np.float64)
        )
        for batch in batches:
            inputs = to_matrix(batch[vector_col], architecture.width)
            sums = []
            for slot in range(architecture.width):
                mask = np.arange(architecture.width) == slot
                prob_low, prob_high = (
                    predict(float64_network, np.where(mask, value, inputs))
                    for value in PROBE_VALUES.values()
                )
                abs_diff_sum = np.abs(prob_high - prob_low).sum()
                sums.append(
                    {
                        "slot": slot,
                        "n": len(inputs),
                        "low": prob_low.sum(),
                        "high": prob_high.sum(),
                        "gap": abs_diff_sum,
                    }
                )
            yield pa.RecordBatch.from_pylist(sums)

    partial_sums_df = df.select(vector_col).mapInArrow(
        compute_partial_sums, "slot long, n long, low double, high double, gap double"
    )
    totals_df = partial_sums_df.groupBy("slot").agg(
        *(F.sum(name).alias(name) for name in partial_sums_df.columns[1:])
    )
    return features_df.join(totals_df, "slot", "left").select(
        F.col("feature").alias("variavel"),
        F.coalesce("n", F.lit(0)).alias("applicants"),
        F.try_divide("low", "n").alias("prob_inf"),
        F.try_divide("high", "n").alias("prob_sup"),
        F.try_divide("gap", "n").alias("mean_amp"),
    )


def explain_scores_above_cutoff(
    df: DataFrame,
    vector_col: str,
    source_cols: Sequence[str],
    network: Network,
    cutoff: float,
) -> DataFrame:
    """Explain the records whose `probability` exceeds `cutoff`, with one row per record and `source_column`.

    `source_cols` gives the source column of each slot. `prob_neutral` is the prediction with all of that column's
    slots set to 0, their centre, and `effect` is `probability` minus `prob_neutral`. `ranking` orders a record's
    columns by descending effect, breaking ties by first slot. Runs within each partition, without a shuffle.
    """
    architecture = network.architecture
    distinct_cols = list(dict.fromkeys(source_cols))
    slot_masks = np.array(distinct_cols)[:, None] == np.array(source_cols)
    broadcast_params = df.sparkSession.sparkContext.broadcast(network.parameters)

    def explain_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        float64_network = Network(
            architecture, broadcast_params.value.astype(np.float64)
        )
        for batch in batches:
            inputs = to_matrix(batch[vector_col], architecture.width)
            probs = predict(float64_network, inputs)
            flagged_indices = np.flatnonzero(probs > cutoff)
            neutral_probs = np.hstack(
                [
                    predict(float64_network, np.where(mask, 0, inputs[flagged_indices]))
                    for mask in slot_masks
                ]
            )
            effects = probs[flagged_indices] - neutral_probs
            ranking = np.argsort(-effects, kind="stable").argsort().astype(np.int32) + 1
            yield (
                batch.drop_columns(vector_col)
                .take(flagged_indices.repeat(len(distinct_cols)))
                .append_column(
                    "source_column",
                    pa.array(distinct_cols * len(flagged_indices), pa.string()),
                )
                .append_column(
                    "probability", probs[flagged_indices].repeat(len(distinct_cols))
                )
                .append_column("prob_neutral", neutral_probs.ravel())
                .append_column("effect", effects.ravel())
                .append_column("ranking", ranking.ravel())
            )

    return df.mapInArrow(
        explain_batches,
        StructType([*df.drop(vector_col).schema, *StructType.fromDDL(REASON_SCHEMA)]),
    )


def _probe(network: Network, **slot_values: float) -> Column:
    """Build a zero vector with selected slots set; each keyword names the column holding that value's slot index."""
    slots = F.sequence(F.lit(0), F.lit(network.architecture.width - 1))
    return F.transform(
        slots,
        lambda slot: F.coalesce(
            *(F.when(slot == F.col(c), v) for c, v in slot_values.items()), F.lit(0.0)
        ),
    )
