"""Document quality scoring from a small labelled set using co-training (Blum and Mitchell, 1998).

One classifier uses text content and the other uses page metadata. In each round both score every unlabelled
document, and a sample of each one's high-confidence predictions becomes pseudo-labelled training data for the other.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import named
from tillwise.llm.batches import struct_array
from tillwise.llm.documents import stratified_sample, sanitize_text
from tillwise.llm.views import (
    Classifier,
    content_view,
    to_feature_batch,
    fit_calibration,
    fit_classifier,
    metadata_view,
    sigmoid,
)
from tillwise.operators.joins import join_lookup
from tillwise.runtime import checkpoint

VIEWS = ("content", "metadata")
SCORE_COLUMNS = ("content_score", "metadata_score", "quality_score")
# Every Nth labelled document is held out from training and used to calibrate the classifiers.
CALIBRATION_STRIDE = 4
SCORING_BATCH_SIZE = 1024
SAMPLE_ORDER = [("label", "ascending"), ("draw", "ascending")]


class CoTrainingConfig(NamedTuple):
    """Co-training hyperparameters, which also bound the size of the training sample."""

    max_labelled: int = 4000
    rounds: int = 3
    # Maximum number of pseudo-labels per view per round, and the minimum confidence they require.
    passed_per_round: int = 400
    confidence: float = 0.9
    seed: int = 0


class QualityModel(NamedTuple):
    """A classifier and its calibration for each view, and the weights that combine the calibrated views."""

    classifiers: list[Classifier]
    calibrations: np.ndarray
    combination: np.ndarray

    def probabilities(self, *views: pa.StructArray) -> np.ndarray:
        """Return each document's positive-class probability, per view and combined."""
        log_odds = (
            _compute_margins(self.classifiers, views) * self.calibrations[:, 0]
            + self.calibrations[:, 1]
        )
        combined = (log_odds * self.combination[:-1]).sum(axis=1) + self.combination[-1]
        return sigmoid(np.column_stack([log_odds, combined]))


def score_documents(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    metadata: Sequence[str] = ("source", "lang", "n_chars"),
    settings: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Return `key`, `content_score`, `metadata_score`, the combined `quality_score` and `keep` for each row.

    Scores are calibrated probabilities that the binary `label`, looked up in `labels` by `key`, is 1. `keep` is
    true when `quality_score` is at least 0.5. Labelled documents are scored too. Each text is read once, in full.

    Null or blank text scores 0, and null metadata is treated as a separate value. Non-binary labels, labels with
    a null key and conflicting labels are ignored; duplicates count once. If either class has no examples, every
    text gets the smoothed positive rate (0.5 with no labels). Rows with null or duplicate keys are all scored.
    Other columns are ignored, and empty input returns no rows.
    """
    views = checkpoint(
        docs.select(
            named(key).alias("key"),
            sanitize_text(text).rlike(r"\S").alias("has_text"),
            content_view(sanitize_text(text)).alias("content"),
            metadata_view(docs, sanitize_text(text), metadata).alias("metadata"),
        )
    )
    model = co_train(
        views.filter("has_text"), _get_consistent_labels(labels, key, label), settings
    )
    scores = (
        _scores(model)
        if isinstance(model, QualityModel)
        else dict.fromkeys(SCORE_COLUMNS, F.lit(model))
    )
    columns = (
        F.when(F.col("has_text"), scores[name]).otherwise(0.0).alias(name)
        for name in SCORE_COLUMNS
    )
    return views.select(F.col("key").alias(key), *columns).withColumn(
        "keep", F.col("quality_score") >= 0.5
    )


def _get_consistent_labels(labels: DataFrame, key: str, label: str) -> DataFrame:
    is_binary = F.col("label").isin(0, 1)
    valid_df = labels.select(
        named(key).alias("key"), named(label).try_cast("double").alias("label")
    ).filter(is_binary)
    consistent_df = (
        valid_df.groupBy("key").agg(F.avg("label").alias("label")).filter(is_binary)
    )
    return consistent_df.select("key", F.col("label").cast("int"))


def co_train(
    views: DataFrame, labels: DataFrame, settings: CoTrainingConfig
) -> QualityModel | float:
    """Fit a model by co-training, or return the smoothed positive rate if either class has no examples.

    Labels are joined to the keys only, and the bounded sample is broadcast to avoid shuffling the full views.
    """
    views = views.select(
        "key", *VIEWS, F.xxhash64(*VIEWS, F.lit(settings.seed)).alias("draw")
    )
    labelled = checkpoint(
        join_lookup(
            views.select("key", "draw"), labels, ["key"], "inner", salt=False
        ).drop("key")
    )
    counts = dict(labelled.groupBy("label").count().collect())
    pos_rate = (counts.get(1, 0) + 1) / (sum(counts.values()) + 2)
    sampled_df = F.broadcast(
        stratified_sample(
            labelled, counts, _compute_class_quotas(settings.max_labelled, pos_rate)
        )
    )
    sample = (
        views.join(sampled_df, "draw")
        .dropDuplicates(["label", "draw"])
        .select("label", *VIEWS, "draw")
    )
    sample = sample.toArrow().sort_by(SAMPLE_ORDER)
    if len(sample["label"].unique()) < 2:
        return pos_rate

    held_out = np.arange(len(sample)) % CALIBRATION_STRIDE == CALIBRATION_STRIDE - 1
    train_set = sample.filter(~held_out)
    calibration_set = sample.filter(held_out)
    pseudo_labels = [train_set.slice(0, 0) for _ in VIEWS]
    model = _fit_quality_model(train_set, pseudo_labels, calibration_set)
    for round_idx in range(settings.rounds):
        candidates = _sample_pseudo_labels(
            views, labels, model, pos_rate, settings, round_idx
        )
        for student, new_rows in enumerate(reversed(candidates)):
            new_rows = new_rows.filter(
                pc.invert(pc.is_in(new_rows["draw"], pseudo_labels[student]["draw"]))
            )
            pseudo_labels[student] = pa.concat_tables(
                [pseudo_labels[student], new_rows.cast(train_set.schema)]
            )
        model = _fit_quality_model(train_set, pseudo_labels, calibration_set)
    return model


def _compute_class_quotas(total: int, pos_rate: float) -> dict[int, int]:
    """Allocate `total` rows in proportion to the class balance, with at least 10% for the minority class."""
    n_positive = round(total * min(max(pos_rate, 0.1), 0.9))
    return {0: total - n_positive, 1: n_positive}


def _sample_pseudo_labels(
    views: DataFrame,
    labels: DataFrame,
    model: QualityModel,
    pos_rate: float,
    settings: CoTrainingConfig,
    round_idx: int,
) -> list[pa.Table]:
    """Draw a new sample of each view's high-confidence predictions, excluding documents with a ground-truth label."""

    def encode_prediction(teacher: int) -> Column:
        score = F.col("scores")[SCORE_COLUMNS[teacher]]
        return 2 * teacher + F.when(score >= settings.confidence, 1).when(
            score <= 1 - settings.confidence, 0
        )

    strata = F.explode(
        F.array_compact(F.array(encode_prediction(0), encode_prediction(1)))
    )
    hash_cols = F.col("draw").alias("document"), F.xxhash64(
        "draw", F.lit(round_idx)
    ).alias("draw")
    confident_df = views.withColumn("scores", _scores(model)).select(
        "key", strata.alias("label"), *VIEWS, *hash_cols
    )
    class_quotas = _compute_class_quotas(settings.passed_per_round, pos_rate)
    quotas = {
        2 * teacher + label: quota
        for teacher in (0, 1)
        for label, quota in class_quotas.items()
    }
    sample = stratified_sample(
        confident_df, dict(confident_df.groupBy("label").count().collect()), quotas
    )
    sample = sample.join(labels, "key", "left_anti").toArrow().sort_by(SAMPLE_ORDER)
    teachers, predictions = np.divmod(sample["label"].to_numpy(), 2)
    candidates = pa.table(
        {
            "label": predictions,
            **{view: sample[view] for view in VIEWS},
            "draw": sample["document"],
        }
    )
    return [candidates.filter(teachers == teacher) for teacher in (0, 1)]


def _fit_quality_model(
    train_set: pa.Table, pseudo_labels: list[pa.Table], calibration_set: pa.Table
) -> QualityModel:
    classifiers = []
    for view, pseudo_labelled in zip(VIEWS, pseudo_labels):
        rows = pa.concat_tables([train_set, pseudo_labelled])
        classifiers.append(
            fit_classifier(
                to_feature_batch(rows[view].combine_chunks()), rows["label"].to_numpy()
            )
        )
    y_true = calibration_set["label"].to_numpy()
    margins = _compute_margins(
        classifiers, [calibration_set[view].combine_chunks() for view in VIEWS]
    )
    calibrations = np.stack(
        [fit_calibration(column[:, None], y_true) for column in margins.T]
    )
    combination = fit_calibration(
        margins * calibrations[:, 0] + calibrations[:, 1], y_true
    )
    return QualityModel(classifiers, calibrations, combination)


def _compute_margins(
    classifiers: list[Classifier], views: Sequence[pa.StructArray]
) -> np.ndarray:
    if not len(views[0]):
        return np.empty((0, len(views)))
    return np.column_stack(
        [
            classifier.margins(to_feature_batch(view))
            for classifier, view in zip(classifiers, views)
        ]
    )


def _scores(model: QualityModel) -> Column:
    @F.arrow_udf(", ".join(f"{name} double" for name in SCORE_COLUMNS))
    def score(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for views in batches:
            for start in range(0, len(views[0]), SCORING_BATCH_SIZE):
                probabilities = model.probabilities(
                    *(view[start : start + SCORING_BATCH_SIZE] for view in views)
                )
                yield struct_array(**dict(zip(SCORE_COLUMNS, probabilities.T)))

    return score(*VIEWS)
