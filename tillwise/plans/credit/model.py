"""Training, persistence and scoring for the credit default neural network."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.metrics import APPROVAL_CUTOFF
from tillwise.operators.cleaning import fill_constant
from tillwise.operators.features import (
    MAX_FEATURES,
    Feature,
    features_to_df,
    assemble_feature_vector,
    load_features,
)
from tillwise.operators.networks.history import cross_entropy, is_right
from tillwise.operators.networks.layers import Architecture, Network
from tillwise.operators.networks.optimizers import Adam
from tillwise.operators.networks.scoring import (
    load_network,
    make_scoring_udf,
    network_to_df,
)
from tillwise.operators.networks.sensitivity import (
    compute_feature_sensitivity,
    explain_scores_above_cutoff,
)
from tillwise.operators.networks.training import (
    AtLeast,
    Recipe,
    examples,
    train_network,
)
from tillwise.operators.selection import is_complete
from tillwise.plans.credit import preparation
from tillwise.plans.credit.preparation import KEY, LABEL, PreparedDataset
from tillwise.runtime import spread
from tillwise.sources.store import publish, read_versioned_table

NETWORK_NAME = "credit"
PROBABILITY = "prev_prob"

# Hyperparameters. Dropout rates apply to the input, then after each hidden layer.
HIDDEN_LAYER_SIZES = (512, 512, 64)
DROPOUT_RATES = (0.0, 0.4, 0.4, 0.3)
EPOCHS = 100
BATCH_SIZE = 256
WORKERS = AtLeast(4)

HISTORY_METRICS = {
    "loss": cross_entropy,
    "acc_12": partial(is_right, cutoff=APPROVAL_CUTOFF),
}


def architecture(features: Sequence[Feature]) -> Architecture:
    """Build the credit network's architecture for the given features."""
    return Architecture((len(features),), HIDDEN_LAYER_SIZES, DROPOUT_RATES)


@dataclass(frozen=True)
class CreditModel:
    """A neural network and its input feature definitions."""

    features: list[Feature]
    network: Network

    @classmethod
    def from_tables(
        cls,
        features_df: DataFrame,
        weights_df: DataFrame,
        max_features: int = MAX_FEATURES,
    ) -> "CreditModel":
        """Build a model from its feature and weight tables."""
        features = load_features(features_df, max_features)
        return cls(
            features, load_network(weights_df, NETWORK_NAME, architecture(features))
        )

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, max_features: int = MAX_FEATURES
    ) -> "CreditModel":
        """Load a model written to `folder` by `save`."""
        features_df, weights_df = (
            read_versioned_table(spark, f"{folder}/{name}")
            for name in ("inputs", "weights")
        )
        return cls.from_tables(features_df, weights_df, max_features)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the features and weights in the format that `from_tables` reads."""
        publish(features_to_df(spark, self.features).coalesce(1), f"{folder}/inputs")
        publish(network_to_df(spark, self.network, NETWORK_NAME), f"{folder}/weights")

    def score(
        self,
        applicants: DataFrame,
        cutoff: float = APPROVAL_CUTOFF,
        rescale: bool = False,
    ) -> DataFrame:
        """Add the probability of default and an `approved` flag, dropping applicants missing a required feature."""
        prepared_df = preparation.prepare_applicants(
            spread(applicants), self.features, rescale
        )
        probability = make_scoring_udf(prepared_df.sparkSession, self.network)(
            F.col("features")
        )[0]
        scored_df = prepared_df.withColumn(PROBABILITY, probability).drop("features")
        return scored_df.withColumn("approved", F.col(PROBABILITY) <= cutoff)

    def decide(
        self, applicants: DataFrame, cutoff: float = APPROVAL_CUTOFF
    ) -> DataFrame:
        """Add a `decision` (approved, declined or incomplete) to every row of a batch or streaming DataFrame."""
        filled_df = fill_constant(applicants, preparation.ZERO_FILL_PREFIXES)
        feature_vector = F.when(
            is_complete(filled_df, preparation.REQUIRED_PREFIXES),
            assemble_feature_vector(filled_df, self.features),
        )
        probability = F.col(PROBABILITY)
        decision = F.when(probability > cutoff, "declined").when(
            probability <= cutoff, "approved"
        )
        scored_df = filled_df.withColumn(
            PROBABILITY,
            make_scoring_udf(filled_df.sparkSession, self.network)(feature_vector)[0],
        )
        return scored_df.withColumn("decision", decision.otherwise("incomplete"))

    def decline_reasons(
        self, applicants: DataFrame, cutoff: float = APPROVAL_CUTOFF
    ) -> DataFrame:
        """Rank each declined application's input columns by how much they raise its probability of default."""
        prepared_df = preparation.prepare_applicants(
            spread(applicants), self.features
        ).select(KEY, "features")
        reasons = explain_scores_above_cutoff(
            prepared_df,
            "features",
            [feature.column for feature in self.features],
            self.network,
            cutoff,
        )
        return reasons.withColumnRenamed("probability", PROBABILITY)

    def sensitivity(self, spark: SparkSession) -> DataFrame:
        """Rank features by how much each one alone changes an average applicant's probability of default."""
        return compute_feature_sensitivity(
            features_to_df(spark, self.features), self.network, ties_by="feature"
        )


def train_credit_model(
    training: PreparedDataset,
    folder: str,
    validation: DataFrame | None = None,
    seed: int = 0,
    epochs: int = EPOCHS,
    workers: int = WORKERS,
) -> tuple[CreditModel, DataFrame]:
    """Train the network, resuming from `<folder>/progress`, and save it to `<folder>/model`.

    Returns the model and its training history. Per-epoch loss and accuracy are computed only if a
    prepared `validation` set is given.
    """
    training_config = Recipe(
        architecture(training.features), Adam(), epochs, BATCH_SIZE, workers, seed
    )
    validation_examples = None
    metrics = None
    if validation is not None:
        validation_examples = examples(
            preparation.filter_labelled(validation), KEY, LABEL, "features"
        )
        metrics = HISTORY_METRICS
    train_examples = examples(training.rows, KEY, LABEL, "features")
    network, history = train_network(
        train_examples,
        training_config,
        f"{folder}/progress",
        validation_examples,
        metrics,
    )
    model = CreditModel(training.features, network)
    model.save(train_examples.sparkSession, f"{folder}/model")
    return model, history
