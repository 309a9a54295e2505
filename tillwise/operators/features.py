"""Feature definitions: the columns and category levels in a feature vector, and how each is scaled."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.columns import named, numeric_columns
from tillwise.functions.labels import MISSING_LABEL
from tillwise.operators.reshape import MAX_LEVELS, CategoryLevel
from tillwise.operators.scaling import IDENTITY_SCALE, Scale, fit_element_scales
from tillwise.sources.tables import create_local_dataframe

MAX_FEATURES = 2 * MAX_LEVELS
FEATURE_SCHEMA = """
    feature string, slot int, source_column string, category string, marks_missing boolean,
    centre double, spread double
"""


@dataclass(frozen=True)
class Feature:
    """One element of a feature vector.

    For a numeric `column` it is the column's value. For a string column it is an indicator: 1 if the value
    equals `category`, or if the value is null and `marks_missing` is set; otherwise 0.
    """

    name: str
    column: str
    category: str | None = None
    marks_missing: bool = False
    scale: Scale = IDENTITY_SCALE

    @classmethod
    def of_level(cls, level: CategoryLevel) -> "Feature":
        """Create the indicator feature for a fitted category level. The 'NA' level also matches null."""
        return cls(level.name, level.column, level.value, level.value == MISSING_LABEL)

    def value(self, df: DataFrame) -> Column:
        """Return the unscaled feature value in `df`, or null for a missing numeric value."""
        return self._number() if self._is_number(df) else self._matches().cast("double")

    def scaled(self, df: DataFrame) -> Column:
        """Return the scaled feature value in `df`. Missing numeric values are imputed as 0, the scaled centre."""
        centre, spread = self.scale
        if not spread:
            return F.lit(0.0)
        if self._is_number(df):
            return F.coalesce(self.scale.apply(self._number()), F.lit(0.0))
        return F.when(self._matches(), (1 - centre) / spread).otherwise(
            (0 - centre) / spread
        )

    def _is_number(self, df: DataFrame) -> bool:
        return self.category is None and (
            not self.marks_missing or self.column in numeric_columns(df)
        )

    def _number(self) -> Column:
        # Cast explicitly, because schema inference reads a file's all-null column as string.
        return F.nanvl(named(self.column).cast("double"), F.lit(None))

    def _matches(self) -> Column:
        text = named(self.column).cast("string")
        return (
            text.eqNullSafe(self.category) | text.isNull()
            if self.marks_missing
            else text.eqNullSafe(self.category)
        )


def fit_feature_scales(df: DataFrame, features: Sequence[Feature]) -> list[Feature]:
    """Return the features with scales fitted to give mean 0 and sample standard deviation 1 on `df`."""
    values = F.array(*(feature.value(df) for feature in features))
    scales = fit_element_scales(df, values, len(features))["zscore"]
    return [replace(feature, scale=scale) for feature, scale in zip(features, scales)]


def assemble_feature_vector(
    df: DataFrame, features: Sequence[Feature], output_col: str = "features"
) -> Column:
    """Assemble the scaled features into an array column, with their names in the column metadata."""
    scaled_values = (feature.scaled(df) for feature in features)
    feature_names = [feature.name for feature in features]
    return (
        F.array(*scaled_values)
        .cast("array<double>")
        .alias(output_col, metadata={"names": feature_names})
    )


def features_to_df(spark: SparkSession, features: Sequence[Feature]) -> DataFrame:
    """Serialize the features to a DataFrame that can be saved with a model."""
    rows = [
        (f.name, slot, f.column, f.category, f.marks_missing, *f.scale)
        for slot, f in enumerate(features)
    ]
    return create_local_dataframe(spark, rows, FEATURE_SCHEMA)


def load_features(
    features_df: DataFrame, max_features: int = MAX_FEATURES
) -> list[Feature]:
    """Load saved features. If the `marks_missing` column is absent, it defaults to true where `category` is null."""
    if "marks_missing" not in features_df.columns:
        features_df = features_df.withColumn(
            "marks_missing", F.col("category").isNull()
        )
    rows = features_df.orderBy("slot").take(max_features + 1)
    if len(rows) > max_features or [row.slot for row in rows] != list(range(len(rows))):
        raise ValueError(
            f"expected at most {max_features} features, in the slots from 0 without gaps"
        )
    return [
        Feature(
            row.feature,
            row.source_column,
            row.category,
            row.marks_missing,
            Scale(row.centre, row.spread),
        )
        for row in rows
    ]
