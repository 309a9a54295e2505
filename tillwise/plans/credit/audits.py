"""Data quality checks to run on the training and test sets before modelling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.columns import filter_by_prefix
from tillwise.functions.labels import label_or_missing
from tillwise.operators.aggregates import column_statistics, missing_cells
from tillwise.operators.reshape import crosstab
from tillwise.operators.selection import is_complete
from tillwise.plans.credit.preparation import (
    CATEGORICAL_COLUMNS,
    KEY,
    REQUIRED_PREFIXES,
    ZERO_FILL_PREFIXES,
    figures,
    union_train_test,
)
from tillwise.sources.tables import create_local_dataframe


def audit_category_levels(train: DataFrame, test: DataFrame) -> DataFrame:
    """Count rows per category level in each split and flag whether the level occurs in train, test or both."""
    category_exprs = {
        name: label_or_missing(F.col(name)) for name in CATEGORICAL_COLUMNS
    }
    long_df = (
        union_train_test(train, test)
        .withColumns(category_exprs)
        .unpivot("origin", list(category_exprs), "column_name", "category")
    )
    pivot_cols = {"train_rows": "train", "test_rows": "test"}
    seen_in = F.when(F.col("test_rows") == 0, "train_only").when(
        F.col("train_rows") == 0, "test_only"
    )
    counts = crosstab(long_df, ["column_name", "category"], "origin", pivot_cols)
    return counts.withColumn("seen_in", seen_in.otherwise("both"))


def missing_by_stage(applicants: DataFrame) -> DataFrame:
    """Compute the fraction of missing values before cleaning and after each of the two rules, in a single scan."""
    value_cols = [name for name in applicants.columns if name != KEY]
    unfilled_cols = [
        name
        for name in value_cols
        if name not in filter_by_prefix(value_cols, ZERO_FILL_PREFIXES)
    ]
    missing_counts = applicants.select(
        missing_cells(applicants, value_cols).alias("raw"),
        missing_cells(applicants, unfilled_cols).alias("zero_filled"),
        is_complete(applicants, REQUIRED_PREFIXES).alias("stays"),
    ).withColumn("required_present", F.when(F.col("stays"), F.col("zero_filled")))
    stage_aggs = (
        F.struct(
            F.lit(stage).alias("stage"),
            F.count(stage).alias("n_rows"),
            F.coalesce(F.sum(stage), F.lit(0)).alias("missing_cells"),
        )
        for stage in ("raw", "zero_filled", "required_present")
    )
    totals = missing_counts.agg(F.array(*stage_aggs).alias("stages")).select(
        F.inline("stages")
    )
    return totals.withColumn(
        "missing_share",
        F.try_divide("missing_cells", F.col("n_rows") * len(value_cols)),
    )


def screen_columns(train: DataFrame, test: DataFrame) -> DataFrame:
    """Compute summary statistics per numeric feature and split; `keep` flags those that vary in the training set."""
    numeric_cols = figures(train)
    join_keys = ["origin", "column_name"]
    expected_keys = [
        (origin, name) for origin in ("train", "test") for name in numeric_cols
    ]
    varies_in_train = (F.col("origin") == "train") & (
        F.col("least") < F.col("greatest")
    ).eqNullSafe(True)
    return (
        create_local_dataframe(
            train.sparkSession, expected_keys, "origin string, column_name string"
        )
        .join(
            column_statistics(
                union_train_test(train, test), numeric_cols, by=["origin"]
            ),
            join_keys,
            "left",
        )
        .fillna({"n_present": 0})
        .withColumn(
            "keep", F.bool_or(varies_in_train).over(Window.partitionBy("column_name"))
        )
        .drop("least", "greatest")
    )
