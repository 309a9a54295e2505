"""Filter loans for score evaluation and rank the loan portfolio by risk."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.operators.ordering import add_row_numbers, sort_rows
from tillwise.sources.store import publish

LABEL_COL = "defaulted"
SCORE_COL = "bureau_score"


def has_valid_score() -> Column:
    """Return a predicate for bureau scores in [0, 1], excluding null, NaN and sentinel values such as -1."""
    return F.col(SCORE_COL).between(0.0, 1.0)


def filter_known_outcomes(loans: DataFrame) -> DataFrame:
    """Keep rows with a label of 0 or 1 and a valid score. Loans are not deduplicated."""
    return loans.filter(F.col(LABEL_COL).isin(0, 1) & has_valid_score())


def export_risk_ranking(loans: DataFrame, path: str) -> DataFrame:
    """Deduplicate loans, rank them by descending score with nulls last, and write them to CSV in rank order."""
    loan_scores = loans.groupBy("loan_id").agg(
        F.max(F.when(has_valid_score(), F.col(SCORE_COL))).alias("score")
    )
    ranking = add_row_numbers(
        sort_rows(loan_scores, ["score", "loan_id"], descending=["score"]), "ranking"
    )
    publish(ranking, path, "csv")
    return ranking
