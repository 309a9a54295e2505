"""Questionnaire export format, column definitions and answer counts."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.labels import Bins, band
from tillwise.operators.joins import upsert_by_key
from tillwise.operators.reshape import crosstab, unpivot_non_null
from tillwise.sources.delimited import DelimitedFormat
from tillwise.sources.store import VersionedTable
from tillwise.sources.tables import QUESTIONNAIRE_SCHEMA

EXPORT_FORMAT = DelimitedFormat(QUESTIONNAIRE_SCHEMA)
RESPONDENT_ID_COL = "respondent_id"

# Columns for the segmentation questions, the monthly usage of each service, and the fees paid.
QUESTION_COLS = ("p1", "p2", "p5", "p6", "p7", "p9", "p11", "p12")
USAGE_COLS = (
    "cartao_cred",
    "cartao_deb",
    "poupanca",
    "outros_inv",
    "emprestimo",
    "pagamento",
    "transferencia",
    "cheque_especial",
    "outros",
)
FEE_COLS = (
    "pg_tarifa_cesta",
    "pg_anuidade",
    "pg_transferencia",
    "pg_saque",
    "pg_falar_gerente",
    "pg_nao_sabe",
    "pg_outros",
)

# The respondents' age bands; the last has no upper bound, despite its label.
AGE_BANDS = Bins((18, 35, 60, math.inf), ("18-35 anos", "35-60 anos", "60-100 anos"))


def filter_identified_responses(responses: DataFrame) -> DataFrame:
    """Keep responses with a non-null respondent ID."""
    return responses.filter(F.col(RESPONDENT_ID_COL).isNotNull())


def unpivot_answers(
    responses: DataFrame,
    id_cols: Sequence[str] = (),
    question_cols: Sequence[str] = QUESTION_COLS,
) -> DataFrame:
    """Unpivot to one row per response and answered `question`, with its `answer` and `id_cols`."""
    return unpivot_non_null(responses, id_cols, question_cols, "question", "answer")


def count_answers(responses: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count identified responses per question and answer as `n`. Also supports streaming DataFrames."""
    return (
        unpivot_answers(filter_identified_responses(responses), by)
        .groupBy(*by, "question", "answer")
        .agg(F.count("*").alias("n"))
    )


def count_answers_by_age_band(responses: DataFrame) -> DataFrame:
    """Count responses per question, answer and age band; `no_band` covers minors and missing ages."""
    pivot_values = dict(
        zip(
            ("age_18_35", "age_35_60", "age_60_up", "no_band"),
            (*AGE_BANDS.labels, None),
        )
    )
    answers = unpivot_answers(responses, ["idade"]).withColumn(
        "age_band", band(F.col("idade"), AGE_BANDS)
    )
    return crosstab(answers, ["question", "answer"], "age_band", pivot_values)


def upsert_wave(responses: DataFrame, wave: int, path: str) -> DataFrame:
    """Upsert a wave's answer counts into the stored profiles and return the result.

    All earlier counts are replaced for respondents in this wave, even for questions they left unanswered.
    Counts from later waves take precedence, so reprocessing any wave is idempotent.
    """
    table = VersionedTable(responses.sparkSession, path)
    profiles = count_answers(responses, [RESPONDENT_ID_COL]).withColumn(
        "wave", F.lit(wave)
    )
    if version := table.latest():
        stored = table.read(version)
        is_later_wave = F.col("wave") > wave
        profiles = upsert_by_key(
            stored.filter(~is_later_wave), profiles, [RESPONDENT_ID_COL]
        )
        if version.labels["last_wave"] > wave:
            profiles = upsert_by_key(
                profiles, stored.filter(is_later_wave), [RESPONDENT_ID_COL]
            )
            wave = version.labels["last_wave"]
    return table.publish(profiles, last_wave=wave)
