"""Schemas for the bank's tables, and helpers to read them by path or catalog name."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# One row per applicant and month (`anomes`, as yyyyMM): the label, product, occupation and 13 numeric features.
CREDIT_SCHEMA = """
    row_id bigint, person_id bigint, anomes int, defaulted int, categorica1 string, categorica2 string,
    variavel_inquiries double, variavel_arrears double, variavel_cards double,
    vlr_income double, vlr_debt double, vlr_savings double, var_grade double, var_tenure double,
    age double, utilization double, balance_trend double, form_version double, old_rating double
"""

# The 34 questionnaire fields, in export file order.
QUESTIONNAIRE_SCHEMA = """
    respondent_id bigint, p1 string, p2 string,
    cartao_cred double, cartao_deb double, poupanca double, outros_inv double, emprestimo double,
    pagamento double, transferencia double, cheque_especial double, outros double,
    p3 string, p4 string,
    pg_tarifa_cesta double, pg_anuidade double, pg_transferencia double, pg_saque double,
    pg_falar_gerente double, pg_nao_sabe double, pg_outros double,
    p5 string, p6 string, p7 string, p8 string, p9 string, p10 string, p11 string, p12 string,
    idade int, sexo string, cidade_vive string, estado string, atividade string
"""

SCHEMAS = {
    # One row per account and holder. Account IDs are unique only within a branch.
    "bank_accounts": """
        account_id bigint, branch string, person_id bigint, person_type int,
        born_on date, opened_on date, capital_on date, unit_code string
    """,
    # One row per recorded closure; `loaded_at` is the ingestion timestamp.
    "account_closures": """
        account_id bigint, branch string, closed_on date, reason string, loaded_at timestamp_ntz
    """,
    # Town demographics for each service unit of a branch, from a manually maintained file.
    "unit_population": """
        unit string, branch string, population double, households double, area_km2 double,
        urban_share double, mean_income double, bank_outlets double
    """,
    "credit_train": CREDIT_SCHEMA,
    "credit_test": CREDIT_SCHEMA,
    # One row per report of a loan's outcome, with the default probability quoted by a credit bureau.
    "loan_outcomes": """
        loan_id bigint, person_id bigint, branch string, anomes int,
        bureau_score double, defaulted int, reported_at timestamp_ntz
    """,
    # The first survey wave as parsed responses, and the second as raw export lines.
    "survey_responses": QUESTIONNAIRE_SCHEMA,
    "survey_lines": "line_no bigint, raw_text string",
    # Labelled handwritten digits with pixel values from 0 (background) to 255 (ink), and new scans as binary files.
    "digit_images": """
        image_id bigint, split string, digit int, height int, width int, channels int, pixels array<float>
    """,
    "digit_files": "file_id bigint, file_name string, saved_at timestamp_ntz, file_bytes binary",
    # Saved neural networks: the credit network's ordered input features, and one row of weights per neuron or filter.
    "net_inputs": """
        feature string, slot int, source_column string, category string, centre double, spread double
    """,
    "net_weights": "neuron_key string, net string, layer int, neuron int, bias float, weights array<float>",
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of the Parquet table `name` under `data_dir`."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a bank table with its declared schema, which avoids a Spark job to read the Parquet footers."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def scan_table(spark: SparkSession, name: str, cache: bool = False) -> DataFrame:
    """Read a catalog table or view, optionally caching it on the executors for repeated queries."""
    if cache:
        spark.catalog.cacheTable(name)
    return spark.table(name)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as a lookup table or model statistics.

    Using Arrow gives the optimizer size statistics and avoids needing a Python worker to read the rows.
    """
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Create or replace the temporary view `name` from `df` and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def query_view(df: DataFrame, name: str, sql: str, **parameters) -> DataFrame:
    """Register `df` as the temporary view `name` and run an ad hoc query with optional `:named` parameters."""
    return register_view(df, name).sparkSession.sql(sql, args=parameters or None)
