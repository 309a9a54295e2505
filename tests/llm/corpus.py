"""Helpers for building small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.documents import SCHEMAS
from tillwise.sources.tables import create_local_dataframe

SYLLABLES = {
    "aa": "ka ki ku ta to na ni mo ra shi yu wa".split(),
    "bb": "str sch en ung ber ach eit ver ü ling ge zw".split(),
    "cc": "eau oi que lle ment é ou tre ai ç eux la".split(),
}

# Intermediate column names used by the operators, for testing name collisions.
INTERNAL_COLUMN_NAMES = """doc _doc0 _result0 _found0 _place0 _turn0 _windows0 key label draw hash first last start end
    word uses item seed tokens scope rank root leader content metadata has_text a.b""".split()


def generate_text(seed: int, n_words: int, lang: str = "aa") -> str:
    """Generate `n_words` words in a synthetic language. The output is deterministic for a given seed."""
    rng = random.Random(f"{seed}{lang}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "x",
    "12 34 !!!",
    "Zwei  Wörter\n\n\nİstanbul ΣΊΣΥΦΟΣ é \x00    ",
    "😀 naïve 日本語のテキスト 𝔘𝔫𝔦 <s> <|endoftext|> it's   done  ",
    "a" * 30_000,
    "word " * 3_000,
    "\n".join(generate_text(seed, 40) for seed in range(1_500)),
]


def make_edge_case_rows(*texts: str) -> list[tuple]:
    """Build (doc_id, text) rows from the edge cases and `texts`, plus a duplicate row, a duplicate key and two null keys."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, *texts]))
    return [
        *rows,
        rows[-1],
        (rows[-1][0], generate_text(901, 30)),
        (None, generate_text(902, 30)),
        (None, None),
    ]


def documents(spark: SparkSession, rows: list[tuple], *extra_columns: str) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text[, lang]) rows, with `extra_columns` set to a sentinel value."""
    padded_rows = [(*row, None, None, None)[:5] for row in rows]
    return create_local_dataframe(spark, padded_rows, SCHEMAS["documents"]).withColumns(
        dict.fromkeys(extra_columns, F.lit("mine"))
    )


def assert_extra_columns_preserved(result_df: DataFrame, rows: list) -> None:
    """Assert that `result_df` has unique column names and the extra columns are unchanged in its collected `rows`."""
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert {row[name] for row in rows for name in INTERNAL_COLUMN_NAMES} == {"mine"}
