"""Tests that every report returns one row per document, even when the corpus contains no words."""

import pytest

from tests.llm.corpus import documents
from tillwise.llm import queries
from tillwise.llm.documents import SCHEMAS
from tillwise.sources.tables import create_local_dataframe

REPORTS = [
    queries.leaked_credentials,
    queries.near_duplicates,
    queries.personal_data_spans,
    queries.benchmark_leaks,
    queries.piece_ids,
    queries.predicted_languages,
    queries.deduplicated_lines,
    queries.quality_scores,
    queries.document_token_counts,
]
ROWS_WITHOUT_WORDS = [
    (1, None, "aa"),
    (1, None, "aa"),
    (2, "", "bb"),
    (3, "!", "aa"),
    (4, "?", "bb"),
    (None, None),
]


@pytest.fixture(scope="module")
def wordless_dir(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("wordless")
    documents(spark, ROWS_WITHOUT_WORDS).write.parquet(f"{folder}/documents.parquet")
    create_local_dataframe(
        spark, [(1, None), (None, "")], SCHEMAS["benchmark"]
    ).write.parquet(f"{folder}/benchmark.parquet")
    create_local_dataframe(
        spark, [(3, 0, None), (4, 1, None)], SCHEMAS["labels"]
    ).write.parquet(f"{folder}/labels.parquet")
    return str(folder)


@pytest.mark.parametrize("report", REPORTS)
def test_report_handles_corpus_without_words(spark, wordless_dir, report):
    result = report(spark, wordless_dir)
    assert sorted(row.doc_id or 0 for row in result.collect()) == [0, 1, 1, 2, 3, 4]
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan
        for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
    )
