"""Per-stage and end-to-end tests for the corpus pipeline. All text is synthetic."""

import subprocess
import sys

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext, cloudpickle
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.corpus import (
    SYLLABLES,
    INTERNAL_COLUMN_NAMES,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows_equal, collect_sorted_rows
from tillwise.llm.documents import SCHEMAS, load_corpus_table, get_tokenizer_path
from tillwise.llm.personal_data import build_scanner
from tillwise.llm.pre_tokens import read_pre_tokenizer
from tillwise.llm.queries import COUNTING_TOKENIZER, SENTENCEPIECE_MODEL
from tillwise.llm.simhash import simhash
from tillwise.sources.tables import create_local_dataframe

BENCHMARK_ITEM = generate_text(5000, 30)
FOOTER = "ka ki\nku ta\nto na"


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, generate_text(doc_id, 60, lang), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 30, 100)
    ]
    rows += [
        (1, " ".join(generate_text(40, 30, lang) for lang in SYLLABLES)),
        (2, f"{generate_text(41, 40)}\n{FOOTER}"),
        (3, f"{generate_text(42, 40)}\n{FOOTER}"),
        (4, generate_text(43, 3000)),
        (5, generate_text(43, 3000) + " ka"),
        (6, f"{generate_text(44, 40)} {BENCHMARK_ITEM}"),
    ]
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    create_local_dataframe(
        spark, [(1, BENCHMARK_ITEM)], SCHEMAS["benchmark"]
    ).write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_pipeline_applies_all_stages_and_keeps_clean_documents(
    spark, corpus_dir, tmp_path
):
    tokenized = {
        row.doc_id: row
        for row in corpus_pipeline.run(spark, corpus_dir, str(tmp_path)).collect()
    }
    stage_rows = (
        spark.read.parquet(f"{tmp_path}/{name}").collect()
        for name, _ in corpus_pipeline.STAGES
    )
    stage_outputs = [{row.doc_id: row for row in rows} for rows in stage_rows]
    injected_ids = [
        sorted(doc_id for doc_id in output if doc_id < 100) for output in stage_outputs
    ]
    assert injected_ids == [
        [2, 3, 4, 5, 6],
        [2, 3, 4, 5, 6],
        [2, 3, 4, 6],
        [2, 3, 4],
        [2, 3, 4],
    ]
    assert len(tokenized) == 93 and all(row.round_trip for row in tokenized.values())
    assert stage_outputs[1][3].n_chars == len(generate_text(42, 40))
    assert tokenized[3].ids == SentencePieceProcessor(
        model_file=get_tokenizer_path(SENTENCEPIECE_MODEL)
    ).encode(generate_text(42, 40))


@pytest.mark.parametrize(
    "stage, kept", [*zip(dict(corpus_pipeline.STAGES).values(), [9, 14, 10, 14, 14])]
)
def test_stage_handles_edge_cases_and_empty_input(spark, corpus_dir, stage, kept):
    docs = documents(
        spark,
        make_edge_case_rows(),
        *INTERNAL_COLUMN_NAMES,
        "score",
        "removed",
        "fingerprint",
        "coverage",
        "ids",
    )
    result = stage(spark, docs, corpus_dir)
    assert len(result.collect()) == kept
    assert (
        stage is corpus_pipeline.tokenize
        or result.dtypes == documents(spark, []).dtypes
    )
    assert stage(spark, documents(spark, []), corpus_dir).collect() == []


def test_loads_tables_with_mismatched_types_and_all_null_columns(spark, tmp_path):
    columns = {
        "doc_id": pa.array([1], pa.int32()),
        "text": ["ka"],
        "lang": [None],
        "source": [None],
        "n_chars": [2.0],
    }
    pq.write_table(pa.table(columns | {"extra": [0]}), tmp_path / "documents.parquet")
    assert_rows_equal(
        load_corpus_table(spark, str(tmp_path), "documents"), [(1, "ka", None, None, 2)]
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_task_retries_do_not_change_stage_output(spark, corpus_dir, stage):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("this executor is lost")

    docs = load_corpus_table(spark, corpus_dir, "documents")
    retried_df = stage(
        spark, docs.mapInArrow(fail_first_attempt, docs.schema), corpus_dir
    )
    assert collect_sorted_rows(retried_df) == collect_sorted_rows(
        stage(spark, docs, corpus_dir)
    )


def test_task_functions_run_without_package_installed():
    scan = build_scanner()
    tokenizer = read_pre_tokenizer(get_tokenizer_path(COUNTING_TOKENIZER))
    pickled_task = cloudpickle.dumps(
        lambda: (
            len(scan("a@b.c")),
            simhash(""),
            tokenizer.count(tokenizer.split("a b")[1]),
        )
    )
    executor_script = "import pickle, sys; sys.modules['tillwise'] = None; print(pickle.load(sys.stdin.buffer)())"
    assert (
        subprocess.check_output(
            [sys.executable, "-c", executor_script], input=pickled_task
        ).strip()
        == b"(1, 0, 1)"
    )
