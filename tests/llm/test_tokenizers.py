"""Tests for SentencePiece encoding and token counts against the reference tokenizer libraries."""

import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec
from tokenizers import Tokenizer

from tests.llm.corpus import (
    INTERNAL_COLUMN_NAMES,
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
)
from tests.support import query_duckdb, assert_rows_equal
from tillwise.llm import pieces, viterbi
from tillwise.llm.documents import get_tokenizer_path
from tillwise.llm.pieces import decode_pieces, encode_pieces
from tillwise.llm.pre_tokens import read_pre_tokenizer
from tillwise.llm.queries import (
    COUNTING_TOKENIZER,
    SENTENCEPIECE_MODEL,
    document_token_counts,
    piece_ids,
)
from tillwise.llm.token_counts import count_tokens


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=get_tokenizer_path(SENTENCEPIECE_MODEL))


@pytest.fixture(scope="module")
def jumbles(library) -> list[str]:
    """Return random concatenations of vocabulary pieces to exercise ambiguous segmentations."""
    rng = random.Random(0)
    vocab = [
        library.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(259, library.vocab_size())
    ]
    pools = [
        vocab,
        vocab[:600],
        [*" \n\t'=-.aab1", "  ", "'s", "\r\n", "\x1c", "\x85", "<|endoftext|>", "𝔘"],
    ]
    runs = [
        char * length + "x" for char in " =a." for length in (*range(1, 40), 511, 700)
    ]
    return [
        "".join(rng.choices(pool, k=60)) for pool in pools for _ in range(200)
    ] + runs


def make_reference_token_counter(name: str):
    if name.endswith(".model"):
        processor = SentencePieceProcessor(model_file=get_tokenizer_path(name))
        return lambda text: len(processor.encode(text or ""))
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def test_bpe_ids_match_reference_and_round_trip(spark, library, jumbles):
    rows = make_edge_case_rows(*jumbles)
    model_path = get_tokenizer_path(SENTENCEPIECE_MODEL)
    result = decode_pieces(
        encode_pieces(
            documents(spark, rows, *INTERNAL_COLUMN_NAMES, "ids", "decoded"), model_path
        ),
        model_path,
    )
    actual = result.collect()
    assert_rows_equal([(row.doc_id, row.text) for row in actual], rows)
    assert_extra_columns_preserved(result, actual)
    for row in actual:
        assert row.ids == library.encode(row.text or "")
        assert row.decoded == (row.text or "")
    assert encode_pieces(documents(spark, []), model_path).collect() == []


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_unigram_ids_match_reference(spark, tmp_path, jumbles, byte_fallback):
    # Use the public vocabulary with synthetic scores.
    model = ModelProto.FromString(
        Path(get_tokenizer_path(SENTENCEPIECE_MODEL)).read_bytes()
    )
    rng = random.Random(1)
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = (
        TrainerSpec.UNIGRAM,
        byte_fallback,
    )
    model.normalizer_spec.remove_extra_whitespaces = True
    if not byte_fallback:
        del model.pieces[3:259]
    for piece in model.pieces:
        piece.score = -rng.randint(8, 64) / 4
    (tmp_path / "unigram.model").write_bytes(model.SerializeToString())
    reference = SentencePieceProcessor(model_proto=model.SerializeToString())
    docs = documents(spark, list(enumerate([*jumbles, "𝔘𝔘", "𝔘", ""])))
    assert all(
        row.ids == reference.encode(row.text)
        for row in encode_pieces(docs, tmp_path / "unigram.model").collect()
    )


@pytest.mark.parametrize("kind", [TrainerSpec.BPE, TrainerSpec.UNIGRAM])
def test_user_defined_piece_ids_match_reference(spark, tmp_path, kind):
    # Use the public vocabulary with synthetic user-defined symbols, plus synthetic scores for the unigram model.
    model = ModelProto.FromString(
        Path(get_tokenizer_path(SENTENCEPIECE_MODEL)).read_bytes()
    )
    rng = random.Random(2)
    model.trainer_spec.model_type = kind
    if kind == TrainerSpec.UNIGRAM:
        for piece in model.pieces:
            piece.score = -rng.uniform(2, 16)
        for piece in model.pieces[300:3000:7]:
            piece.type = piece.UNUSED
    symbols = ["<turn>", "<turn>user", "n><t", "\n", "\n\n", "▁[REF]", "𝔘"]
    for symbol in symbols:
        model.pieces.add(piece=symbol, type=ModelProto.SentencePiece.USER_DEFINED)
    (path := tmp_path / "marked.model").write_bytes(model.SerializeToString())
    reference = SentencePieceProcessor(model_file=str(path))

    fragments = [
        *(symbol.replace("▁", " ") for symbol in symbols),
        "<",
        "tur",
        "n>",
        "use",
        "r",
        " the",
        "ing",
        "[REF]",
    ]
    docs = documents(
        spark,
        list(
            enumerate(
                [
                    "<tu",
                    "rn>",
                    *("".join(rng.choices(fragments, k=20)) for _ in range(300)),
                ]
            )
        ),
    )
    encoded = encode_pieces(docs, path, verify=True).collect()
    assert [(row.ids, row.round_trip) for row in encoded] == [
        (reference.encode(row.text), True) for row in encoded
    ]
    assert {piece_id for row in encoded for piece_id in row.ids} >= set(
        map(reference.piece_to_id, symbols)
    )


@pytest.mark.parametrize("block_characters", [5, 100, 1 << 16])
def test_long_runs_match_reference_across_block_boundaries(
    spark, library, monkeypatch, block_characters
):
    monkeypatch.setattr(viterbi, "BLOCK_CHARACTERS", block_characters)
    rng = random.Random(3)
    runs = [unit * 1_003 for unit in ("a", " ", "-", "abc", "the", "█")]
    runs += [
        "".join(rng.choices(alphabet, k=2_000))
        for alphabet in ("ACGT", "aeinorst", "---=")
    ]
    docs = documents(spark, list(enumerate(f"so {run}𝔘" for run in runs)))
    encoded = encode_pieces(
        docs, get_tokenizer_path(SENTENCEPIECE_MODEL), verify=True
    ).collect()
    assert [(row.ids, row.round_trip) for row in encoded] == [
        (library.encode(row.text), True) for row in encoded
    ]


def test_decodes_edge_case_ids(table, library):
    id_lists = [
        None,
        [],
        [1, *library.encode("a ▁b"), 2],
        [0, None, -1, 32_000],
        [library.piece_to_id("<0xE2>")],
    ]
    decoded = decode_pieces(
        table("ids array<int>", *zip(id_lists)), get_tokenizer_path(SENTENCEPIECE_MODEL)
    )
    assert [row.decoded for row in decoded.collect()] == [
        "",
        "",
        "a  b",
        "⁇  ⁇  ⁇  ⁇ ",
        "�",
    ]


def test_verify_flags_round_trip_failures(spark):
    docs = documents(spark, [(1, " a  b "), (2, "a▁b"), (3, None)], "round_trip")
    verified = encode_pieces(docs, get_tokenizer_path(SENTENCEPIECE_MODEL), verify=True)
    assert_rows_equal(
        verified.select("doc_id", "round_trip"), [(1, True), (2, False), (3, True)]
    )


def test_word_cache_eviction_does_not_change_ids(spark, library, jumbles, monkeypatch):
    monkeypatch.setattr(pieces, "SLICE_BYTES", 20_000)
    monkeypatch.setattr(pieces, "REMEMBERED_WORDS", 3_000)
    docs = documents(spark, list(enumerate(jumbles[::3] * 2))).coalesce(1)
    encoded = encode_pieces(docs, get_tokenizer_path(SENTENCEPIECE_MODEL)).collect()
    assert all(row.ids == library.encode(row.text) for row in encoded)


def test_piece_ids_report_matches_reference(spark, library, small_dir):
    texts = query_duckdb(
        f"SELECT doc_id, text FROM '{small_dir}/documents.parquet'", small_dir
    )
    expected = [
        (doc_id, ids := library.encode(text), len(ids), True) for doc_id, text in texts
    ]
    assert_rows_equal(piece_ids(spark, small_dir), expected)


@pytest.mark.parametrize(
    "name, max_common",
    [
        (COUNTING_TOKENIZER, 1 << 20),
        (COUNTING_TOKENIZER, 0),
        ("word_bpe_49k.json", 50),
        (SENTENCEPIECE_MODEL, 1 << 20),
    ],
)
def test_token_counts_match_reference_for_any_join_strategy(
    spark, jumbles, name, max_common
):
    rows = make_edge_case_rows(*jumbles)
    reference_count = make_reference_token_counter(name)
    docs = documents(spark, rows, *INTERNAL_COLUMN_NAMES, "n_tokens")
    result = count_tokens(docs, get_tokenizer_path(name), max_common=max_common)
    actual = result.collect()
    assert_extra_columns_preserved(result, actual)
    assert_rows_equal(
        [(row.doc_id, row.text, row.n_tokens) for row in actual],
        [(*row, reference_count(row[1])) for row in rows],
    )


def test_pre_tokenizer_matches_reference_across_unicode_ranges():
    reference = Tokenizer.from_file(
        get_tokenizer_path(COUNTING_TOKENIZER)
    ).pre_tokenizer
    split = read_pre_tokenizer(get_tokenizer_path(COUNTING_TOKENIZER)).split
    for range_start in (*range(0, 0xD800, 0x800), *range(0xE000, 0x34000, 0x800)):
        chars = list(map(chr, range(range_start, range_start + 0x800)))
        for subset in (
            chars,
            [char for char in chars if char.isprintable() or char.isspace()],
        ):
            text = "".join(f"a{char}1{char}!{char}" for char in subset)
            assert split(text) == [
                text[start:end] for _, (start, end) in reference.pre_tokenize_str(text)
            ]


def test_count_tokens_handles_empty_input_and_rejects_unknown_format(spark):
    assert (
        count_tokens(
            documents(spark, []), get_tokenizer_path(COUNTING_TOKENIZER)
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="neither"):
        count_tokens(documents(spark, []), "vocabulary.txt")


def test_token_count_report_matches_reference(spark, small_dir):
    reference_count = make_reference_token_counter(COUNTING_TOKENIZER)
    texts = query_duckdb(
        f"SELECT doc_id, text FROM '{small_dir}/documents.parquet'", small_dir
    )
    expected = [
        (doc_id, len(text.encode()), reference_count(text), reference_count(text) > 512)
        for doc_id, text in texts
    ]
    assert_rows_equal(document_token_counts(spark, small_dir), expected)
