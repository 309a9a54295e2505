"""Load a tokenizer file as two functions: one splits text into pre-tokens, the other counts tokens per pre-token."""

import json
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import regex
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto
from tokenizers import Tokenizer

# Byte-level BPE pre-tokens: contractions; letters, digits or symbols with an optional leading space; then whitespace.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# SentencePiece encodes a space as U+2581, and each word includes all of its leading spaces.
PIECE_WORD_PATTERN = "▁*[^▁]+|▁+"


class PreTokenizer(NamedTuple):
    """A pair of functions where summing `count` over the pre-tokens from `split` gives a text's token count."""

    split: Callable[[str], list[str]]
    count: Callable[[str], int]


def read_pre_tokenizer(path: str) -> PreTokenizer:
    """Load a Hugging Face tokenizers `.json` file or a SentencePiece `.model` file."""
    readers = {".json": _from_json, ".model": _from_sentencepiece}
    if Path(path).suffix not in readers:
        raise ValueError(f"{path} is neither a .json nor a .model file")
    return readers[Path(path).suffix](Path(path).read_bytes())


def _from_json(content: bytes) -> PreTokenizer:
    config = json.loads(content)
    tokenizer = Tokenizer.from_buffer(content)
    added_tokens = config["added_tokens"]
    if any(
        token[option]
        for token in added_tokens
        for option in ("single_word", "lstrip", "rstrip", "normalized")
    ):
        raise ValueError("only added tokens that match literally are supported")
    special_tokens = {token["content"] for token in added_tokens}
    model = tokenizer.model
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    byte_level_config = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }

    def split_with_library(text: str) -> list[str]:
        text = normalizer.normalize_str(text) if normalizer else text
        return (
            [word for word, _ in pre_tokenizer.pre_tokenize_str(text)]
            if pre_tokenizer
            else [text]
        )

    def split_with_regex(text: str) -> list[str]:
        """Split with a regex. Several times faster, as byte-level encoding then runs once per distinct pre-token."""
        # Regex engines may disagree on recently assigned Unicode characters.
        if "".join(text.split()).isprintable():
            return pattern.findall(text)
        return [
            text[start:end] for _, (start, end) in pre_tokenizer.pre_tokenize_str(text)
        ]

    pattern = regex.compile(BYTE_LEVEL_PATTERN)
    use_fast_path = (
        not normalizer
        and byte_level_config.items() <= (config["pre_tokenizer"] or {}).items()
    )
    pre_tokenize = split_with_regex if use_fast_path else split_with_library
    special_pattern = regex.compile(
        f"({'|'.join(map(regex.escape, sorted(special_tokens, reverse=True))) or '(?!)'})"
    )

    def split(text: str) -> list[str]:
        words = []
        for part in special_pattern.split(text):
            words += [part] if part in special_tokens else pre_tokenize(part)
        return words

    def count(word: str) -> int:
        if word in special_tokens:
            return 1
        return sum(
            len(model.tokenize(part))
            for part in (split_with_library(word) if use_fast_path else [word])
        )

    return PreTokenizer(split, count)


def _from_sentencepiece(content: bytes) -> PreTokenizer:
    model = ModelProto.FromString(content)
    pattern = regex.compile(PIECE_WORD_PATTERN)
    if not all(pattern.fullmatch(piece.piece) for piece in model.pieces):
        raise ValueError("models with pieces that span several words are not supported")
    normalizer = SentencePieceProcessor(model_proto=content)
    encoder = load_bare_processor(content)
    return PreTokenizer(
        lambda text: pattern.findall(normalizer.normalize(text)),
        lambda word: len(encoder.encode(word)),
    )


def load_bare_processor(content: bytes) -> SentencePieceProcessor:
    """Load a SentencePiece processor for fragments of already normalized text, with no dummy prefix added."""
    model = ModelProto.FromString(content)
    model.normalizer_spec.precompiled_charsmap = b""
    model.normalizer_spec.add_dummy_prefix = (
        model.normalizer_spec.remove_extra_whitespaces
    ) = False
    return SentencePieceProcessor(model_proto=model.SerializeToString())
