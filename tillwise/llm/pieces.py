"""Encode text as SentencePiece token ids and decode it back, for unigram and BPE models."""

import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tillwise.functions.columns import named
from tillwise.llm.batches import (
    iter_bounded_slices,
    list_array,
    map_text_batches,
    lengths_to_offsets,
    concat_ranges,
    struct_array,
)
from tillwise.llm.documents import sanitize_text, with_struct_fields
from tillwise.llm.viterbi import BLOCK_CHARACTERS, NO_PIECE, Segmenter
from tillwise.llm.words import code_points

BLANK = "▁"
# Size of the per-task word cache, which keeps the first words seen. Misses are segmented in bounded-size blocks.
REMEMBERED_WORDS = 1 << 17
SLICE_BYTES = 1 << 21
DECODED_IDS = 1 << 19
# A vectorized search step costs the same for one word as for thousands. Unsplittable runs longer than this, such
# as one repeated letter, gain nothing from batching and are segmented individually, with the same result.
LONGEST_WORD = 512
# Score per byte after the first for user-defined pieces in a unigram model, matching SentencePiece.
USER_PIECE_BONUS = 0.1

Piece = ModelProto.SentencePiece


def encode_pieces(
    docs: DataFrame,
    model_file: str,
    text: str = "text",
    output: str = "ids",
    verify: bool = False,
) -> DataFrame:
    """Add an `output` column with the text's SentencePiece token ids, without BOS or EOS tokens.

    If `verify` is set, each task also decodes its ids, and `round_trip` reports whether they reproduce the text.

    The model file is read on the driver and serialized with the tasks. Control strings such as `<s>` are
    treated as plain text, while user-defined pieces get their own ids.

    Null and empty texts produce no ids, and long texts are not truncated. Ties between segmentations favor the
    longer last piece. Rows are processed independently, so duplicates and nulls elsewhere have no effect.
    Empty input returns empty output. Existing output columns are overwritten.
    """
    encoder, decoder = _build_codec(Path(model_file).read_bytes())
    if not verify:
        return docs.withColumn(
            output,
            map_text_batches(
                sanitize_text(text), encoder.encode, "array<int>", SLICE_BYTES
            ),
        )

    def encode_and_verify(texts: pa.StringArray) -> pa.StructArray:
        ids = encoder.encode(texts)
        return struct_array(
            **{output: ids, "round_trip": pc.equal(decoder.decode(ids), texts)}
        )

    schema = f"`{output}` array<int>, round_trip boolean"
    return with_struct_fields(
        docs,
        map_text_batches(sanitize_text(text), encode_and_verify, schema, SLICE_BYTES),
    )


def decode_pieces(
    encoded: DataFrame, model_file: str, ids: str = "ids", output: str = "decoded"
) -> DataFrame:
    """Add an `output` column with the text decoded from `ids`.

    The result is the original text as normalized by the model; the whitespace marker U+2581 decodes to a space.
    A null or empty list decodes to an empty string. BOS and EOS tokens are dropped, null and out-of-vocabulary
    ids decode as the unknown piece, and invalid UTF-8 bytes become U+FFFD.
    """
    _, decoder = _build_codec(Path(model_file).read_bytes())

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_bounded_slices(
                batch.value_lengths().fill_null(0).to_numpy(), DECODED_IDS
            ):
                yield decoder.decode(batch[row_slice])

    return encoded.withColumn(output, decode(named(ids).cast("array<int>")))


class _Decoder(NamedTuple):
    """Decodes lists of token ids by concatenating each piece's bytes and stripping the dummy `prefix`."""

    surfaces: pa.BinaryArray
    unknown: int
    prefix: bytes

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        ids = id_lists.flatten().fill_null(self.unknown).to_numpy()
        surfaces = self.surfaces.take(
            np.where((ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown)
        )
        joined = pc.binary_join(
            list_array(
                lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy()),
                surfaces,
            ),
            b"",
        )
        return pa.array(
            [
                raw.removeprefix(self.prefix).decode(errors="replace")
                for raw in joined.to_pylist()
            ]
        )


class _Encoder:
    """Encodes batches of texts as token ids, segmenting only the distinct words that are not cached.

    `frozen` pieces are never split or merged. Each is treated as a separate word and preloaded into the cache.
    """

    def __init__(
        self,
        segmenter: Segmenter,
        normalizer: SentencePieceProcessor,
        byte_ids: list[int],
        frozen: dict[str, int],
    ):
        self._segmenter = segmenter
        self._normalizer = normalizer
        self._byte_ids = np.array(byte_ids, np.int32)
        # Sort in descending order so each piece is tried before any of its prefixes.
        self._frozen = (
            re.compile("|".join(map(re.escape, sorted(frozen, reverse=True))))
            if frozen
            else None
        )
        self._known_words = pa.array(
            [piece.encode("utf-32-le") for piece in frozen], pa.large_binary()
        )
        self._known_ids = pa.array(
            [[piece_id] for piece_id in frozen.values()], pa.list_(pa.int32())
        )
        self._frozen_count = len(frozen)

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        normalized = [self._normalizer.normalize(text) for text in texts.to_pylist()]
        codes = code_points("".join(normalized))
        text_offsets = lengths_to_offsets([len(text) for text in normalized])
        is_boundary = np.append(self._segmenter.word_starts(codes), True)
        is_boundary[text_offsets] = True
        for start, end in self._frozen_spans(normalized, text_offsets):
            is_boundary[start:end] = False
            is_boundary[start] = is_boundary[end] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries * codes.itemsize), pa.py_buffer(codes)]
        encoded = self._look_up(
            pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
        )
        ids = encoded.values.to_numpy()
        offsets = encoded.offsets.to_numpy()[np.searchsorted(boundaries, text_offsets)]
        return (
            list_array(offsets, ids)
            if len(self._byte_ids)
            else self._fuse_unknown(offsets, ids)
        )

    def _frozen_spans(
        self, texts: list[str], offsets: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        if self._frozen:
            for text, offset in zip(texts, offsets):
                yield from (
                    (offset + match.start(), offset + match.end())
                    for match in self._frozen.finditer(text)
                )

    def _look_up(self, words: pa.LargeBinaryArray) -> pa.ListArray:
        """Return token ids for UTF-32 encoded words and update the cache. Cached words come first in the dictionary."""
        num_cached = len(self._known_words)
        dict_encoded = pa.concat_arrays([self._known_words, words]).dictionary_encode()
        _, offsets_buffer, data_buffer = dict_encoded.dictionary.buffers()
        bounds = (
            np.frombuffer(offsets_buffer, np.int64, len(dict_encoded.dictionary) + 1)[
                num_cached:
            ]
            // 4
        )
        new_ids = self._encode_words(
            np.frombuffer(data_buffer, np.uint32, bounds[-1]),
            bounds[:-1],
            np.diff(bounds),
        )
        ids = pa.concat_arrays([self._known_ids, new_ids])
        cache_capacity = self._frozen_count + REMEMBERED_WORDS
        self._known_words, self._known_ids = (
            dict_encoded.dictionary[:cache_capacity],
            ids[:cache_capacity],
        )
        return ids.take(dict_encoded.indices[num_cached:])

    def _encode_words(
        self, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> pa.ListArray:
        order = np.argsort(-lengths)
        long_indices, short_indices = np.split(
            order, [np.count_nonzero(lengths > LONGEST_WORD)]
        )
        long_words = (
            codes[start : start + length]
            for start, length in zip(starts[long_indices], lengths[long_indices])
        )
        parts = [pa.array([], pa.list_(pa.int32()))]
        parts += [
            self._spell(
                word, np.array([len(word)]), self._segmenter.segment_alone(word)
            )
            for word in long_words
        ]
        for block in iter_bounded_slices(lengths[short_indices], BLOCK_CHARACTERS):
            block_lengths = lengths[short_indices[block]]
            block_codes = codes[
                concat_ranges(starts[short_indices[block]], block_lengths)
            ]
            parts.append(
                self._spell(
                    block_codes,
                    block_lengths,
                    self._segmenter.segment(block_codes, block_lengths),
                )
            )
        return pa.concat_arrays(parts).take(order.argsort())

    def _spell(
        self, codes: np.ndarray, lengths: np.ndarray, path: np.ndarray
    ) -> pa.ListArray:
        """Return each word's token ids, using byte fallback for unknown characters if the model supports it."""
        token_counts = (path != NO_PIECE).astype(np.intp)
        is_fallback = (path == self._segmenter.unknown) & bool(len(self._byte_ids))
        token_counts[is_fallback] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], codes[is_fallback], "right"
        )
        ids = np.repeat(path, token_counts)
        ids[np.repeat(is_fallback, token_counts)] = self._byte_ids[
            np.frombuffer(_code_points_to_text(codes[is_fallback]).encode(), np.uint8)
        ]
        return list_array(
            lengths_to_offsets(token_counts)[lengths_to_offsets(lengths)], ids
        )

    def _fuse_unknown(self, offsets: np.ndarray, ids: np.ndarray) -> pa.ListArray:
        """Collapse consecutive unknown tokens into one, for models without byte fallback."""
        is_unknown = ids == self._segmenter.unknown
        keep_mask = np.append(~(is_unknown & np.roll(is_unknown, 1)), True)
        keep_mask[offsets] = True
        return list_array(lengths_to_offsets(keep_mask)[offsets], ids[keep_mask[:-1]])


@lru_cache(maxsize=2)
def _build_codec(content: bytes) -> tuple[_Encoder, _Decoder]:
    model = ModelProto.FromString(content)
    spec = model.trainer_spec
    if (
        spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
        or spec.treat_whitespace_as_suffix
    ):
        raise ValueError(
            "only unigram and BPE models whose blanks lead their words are supported"
        )
    pieces, user_defined, unused = (
        {
            piece.piece: piece_id
            for piece_id, piece in enumerate(model.pieces)
            if piece.type == piece_type
        }
        for piece_type in (Piece.NORMAL, Piece.USER_DEFINED, Piece.UNUSED)
    )
    scores = np.array([piece.score for piece in model.pieces])
    is_bpe = spec.model_type == TrainerSpec.BPE
    if is_bpe and unused:
        raise ValueError("BPE models with unused pieces are not supported")
    # BPE extracts user-defined pieces before merging. Unigram models score them along with all other pieces.
    if not is_bpe:
        pieces |= user_defined
        scores[list(user_defined.values())] = [
            USER_PIECE_BONUS * (len(piece.encode()) - 1) for piece in user_defined
        ]
    segmenter = Segmenter(pieces, scores, spec.unk_id, is_bpe)
    normalizer = SentencePieceProcessor(model_proto=content)
    byte_ids = [
        normalizer.piece_to_id(f"<0x{byte:02X}>")
        for byte in range(256 * spec.byte_fallback)
    ]
    surfaces = pa.array(
        [_piece_to_bytes(piece, spec.unk_surface) for piece in model.pieces]
    )
    decoder = _Decoder(
        surfaces, spec.unk_id, b" " * model.normalizer_spec.add_dummy_prefix
    )
    frozen = user_defined if is_bpe else {}
    return _Encoder(segmenter, normalizer, byte_ids, frozen), decoder


def _code_points_to_text(codes: np.ndarray) -> str:
    return codes.tobytes().decode("utf-32-le")


def _piece_to_bytes(piece: Piece, unk_surface: str) -> bytes:
    if piece.type == Piece.BYTE:
        return bytes.fromhex(piece.piece[3:5])
    return (
        {Piece.CONTROL: "", Piece.UNKNOWN: unk_surface}
        .get(piece.type, piece.piece.replace(BLANK, " "))
        .encode()
    )
