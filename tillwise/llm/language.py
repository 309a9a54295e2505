"""Word-level language identification with support for code-switched documents."""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import named
from tillwise.llm.batches import list_array, map_text_batches, struct_array
from tillwise.llm.crf import ChainBatch, CRFModel, extract_features, train_crf
from tillwise.llm.documents import stratified_sample, sanitize_text, with_struct_fields
from tillwise.llm.words import RollingHash, WordBatch, split_words

UNDETERMINED = "und"
MIN_SCORE = 0.5
# Mean number of words between language switches in the synthetic training text.
MEAN_RUN_WORDS = 24
# Word n-grams of this length that occur under multiple labels are boilerplate and carry no language signal.
BOILERPLATE_WORDS = 4
# Maximum size of a batch slice, measured as text bytes times number of languages.
SLICE_CELLS = 1 << 22

PREDICTION_SCHEMA = "lang_pred string, score double, lang_spans array<struct<lang string, start long, end long>>"


class LanguageModel(NamedTuple):
    """Sorted language labels and the conditional random field (CRF) trained to predict them."""

    languages: list[str]
    field: CRFModel


def train_language_model(
    docs: DataFrame,
    text: str = "text",
    label: str = "lang",
    rows_per_language: int = 500,
    excerpt_characters: int = 600,
    max_languages: int = 256,
    seed: int = 0,
) -> LanguageModel:
    """Train a language identification model on documents with one `label` each.

    Samples about `rows_per_language` rows per language and takes a random excerpt of at most
    `excerpt_characters` from each. Runs of words are shuffled into synthetic code-switched text, from which
    the CRF learns its transitions. The model is independent of row order.

    Rows with a null label are ignored, duplicate texts count once, and passages that occur under multiple
    labels are excluded. If there are no labels, the only language is `und`. Raises ValueError if there are
    more than `max_languages` distinct labels.
    """
    labelled = docs.select(
        named(label).cast("string").alias("label"), sanitize_text(text).alias("text")
    )
    labelled = labelled.filter(F.col("label").isNotNull())
    label_counts = dict(
        labelled.groupBy("label").count().limit(max_languages + 1).collect()
    )
    if len(label_counts) > max_languages:
        raise ValueError(
            f"{label} has more than {max_languages} values; raise max_languages if that is meant"
        )
    hashed = labelled.withColumn("draw", F.xxhash64("text", F.lit(seed)))
    start = (
        F.pmod("draw", F.greatest(F.length("text") - excerpt_characters + 1, F.lit(1)))
        + 1
    )
    excerpts = hashed.withColumn(
        "text", F.substring("text", start.cast("int"), excerpt_characters)
    )
    sample = stratified_sample(
        excerpts, label_counts, dict.fromkeys(label_counts, rows_per_language)
    ).toArrow()

    words = split_words(sample["text"].combine_chunks(), digits=False)
    languages, labels = np.unique(sample["label"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(seed)
    run_ids = np.cumsum(rng.random(len(words.hashes)) < 1 / MEAN_RUN_WORDS)
    shuffled_indices = np.argsort(
        rng.permutation(len(run_ids) + 1)[run_ids], kind="stable"
    )
    languages = languages.tolist() or [UNDETERMINED]
    labels = labels[words.owners()]
    train_indices = shuffled_indices[~_is_boilerplate(words, labels)[shuffled_indices]]
    return LanguageModel(
        languages, train_crf(words, train_indices, labels, len(languages))
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add `lang_pred`, `score` and `lang_spans` columns, predicted from the text only.

    Each text is treated as a single CRF sequence, regardless of length. `lang_pred` is the language with the
    largest expected fraction of words (ties break alphabetically), and `score` is that fraction. `lang_spans`
    lists the `lang`, `start` and exclusive `end`, in code points, of each single-language run of words.

    Null texts and texts without letters get `und` with score 0. Rows are processed independently, so duplicates
    and nulls elsewhere have no effect. Empty input returns empty output. Existing output columns are overwritten.
    """
    return with_struct_fields(docs, _language_prediction_column(model, text))


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    text: str = "text",
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return the rows, unchanged, where the top language's fraction of words is at least `min_score`.

    This drops null texts, texts without letters, and mixed texts with no dominant language.
    """
    return docs.filter(_language_prediction_column(model, text)["score"] >= min_score)


def _is_boilerplate(words: WordBatch, labels: np.ndarray) -> np.ndarray:
    ngram_hashes = RollingHash(words.hashes).windows(BOILERPLATE_WORDS)
    _, first_indices, ngram_ids = np.unique(
        ngram_hashes, return_index=True, return_inverse=True
    )
    has_label_conflict = np.isin(
        ngram_ids,
        ngram_ids[labels[: len(ngram_ids)] != labels[first_indices[ngram_ids]]],
    )
    mask = np.zeros(len(labels), bool)
    mask[np.flatnonzero(has_label_conflict)[:, None] + np.arange(BOILERPLATE_WORDS)] = (
        True
    )
    return mask


def _language_prediction_column(model: LanguageModel, text: str) -> Column:
    return map_text_batches(
        sanitize_text(text),
        partial(_predict_batch, model),
        PREDICTION_SCHEMA,
        SLICE_CELLS // max(4, len(model.languages)),
    )


def _predict_batch(model: LanguageModel, texts: pa.StringArray) -> pa.StructArray:
    words = split_words(texts, digits=False)
    word_ids = pa.array(words.hashes).dictionary_encode().indices.to_numpy()
    unique_word_indices = np.empty(word_ids.max(initial=-1) + 1, np.intp)
    unique_word_indices[word_ids] = np.arange(len(word_ids))
    potentials = extract_features(
        words, unique_word_indices, model.field.lexicon
    ).potentials(model.field.weights)
    lengths = np.diff(words.offsets)
    doc_indices = words.owners()
    marginals = ChainBatch(
        potentials.take(word_ids, axis=0), model.field.transitions, lengths
    ).marginals()

    expected_counts = np.stack(
        [np.bincount(doc_indices, lang_probs, len(texts)) for lang_probs in marginals.T]
    )
    languages = pa.array([*model.languages, UNDETERMINED])
    labels = marginals.argmax(axis=1)
    span_keys = doc_indices * len(languages) + labels
    first_indices = np.flatnonzero(np.diff(span_keys, prepend=-1))
    last_indices = np.flatnonzero(np.diff(span_keys, append=-1))
    doc_starts = words.text_starts[doc_indices[first_indices]]
    starts = words.starts[first_indices] - doc_starts
    ends = words.ends[last_indices] - doc_starts
    spans = struct_array(
        lang=languages.take(labels[first_indices]), start=starts, end=ends
    )
    return struct_array(
        lang_pred=languages.take(
            np.where(lengths > 0, expected_counts.argmax(axis=0), len(model.languages))
        ),
        score=np.round(expected_counts.max(axis=0) / np.maximum(lengths, 1), 6),
        lang_spans=list_array(np.searchsorted(first_indices, words.offsets), spans),
    )
