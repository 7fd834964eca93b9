"""Span-level language identification for mixed-language text.

A word's script determines its candidate languages, which are scored using character n-grams.
Viterbi decoding then labels the whole text, with a penalty for each language switch.
The model has a fixed size per language and is shipped with the tasks, so texts are never shuffled.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onblock.llm.batches import (
    to_list_array,
    limit_batch_bytes,
    lengths_to_offsets,
    apply_text_udf,
    releasing_memory,
    slice_by_bytes,
)
from onblock.llm.scripts import SCRIPT_COUNT, Vocabulary, Words, split_words
from onblock.llm.viterbi import viterbi_decode

UNDETERMINED = "und"
TRAINING_DOCS_PER_LANGUAGE = 10_000
MAX_LANGUAGES = 250
SWITCH_PENALTY = 10.0

# High enough to reject a text that is split evenly between two languages.
MIN_SCORE = 0.65

# Splitting and scoring a text uses about 50 times its size in memory.
_MAX_SLICE_BYTES = 2 << 20

_NGRAM_HASH_BITS = 17
_NGRAM_BUCKETS = 1 << _NGRAM_HASH_BITS
# Each letter's n-grams are built incrementally from the characters at these relative offsets.
_NGRAM_OFFSETS = (0, -1, 1, 2)
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SMOOTHING = 0.01
_MIN_SCRIPT_SHARE = 0.02
# Caps the penalty that a single word, such as a name, can apply to a language.
_MAX_WORD_EVIDENCE = 6.0
_EXCLUDED_SCORE = -1e4

_SPAN_TYPE = pa.struct({"lang": pa.string(), "start": pa.int64(), "end": pa.int64()})
_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "spans": pa.list_(_SPAN_TYPE)}
)


class LanguageModel(NamedTuple):
    """N-gram log-probabilities and a mask of the scripts used, with one column per language."""

    languages: tuple[str, ...]
    gram_scores: np.ndarray
    writes_script: np.ndarray


def is_held_out(folds: int = 5) -> Column:
    """Return a predicate for the holdout fold, which is excluded from training for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(0)


def train_language_model(
    docs: DataFrame, docs_per_language: int = TRAINING_DOCS_PER_LANGUAGE
) -> LanguageModel:
    """Train a model on a deterministic sample of about ``docs_per_language`` rows per language.

    Rows with a null ``text`` or ``lang`` are ignored. Raises ValueError if there are more than
    `MAX_LANGUAGES` labels.
    """
    limit_batch_bytes(docs.sparkSession)
    labelled_docs = docs.filter(F.isnotnull("lang") & F.isnotnull("text"))
    doc_counts = labelled_docs.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = sorted(language for language, _ in doc_counts)
    counts = np.zeros((_NGRAM_BUCKETS + SCRIPT_COUNT, len(languages)), np.float32)
    if languages:
        doc_count_map = F.create_map(
            *(F.lit(value) for row in doc_counts for value in row)
        )
        sample_bucket = F.pmod(
            F.xxhash64("doc_id", "text"), doc_count_map[F.col("lang")]
        )
        feature_counts = (
            labelled_docs.filter(sample_bucket < docs_per_language)
            .select(
                (F.array_position(F.lit(languages), F.col("lang")) - 1).alias(
                    "language"
                ),
                "text",
            )
            .mapInArrow(_count_features, "feature long, language long, count double")
            .groupBy("feature", "language")
            .sum("count")
            .toArrow()
        )
        feature_indices, language_indices, totals = (
            column.to_numpy() for column in feature_counts.columns
        )
        counts[feature_indices, language_indices] = totals
    has_features = counts.any(axis=0)
    ngram_counts = counts[:_NGRAM_BUCKETS, has_features]
    script_counts = counts[_NGRAM_BUCKETS:, has_features]
    probabilities = (1 - _SMOOTHING) * ngram_counts / ngram_counts.sum(
        axis=0, dtype=float
    ) + _SMOOTHING / _NGRAM_BUCKETS
    return LanguageModel(
        tuple(
            language
            for language, has_letters in zip(languages, has_features)
            if has_letters
        ),
        np.ascontiguousarray(np.log(probabilities), np.float32),
        script_counts >= _MIN_SCRIPT_SHARE * script_counts.sum(axis=0),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Return each row's ``doc_id``, dominant language and ``spans`` (``lang``, ``start``, ``end``).

    ``lang_pred`` is the language with the most letters, with ties broken by name. ``score`` is its
    share of the letters multiplied by its probability given those words, so text in an unknown
    script scores 1 / number of languages. The result is ``und`` with score 0 if the text is null or
    has no letters, or if the model is empty. Null and duplicate ``doc_id`` values are preserved.
    """
    predictions = docs.select(
        "doc_id", _prediction_column(model, switch_penalty).alias("verdict")
    )
    return predictions.select("doc_id", "verdict.*")


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep documents whose dominant language scores at least ``min_score``, with all columns."""
    return docs.filter(_prediction_column(model, SWITCH_PENALTY)["score"] >= min_score)


@releasing_memory
def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count features per language: n-gram buckets first, followed by letters per script."""
    for batch in batches:
        for language in batch["language"].unique():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            counts = np.zeros(_NGRAM_BUCKETS + SCRIPT_COUNT)
            for row_slice in slice_by_bytes(texts, _MAX_SLICE_BYTES):
                words, vocabulary = split_words(texts[row_slice].to_pylist())
                word_frequencies = np.bincount(
                    words.entry, minlength=len(vocabulary.letters)
                )
                letter_weights = np.repeat(
                    word_frequencies, np.diff(vocabulary.offsets)
                )
                for ngrams in _hash_ngrams(vocabulary):
                    counts[:_NGRAM_BUCKETS] += np.bincount(
                        ngrams, letter_weights, _NGRAM_BUCKETS
                    )
                letter_counts = word_frequencies * vocabulary.letters
                counts[_NGRAM_BUCKETS:] += np.bincount(
                    vocabulary.script, letter_counts, SCRIPT_COUNT
                )
            feature_indices = np.flatnonzero(counts)
            columns = [
                feature_indices,
                pa.repeat(language, len(feature_indices)),
                counts[feature_indices],
            ]
            yield pa.record_batch(columns, ["feature", "language", "count"])


def _hash_ngrams(vocabulary: Vocabulary) -> Iterator[np.ndarray]:
    """Yield every letter's n-gram hash for each n-gram size, zero-padding at word boundaries."""
    lengths = np.diff(vocabulary.offsets)
    pad_width = max(_NGRAM_OFFSETS)
    pads_before = np.repeat(np.arange(1, len(lengths) + 1), lengths)
    positions = np.arange(len(vocabulary.points)) + pad_width * pads_before
    padded = np.zeros(len(positions) + pad_width * (len(lengths) + 1), np.uint32)
    padded[positions] = vocabulary.points
    hashes = np.zeros(len(positions), np.uint64)
    for offset in _NGRAM_OFFSETS:
        hashes = (hashes + padded[positions + offset]) * _HASH_FACTOR
        yield (hashes >> np.uint64(64 - _NGRAM_HASH_BITS)).view(np.int64)


def _prediction_column(model: LanguageModel, switch_penalty: float) -> Column:
    def predict(text_slices: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            _predict_batch(texts.to_pylist(), model, switch_penalty)
            for texts in text_slices
        )

    # Each slice holds a score per word and language, so use smaller slices for more languages.
    slice_bytes = _MAX_SLICE_BYTES // (1 + len(model.languages) // 6)
    return apply_text_udf(predict, _PREDICTION_TYPE, slice_bytes=slice_bytes)


def _score_words(vocabulary: Vocabulary, model: LanguageModel) -> np.ndarray:
    letter_scores = sum(
        model.gram_scores.take(ngrams, axis=0) for ngrams in _hash_ngrams(vocabulary)
    )
    scores = np.add.reduceat(letter_scores, vocabulary.offsets[:-1]) / len(
        _NGRAM_OFFSETS
    )
    is_candidate = model.writes_script[vocabulary.script]
    scores = np.where(is_candidate, scores, _EXCLUDED_SCORE)
    scores -= scores.max(axis=1, keepdims=True)
    return np.where(is_candidate, np.maximum(scores, -_MAX_WORD_EVIDENCE), scores)


def _predict_batch(
    texts: list[str], model: LanguageModel, switch_penalty: float
) -> pa.Array:
    words, vocabulary = split_words(texts)
    if not model.languages or not len(words.entry):
        return pa.array([(UNDETERMINED, 0.0, [])] * len(texts), _PREDICTION_TYPE)
    word_counts = np.bincount(words.text_no, minlength=len(texts))
    has_words = word_counts > 0
    word_scores = _score_words(vocabulary, model).take(words.entry, axis=0)
    labels = viterbi_decode(word_scores, word_counts[has_words], switch_penalty)

    dominant_labels = np.full(len(texts), len(model.languages))
    text_scores = np.zeros(len(texts))
    dominant_labels[has_words], text_scores[has_words] = _select_dominant_labels(
        labels, word_scores, vocabulary.letters[words.entry], word_counts[has_words]
    )
    languages = pa.array([*model.languages, UNDETERMINED])
    columns = [
        languages.take(dominant_labels),
        text_scores,
        _build_spans(words, labels, languages, len(texts)),
    ]
    return pa.StructArray.from_arrays(columns, fields=list(_PREDICTION_TYPE))


def _select_dominant_labels(
    labels: np.ndarray,
    word_scores: np.ndarray,
    letter_counts: np.ndarray,
    word_counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the label with the most letters in each text, along with its score."""
    text_indices = np.arange(len(word_counts))
    num_languages = word_scores.shape[1]
    word_to_text = np.repeat(text_indices, word_counts)
    letter_totals = np.bincount(
        word_to_text * num_languages + labels,
        letter_counts,
        len(text_indices) * num_languages,
    ).reshape(-1, num_languages)
    dominant_labels = letter_totals.argmax(axis=1)
    masked_scores = word_scores * (labels == dominant_labels[word_to_text])[:, None]
    log_likelihoods = np.add.reduceat(
        masked_scores, lengths_to_offsets(word_counts)[:-1], dtype=float
    )
    likelihoods = np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
    return dominant_labels, letter_totals[
        text_indices, dominant_labels
    ] / letter_totals.sum(axis=1) * likelihoods[
        text_indices, dominant_labels
    ] / likelihoods.sum(
        axis=1
    )


def _build_spans(
    words: Words, labels: np.ndarray, languages: pa.Array, num_texts: int
) -> pa.Array:
    first_words = np.flatnonzero(
        np.diff(words.text_no * len(languages) + labels, prepend=-1) != 0
    )
    last_words = np.append(first_words[1:], len(labels)) - 1
    columns = [
        languages.take(labels[first_words]),
        words.start[first_words],
        words.end[last_words],
    ]
    spans = pa.StructArray.from_arrays(columns, fields=list(_SPAN_TYPE))
    return to_list_array(
        spans,
        lengths_to_offsets(
            np.bincount(words.text_no[first_words], minlength=num_texts)
        ),
    )
