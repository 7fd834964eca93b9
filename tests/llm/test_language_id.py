import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from onblock.llm.language_id import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from onblock.llm.queries import language_predictions
from onblock.llm.viterbi import viterbi_decode
from tests.helpers import collect_dicts, collect_tuples
from tests.llm.corpora import PROSE, make_documents_df, write_corpus
from tests.samples import table

GERMAN = (
    "über die schmalen Straßen fährt man langsam und das Wetter ist häufig schlecht"
)
RUSSIAN = "погода на севере часто плохая"


@pytest.fixture(scope="module")
def model(spark):
    rows = [(1, PROSE, "en"), (2, GERMAN, "de"), (3, RUSSIAN, "ru")]
    rows += [(4, "42", "xx"), (5, "a", None)]
    return train_language_model(
        table(spark, "doc_id long, text string, lang string", rows)
    )


def test_viterbi_finds_highest_scoring_path():
    def score_path(rows, path):
        return rows[range(len(rows)), path].sum() - 2 * sum(
            a != b for a, b in pairwise(path)
        )

    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 7, 40)
    scores = rng.integers(-5, 1, (lengths.sum(), 3)).astype(np.float32)

    labels = viterbi_decode(scores, lengths, 2.0)

    split_indices = np.cumsum(lengths)[:-1]
    for rows, path in zip(
        np.split(scores, split_indices), np.split(labels, split_indices)
    ):
        all_paths = product(range(3), repeat=len(rows))
        assert score_path(rows, path) == max(
            score_path(rows, candidate) for candidate in all_paths
        )


def test_predicts_language_of_held_out_documents(spark, sample_corpus):
    labels = dict(sample_corpus.rows("documents", "doc_id", "lang"))

    held_out = collect_dicts(
        language_predictions(spark, sample_corpus.folder).filter("held_out")
    )

    expected_ids = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    assert {row["doc_id"] for row in held_out} == expected_ids
    assert (
        np.mean([row["lang_pred"] == labels[row["doc_id"]] for row in held_out]) > 0.97
    )


def test_language_is_undetermined_iff_text_has_no_letters(spark, corpus):
    rows = collect_dicts(language_predictions(spark, corpus.folder))

    expected = [(n, not any(map(str.isalpha, text))) for n, text in corpus.texts()]
    assert Counter(
        (row["doc_id"], row["lang_pred"] == "und") for row in rows
    ) == Counter(expected)
    assert all(0 <= row["score"] <= 1 for row in rows)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [(n, PROSE, "en" if zlib.crc32(b"%d" % n) % 5 else "aa") for n in range(30)]

    result_df = language_predictions(
        spark, write_corpus(tmp_path, documents=rows).folder
    )

    assert set(collect_tuples(result_df, "held_out", "lang_pred")) == {
        (False, "en"),
        (True, "en"),
    }


def test_segments_mixed_language_text_without_splitting_on_single_loanword(
    spark, model
):
    text = f"😀 {PROSE.upper()}. {GERMAN}; да, {PROSE} Straßen {PROSE}!"

    [row] = collect_dicts(identify_languages(make_documents_df(spark, text), model))

    spans = [(span["lang"], text[span["start"] : span["end"]]) for span in row["spans"]]
    suffix = f"{PROSE} Straßen {PROSE}"
    assert spans == [
        ("en", PROSE.upper()),
        ("de", GERMAN),
        ("ru", "да"),
        ("en", suffix),
    ]
    assert row["lang_pred"] == "en" and 0.7 < row["score"] < 0.8


def test_filter_rejects_non_alphabetic_unknown_script_and_evenly_mixed_texts(
    spark, model
):
    docs = make_documents_df(
        spark, PROSE, None, "1 + 1", "今日は雨です", "щи", f"{PROSE} {GERMAN}"
    )

    assert model.languages == ("de", "en", "ru")
    assert collect_tuples(filter_by_language_score(docs, model), "doc_id") == [
        (0,),
        (4,),
    ]


def test_model_trained_without_labels_predicts_undetermined(spark):
    docs = table(spark, "doc_id long, text string, lang string", [(1, PROSE, None)])

    assert collect_tuples(identify_languages(docs, train_language_model(docs))) == [
        (1, "und", 0, [])
    ]
