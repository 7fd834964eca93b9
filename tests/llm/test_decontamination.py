import re
from collections import Counter, defaultdict

import pytest

from onblock.llm import corpus as tables
from onblock.llm.decontamination import (
    AUTOMATON_WINDOW_BYTES,
    drop_contaminated,
    find_contamination,
)
from onblock.llm.queries import benchmark_overlap
from onblock.operators.joins import BROADCAST_LIMIT_CONF
from tests.helpers import get_physical_plan, collect_dicts, settings, collect_tuples
from tests.llm.corpora import make_documents_df, sha256
from tests.samples import table


def tokenize_words(text):
    lowered = (text or "").encode().lower().decode()
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def compute_overlap(words, ngram_index):
    hits, item_ids = set(), set()
    for length in set(map(len, ngram_index)):
        for start in range(len(words) - length + 1):
            if matched_ids := ngram_index.get(words[start : start + length]):
                hits.update(range(start, start + length))
                item_ids.update(
                    str(item_id) for item_id in matched_ids if item_id is not None
                )
    digest = sha256(",".join(sorted(item_ids)))
    return (
        len(words),
        len(hits),
        len(item_ids),
        digest,
        bool(hits) and 20 * len(hits) >= len(words),
    )


def build_ngram_index(corpus):
    ngram_index = defaultdict(set)
    for item_id, text in corpus.rows("benchmark", "item_id", "text"):
        words = tokenize_words(text)
        for start in range(max(len(words) - 12, bool(words))):
            ngram_index[words[start : start + 13]].add(item_id)
    return ngram_index


def assert_keeps_uncontaminated_rows(clean_df, docs, corpus):
    ngram_index = build_ngram_index(corpus)
    rows = corpus.rows("documents", "doc_id", "text")
    expected = [
        row
        for row in rows
        if not compute_overlap(tokenize_words(row[1]), ngram_index)[-1]
    ]
    assert Counter(collect_tuples(clean_df, "doc_id", "text")) == Counter(expected)
    assert clean_df.columns == docs.columns


def test_overlap_matches_brute_force_ngram_lookup(spark, corpus):
    ngram_index = build_ngram_index(corpus)

    overlap_df = benchmark_overlap(spark, corpus.folder)

    expected = [
        (n, *compute_overlap(tokenize_words(text), ngram_index))
        for n, text in corpus.texts()
    ]
    assert Counter(collect_tuples(overlap_df)) == Counter(expected)
    assert "Exchange" not in get_physical_plan(overlap_df)


@pytest.mark.parametrize("automaton_bytes", [AUTOMATON_WINDOW_BYTES, 80])
def test_question_and_answer_matches_use_original_text_offsets(spark, automaton_bytes):
    item_rows = [
        ("q1", "where does the Öre rise", "in Lapland"),
        ("q2", None, "does the"),
    ]
    items = table(spark, "item_id string, question string, answer string", item_rows)
    text = "😀 Quiz: WHERE -- does the\nÖre rise? Not within Lapland, but in  Lapland."

    overlap_df = find_contamination(
        make_documents_df(spark, text, None),
        items,
        ["question", "answer"],
        3,
        5,
        automaton_bytes,
    )

    quiz_row, empty_row = collect_dicts(overlap_df.orderBy("doc_id"))
    matched_texts = [
        text[passage["start"] : passage["end"]] for passage in quiz_row["passages"]
    ]
    assert matched_texts == ["WHERE -- does the\nÖre rise", "in  Lapland"]
    assert (quiz_row["n_hit"], quiz_row["item_ids"]) == (7, ["q1", "q2"])
    assert (empty_row["n_words"], empty_row["passages"], empty_row["contaminated"]) == (
        0,
        [],
        False,
    )


def test_flags_five_percent_overlap_and_nothing_for_empty_benchmark(spark):
    docs = make_documents_df(spark, "hit " + "miss " * 19, "hit " + "miss " * 20)
    items = table(spark, "item_id long, text string", [(1, "Hit!")])

    assert collect_tuples(
        find_contamination(docs, items).filter("contaminated"), "doc_id"
    ) == [(0,)]
    assert collect_tuples(find_contamination(docs, items.limit(0)), "n_hit") == [
        (0,),
        (0,),
    ]


def test_drop_contaminated_uses_one_scan_and_no_join_with_zero_broadcast_limit(
    spark, corpus
):
    docs = tables.read_documents(spark, corpus.folder)
    items = tables.read_benchmark(spark, corpus.folder)

    with settings(spark, {BROADCAST_LIMIT_CONF: "0"}):
        clean_df = drop_contaminated(docs, items)

    assert_keeps_uncontaminated_rows(clean_df, docs, corpus)
    plan = get_physical_plan(clean_df)
    assert "Join" not in plan and "Exchange" not in plan
    assert plan.count("FileScan") == plan.count("from_texts(") == 1


def test_multiple_automata_drop_same_documents_as_single_automaton(spark, odd_corpus):
    docs = tables.read_documents(spark, odd_corpus.folder)

    clean_df = drop_contaminated(
        docs, tables.read_benchmark(spark, odd_corpus.folder), automaton_bytes=400
    )

    assert_keeps_uncontaminated_rows(clean_df, docs, odd_corpus)
