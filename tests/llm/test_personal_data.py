"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from onblock.llm.disclosure import DisclosureRule
from onblock.llm.personal_data import BASE_KINDS, sanitise
from onblock.llm.queries import personal_data_findings
from onblock.operators.joins import DEFAULT_BROADCAST_LIMIT_BYTES, BROADCAST_LIMIT_CONF
from tests.helpers import settings, collect_tuples
from tests.llm.corpora import PROSE, reference_report, make_documents_df


def extract_digits(found):
    return [int(digit) for digit in re.sub("[^0-9]", "", found)]


def is_card(found):
    weighted = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(found)))
    )
    return (
        14 <= len(extract_digits(found)) <= 19
        and sum(n // 10 + n % 10 for n in weighted) % 10 == 0
    )


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda found: max(map(int, found.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda found: 10 <= len(extract_digits(found)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_base_spans_match_reference_regexes_and_clean_texts_have_no_spans(
    spark, corpus
):
    actual = collect_tuples(personal_data_findings(spark, corpus.folder))

    expected = [
        (n, *reference_report(reference_spans(text), BASE_KINDS))
        for n, text in corpus.texts()
    ]
    assert Counter(row[:-1] for row in actual) == Counter(expected)
    assert all(bool(spans) == any(counts) for _, *counts, _, spans in actual)


@pytest.mark.parametrize(
    ("threshold", "broadcast_limit", "harbour"),
    [(0.8, DEFAULT_BROADCAST_LIMIT_BYTES, "harbour"), (0.7, 0, "[REMOVED]")],
)
def test_quasi_identifiers_are_generalised_or_removed(
    spark, threshold, broadcast_limit, harbour
):
    # The email is in 4 of 64 documents (4 bits). "harbour" is in 8, so it discloses 3 of those bits.
    pii_texts = ["\ufeff😀 Ask Zyx in the Stavik harbour: zyx@example.org (ZYX)"] * 4
    clean_texts = ["ask in the harbour"] * 4 + ["ask in the station"] * 54 + [None]
    # None of these three words occurs in any other document.
    unique_text = "Quill has 10.0.0.1 and 4111111111111111@example.org"
    docs = make_documents_df(spark, *pii_texts, *clean_texts, unique_text).withColumn(
        "spans", F.lit("mine")
    )

    with settings(spark, {BROADCAST_LIMIT_CONF: str(broadcast_limit)}):
        actual = collect_tuples(sanitise(docs, DisclosureRule(threshold)))

    redacted = f"\ufeff😀 Ask [REMOVED] in the sta* {harbour}: [EMAIL] ([REMOVED])"
    expected = [
        *[redacted] * 4,
        *clean_texts,
        "[REMOVED] [REMOVED] [IP] [REMOVED] [EMAIL]",
    ]
    assert actual == [(n, text, "mine") for n, text in enumerate(expected)]


@pytest.mark.parametrize(
    ("close", "broadcast_limit"), [(0, DEFAULT_BROADCAST_LIMIT_BYTES), (3, 0)]
)
def test_term_entity_cooccurrence_ignores_distance(spark, close, broadcast_limit):
    def make_texts(name, address):
        distant_text = f"{name} {PROSE} {PROSE} {address}"
        return [f"{PROSE} {name} {address}"] * close + [distant_text] * (8 - close)

    # The last text contains the name but no entity, so it is not redacted.
    clean_texts = [PROSE] * 119 + ["Zyx"]
    docs = make_documents_df(
        spark, *make_texts("Zyx", "post@example.org"), *clean_texts
    )

    with settings(spark, {BROADCAST_LIMIT_CONF: str(broadcast_limit)}):
        actual = collect_tuples(sanitise(docs))

    assert actual == list(
        enumerate([*make_texts("[REMOVED]", "[EMAIL]"), *clean_texts])
    )


def test_term_entity_cooccurrence_ignores_intervening_entity_of_same_kind(spark):
    pii_texts = ["Zyx desk@example.org post@example.org"] * 4
    docs = make_documents_df(spark, *pii_texts, *["desk@example.org"] * 60)

    expected = ["[REMOVED] [EMAIL] [EMAIL]"] * 4 + ["[EMAIL]"] * 60
    assert collect_tuples(sanitise(docs)) == list(enumerate(expected))


def test_rare_entities_are_scored_with_smoothing(spark):
    # Without smoothing, one co-occurrence with "ferry" would disclose 6 of the IP address's 7 bits.
    pii_texts = [
        "ask Quill at the ferry: 10.0.0.1",
        *["ask Zyx at post@example.org"] * 2,
    ]
    clean_texts = ["ask at the ferry"] + ["ask at the station"] * 124

    actual = collect_tuples(
        sanitise(make_documents_df(spark, *pii_texts, *clean_texts))
    )

    redacted = ["ask [REMOVED] at the ferry: [IP]", *["ask [REMOVED] at [EMAIL]"] * 2]
    assert actual == list(enumerate([*redacted, *clean_texts]))


def test_removes_all_names_from_long_address_list(spark):
    address_list = "".join(f"Name{n} post{n}@example.org\n" for n in range(20_000))

    actual = collect_tuples(
        sanitise(make_documents_df(spark, address_list, *[PROSE] * 63))
    )

    assert sorted(actual) == list(
        enumerate(["[REMOVED] [EMAIL]\n" * 20_000, *[PROSE] * 63])
    )
