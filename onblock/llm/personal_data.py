"""Detect and redact personal data (PII) using only DataFrame functions.

The protected entities are email addresses, IP addresses, card numbers and phone numbers. A masked
entity can still be revealed by a term that always co-occurs with it, so those terms are detected
too (see `disclosure`).
"""

from collections.abc import Callable
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from onblock.functions.columns import is_true
from onblock.functions.numbers import zero_if_null
from onblock.llm.corpus import doc_key
from onblock.llm.disclosure import (
    TERM_CHAR_PATTERN,
    DisclosureRule,
    lower_case,
    find_revealing_terms,
)
from onblock.llm.spans import replace_spans
from onblock.operators.joins import LookupTable
from onblock.sources.scratch import ScratchSpace, materialize


class _PiiRule(NamedTuple):
    """Detection rule for one kind of PII.

    Attributes:
        hint: Cheap prefilter regex that occurs in every match.
        pattern: Regex that finds candidate matches.
        entity: Returns the normalised entity for a match, or null if the match is invalid.
    """

    hint: str
    pattern: str
    entity: Callable[[Column], Column]


def _validate_ip_address(found: Column) -> Column:
    octets = F.split(found, r"\.")
    return F.when(
        F.forall(octets, lambda octet: is_true(octet.try_cast("int") <= 255)), found
    )


def _validate_card_number(found: Column) -> Column:
    def apply_luhn_weight(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    digits = _extract_digits(found, 14, 19)
    luhn_sum = F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), apply_luhn_weight),
        F.lit(0),
        F.try_add,
    )
    return F.when(luhn_sum % 10 == 0, digits)


def _validate_phone_number(found: Column) -> Column:
    return _extract_digits(found, 10, 15)


def _extract_digits(found: Column, min_digits: int, max_digits: int) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    return F.when(F.length(digits).between(min_digits, max_digits), digits)


# The patterns match only from the start of a run and never backtrack into a repeated group, so
# very long runs take linear time and cannot overflow the stack.
_PII_RULES = {
    "email": _PiiRule(
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.lower,
    ),
    "ip": _PiiRule(
        r"\.[0-9]", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _validate_ip_address
    ),
    "card": _PiiRule(
        "[0-9][0-9 -]{13}", "[0-9](?:[ -]?[0-9]){13,}+", _validate_card_number
    ),
    "phone": _PiiRule(r"\+", r"\+[0-9][ ().0-9-]+[0-9]", _validate_phone_number),
}
BASE_KINDS = tuple(_PII_RULES)
TERM_KIND = "term"

_SPAN_FIELDS = ("kind", "start", "end", "replacement")


def find_personal_data(
    docs: DataFrame, rule: DisclosureRule = DisclosureRule()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans`` (``kind``, ``start``, ``end``, ``replacement``).

    Spans are sorted by start, then by `BASE_KINDS` order; spans of different base kinds may overlap.
    Kind ``term`` marks every occurrence of a term that reveals an entity anywhere in the same text.
    Null texts, empty texts and texts without entities have no spans. Each row with a null or
    duplicate ``doc_id`` counts as a separate document and gets the spans of its own text.
    """
    sortable_span = F.struct(
        "start", _kind_order(), F.struct(*_SPAN_FIELDS).alias("span")
    )
    spans = F.sort_array(F.collect_list(sortable_span))["span"]
    spans_by_doc = _find_spans(docs, rule).groupBy("doc_key").agg(spans.alias("spans"))
    return (
        docs.select("doc_id", doc_key().alias("doc_key"))
        .join(spans_by_doc, "doc_key", "left")
        .select("doc_id", F.coalesce("spans", F.array()).alias("spans"))
    )


def sanitise(docs: DataFrame, rule: DisclosureRule = DisclosureRule()) -> DataFrame:
    """Redact the spans from `find_personal_data` in ``text``, preserving all rows and columns.

    Entities are replaced with a placeholder such as ``[EMAIL]``, and terms are generalised or
    removed. Spans contained in an earlier span get no replacement of their own. Texts without
    spans, including null texts, are unchanged.
    """
    key_col, spans_col = (f"{name}_{uuid4().hex}" for name in ("key", "spans"))
    disjoint_spans = (
        _find_spans(docs, rule)
        .filter(F.col("end") > F.col("covered"))
        .withColumn("start", F.greatest("start", "covered"))
        .groupBy(F.col("doc_key").alias(key_col))
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "end", "replacement"))).alias(
                spans_col
            )
        )
    )
    redacted_text = replace_spans(
        F.col("text"), F.col(spans_col), lambda span: span["replacement"]
    )
    return (
        docs.join(disjoint_spans, doc_key() == F.col(key_col), "left")
        .withColumn(
            "text", F.when(F.isnull(spans_col), F.col("text")).otherwise(redacted_text)
        )
        .drop(key_col, spans_col)
    )


def _kind_order() -> Column:
    return F.array_position(F.lit([*BASE_KINDS, TERM_KIND]), F.col("kind"))


def _find_spans(docs: DataFrame, rule: DisclosureRule) -> DataFrame:
    """Materialize one row per span; ``covered`` is the max ``end`` of earlier spans in its text."""
    texts = docs.select(doc_key().alias("doc_key"), "text")
    doc_window = Window.partitionBy("doc_key").orderBy("start", _kind_order())
    max_previous_end = zero_if_null(
        F.max("end").over(doc_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        mentions = scratch.store(_find_mentions(texts))
        pii_doc_keys = LookupTable.of(mentions.select("doc_key").distinct(), scratch)
        pii_texts = scratch.store(
            texts.join(pii_doc_keys.hinted(), "doc_key").dropDuplicates(["doc_key"])
        )
        terms = scratch.store(
            find_revealing_terms(texts, pii_texts, mentions, rule, scratch)
        )
        return materialize(
            mentions.select("doc_key", *_SPAN_FIELDS)
            .union(
                _find_term_occurrences(pii_texts, terms).select(
                    "doc_key", *_SPAN_FIELDS
                )
            )
            .withColumn("covered", max_previous_end)
            .filter((F.col("kind") != TERM_KIND) | (F.col("start") >= F.col("covered")))
        )


def _find_mentions(texts: DataFrame) -> DataFrame:
    """Return the valid matches for the base PII kinds, each with its normalised ``entity``."""
    match_exprs = (
        F.when(
            F.col("text").rlike(rule.hint),
            _extract_matches_and_gaps(kind, F.lit(rule.pattern)),
        )
        for kind, rule in _PII_RULES.items()
    )
    entity_exprs = (
        F.when(
            F.col("kind") == kind,
            F.concat("kind", F.lit(":"), rule.entity(F.col("found"))),
        )
        for kind, rule in _PII_RULES.items()
    )
    doc_matches = texts.select("doc_key", F.inline(F.array(*match_exprs)))
    return (
        _located(doc_matches)
        .withColumn("entity", F.coalesce(*entity_exprs))
        .filter(F.isnotnull("entity"))
        .withColumn("replacement", F.format_string("[%S]", "kind"))
    )


def _find_term_occurrences(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Find all case-insensitive occurrences of each document's revealing terms.

    Offsets are computed for every word, with each text handled by a single task, so the cost is
    linear regardless of the number of terms.
    """
    match_expr = F.inline(
        F.array(_extract_matches_and_gaps(TERM_KIND, F.lit(f"{TERM_CHAR_PATTERN}+")))
    )
    doc_matches = texts.repartition("doc_key").select("doc_key", match_expr)
    occurrences = _located(doc_matches).withColumn("term", lower_case("found"))
    return occurrences.join(terms, ["doc_key", "term"])


def _extract_matches_and_gaps(kind: str, pattern: Column) -> Column:
    """Extract the regex ``matches`` in ``text`` and the ``gaps`` before, between and after them."""
    return F.struct(
        F.lit(kind).alias("kind"),
        F.regexp_extract_all("text", pattern, 0).alias("matches"),
        F.split("text", pattern).alias("gaps"),
    )


def _located(doc_matches: DataFrame) -> DataFrame:
    """Explode to one row per match, computing offsets as a running sum of gap and match lengths.

    ``count`` is the number of times the document's row occurs in the input.
    """
    matches = F.arrays_zip(
        F.col("matches").alias("found"), F.col("gaps").alias("before")
    )
    running_window = Window.partitionBy("doc_key", "kind").orderBy("place")
    return (
        doc_matches.filter(F.size("matches") > 0)
        .select("doc_key", "kind", F.posexplode(matches).alias("place", "match"))
        .select("doc_key", "kind", "place", "match.*")
        .filter(F.isnotnull("found"))
        .groupBy("doc_key", "kind", "place", "found", F.length("before").alias("gap"))
        .count()
        .withColumn(
            "end",
            F.sum(F.col("gap") + F.length("found")).over(running_window).cast("int"),
        )
        .withColumn("start", F.col("end") - F.length("found"))
    )
