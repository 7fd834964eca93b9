"""Estimate how much a term reveals about a protected entity from co-occurrence in the corpus.

Naming an entity e discloses its information content, -log p(e). A co-occurring term t discloses the
pointwise mutual information (PMI), log(p(e, t) / (p(e) p(t))). The term's *disclosure score* is the
PMI divided by the information content: 0 if the term is independent of the entity, and 1 if it only
occurs with the entity. Probabilities are fractions of all documents, and a term co-occurs with
every entity in the same document.

All entities and terms are scored, however rare. Because rare ones can co-occur by chance, p(e | t)
is smoothed by adding pseudo-documents that contain the term and have the entity at its base rate.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onblock.functions.columns import ColumnOrName
from onblock.operators.joins import LookupTable, join_skew_aware
from onblock.sources.scratch import ScratchSpace

TERM_CHAR_PATTERN = r"[\p{L}\p{M}\p{N}]"
REDACTION_PLACEHOLDER = "[REMOVED]"


@dataclass(frozen=True)
class DisclosureRule:
    """Settings that determine when a term co-occurring with an entity must be redacted.

    Attributes:
        threshold: Disclosure score at or above which a term, or its generalisation, is unsafe.
        smoothing: Pseudo-count added to a term's document frequency. It shrinks the score towards
            0, more strongly for rarer terms. With no smoothing, the score uses the raw counts.
        stem_chars: Length of the prefix kept when generalising a term; an asterisk is appended.
    """

    threshold: float = 0.8
    smoothing: float = 1.0
    stem_chars: int = 3


def lower_case(text: ColumnOrName) -> Column:
    """Lowercase per character, mapping dotted I to a single letter and normalising final sigma."""
    lowercased = F.lower(F.replace(text, F.lit("İ"), F.lit("i")))
    return F.replace(lowercased, F.lit("ς"), F.lit("σ"))


def find_revealing_terms(
    texts: DataFrame,
    sensitive_texts: DataFrame,
    mentions: DataFrame,
    rule: DisclosureRule,
    scratch: ScratchSpace,
) -> DataFrame:
    """Find, per ``doc_key``, each lowercase ``term`` that reveals an entity in the same document.

    ``replacement`` is the term's stem if that is safe for all of those entities, and
    `REDACTION_PLACEHOLDER` otherwise. ``mentions`` is a materialised table of ``doc_key``,
    ``entity`` and the ``count`` of rows with that key. ``sensitive_texts`` holds the corresponding
    ``texts``, deduplicated. The result depends on tables stored in ``scratch``.
    """
    total_docs = F.lit(texts.count())
    terms = sensitive_texts.select(
        "doc_key", _explode_distinct_terms("text").alias("term")
    )
    term_freqs = LookupTable.of(
        _compute_doc_frequencies(texts, terms, rule, scratch), scratch
    )
    entity_freqs = LookupTable.of(
        _compute_entity_frequencies(mentions, scratch), scratch
    )
    # Co-occurrence is bounded by the smaller document frequency, so this prefilter loses no results.
    is_candidate = _reaches_threshold(
        F.least("entity_docs", "term_docs"), total_docs, rule
    )
    cooccurrences = scratch.store(
        join_skew_aware(
            join_skew_aware(terms, term_freqs, "term"), entity_freqs, "doc_key"
        )
        .filter(is_candidate)
        .withColumn("pair", F.concat_ws(" ", "entity", "term"))
        .drop("entity")
    )
    risky_pairs = LookupTable.of(
        _find_risky_pairs(cooccurrences, total_docs, rule), scratch
    )
    replacement = F.when(F.bool_and("stem_is_safe"), F.concat(_stem(rule), F.lit("*")))
    return (
        join_skew_aware(
            cooccurrences.select("doc_key", "term", "pair"), risky_pairs, "pair"
        )
        .groupBy("doc_key", "term")
        .agg(replacement.otherwise(REDACTION_PLACEHOLDER).alias("replacement"))
    )


def _compute_entity_frequencies(
    mentions: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return ``doc_key``, ``count`` and ``entity`` rows with the entity's document frequency.

    Entities that occur in exactly the same documents have identical scores, so only one
    representative is kept. A list of addresses therefore produces one pair per term rather than
    one per term and address.
    """
    distinct_mentions = mentions.select("doc_key", "count", "entity").distinct()
    representatives = (
        distinct_mentions.groupBy("entity")
        .agg(
            F.sum("count").alias("entity_docs"),
            F.min("doc_key").alias("first_doc"),
            F.bit_xor(F.xxhash64("doc_key")).alias("docs_hash"),
        )
        .groupBy("entity_docs", "first_doc", "docs_hash")
        .agg(F.min("entity").alias("entity"))
        .select("entity", "entity_docs")
    )
    return join_skew_aware(
        distinct_mentions, LookupTable.of(representatives, scratch), "entity"
    )


def _disclosure_limit(total_docs: Column, rule: DisclosureRule) -> Column:
    return rule.threshold * F.log(total_docs / F.col("entity_docs"))


def _reaches_threshold(
    shared_docs: Column, total_docs: Column, rule: DisclosureRule
) -> Column:
    """Return true where a term and entity co-occurring ``shared_docs`` times reach the threshold."""
    pmi_limit = _disclosure_limit(total_docs, rule)
    pseudo_count = rule.smoothing * F.col("entity_docs") / total_docs
    p_entity_given_term = (shared_docs + pseudo_count) / (
        F.col("term_docs") + rule.smoothing
    )
    return (
        F.log(total_docs / F.col("entity_docs") * p_entity_given_term) >= pmi_limit
    ) & (pmi_limit > 0)


def _find_risky_pairs(
    cooccurrences: DataFrame, total_docs: Column, rule: DisclosureRule
) -> DataFrame:
    """Return each entity-term ``pair`` whose disclosure score is at or above the threshold."""
    # A stem's PMI is bounded by its information content, and so by that of its most frequent term.
    stem_is_safe = F.log(total_docs / F.col("stem_docs")) < _disclosure_limit(
        total_docs, rule
    )
    return (
        cooccurrences.groupBy("pair", "term", "entity_docs", "term_docs", "stem_docs")
        .agg(F.sum("count").alias("both_docs"))
        .filter(_reaches_threshold(F.col("both_docs"), total_docs, rule))
        .select(
            "pair",
            (stem_is_safe & (F.length("term") > rule.stem_chars)).alias("stem_is_safe"),
        )
    )


def _compute_doc_frequencies(
    texts: DataFrame, terms: DataFrame, rule: DisclosureRule, scratch: ScratchSpace
) -> DataFrame:
    """Compute the document frequency of each of ``terms`` and of its stem's most frequent term."""
    term_freqs = scratch.store(
        texts.select(_explode_distinct_terms("text").alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("term_docs"))
    ).withColumn("stem", _stem(rule))
    stem_freqs = term_freqs.groupBy("stem").agg(F.max("term_docs").alias("stem_docs"))
    candidate_freqs = term_freqs.join(
        terms.select("term").distinct(), "term", "left_semi"
    )
    return join_skew_aware(
        candidate_freqs, LookupTable.of(stem_freqs, scratch), "stem"
    ).drop("stem")


def _explode_distinct_terms(text: ColumnOrName) -> Column:
    terms = F.regexp_extract_all(lower_case(text), F.lit(f"{TERM_CHAR_PATTERN}+"), 0)
    return F.explode(F.array_distinct(terms))


def _stem(rule: DisclosureRule) -> Column:
    return F.substring("term", 1, rule.stem_chars)
