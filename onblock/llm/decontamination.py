"""Benchmark contamination detection using an Aho-Corasick automaton.

Documents and benchmark items are split into words, with ASCII letters lowercased. The automaton
holds every sliding window (word n-gram) of every item, and each document is scanned once, in the
task that reads it. Only matches are mapped back to offsets in the original text.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from math import ceil
from string import ascii_lowercase, ascii_uppercase

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from onblock.llm.batches import apply_text_udf
from onblock.llm.corpus import doc_key, exclude_documents
from onblock.operators.joins import LookupTable
from onblock.sources.scratch import ScratchSpace, materialize

WINDOW_WORDS = 13
CONTAMINATION_THRESHOLD_PERCENT = 5

# An automaton uses about 30 times the size of its windows in memory, in every Python worker.
AUTOMATON_WINDOW_BYTES = 8 << 20

# Matches digits, ASCII letters and all non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_NORMALIZATION_TABLE = bytes(
    byte if re.match(_WORD_PATTERN, chr(byte)) else 32 for byte in range(256)
).lower()

_PASSAGES_TYPE = pa.list_(
    pa.struct({name: pa.int32() for name in ("first_word", "end_word", "start", "end")})
)
_SCAN_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "passages": _PASSAGES_TYPE,
        "item_ids": pa.list_(pa.string()),
    }
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    threshold_percent: float = CONTAMINATION_THRESHOLD_PERCENT,
    automaton_bytes: int = AUTOMATON_WINDOW_BYTES,
) -> DataFrame:
    """Find the ``passages`` that each row of ``docs`` shares with the ``fields`` of ``benchmark``.

    A passage is a contiguous span of words covered by matching windows, given as word and code
    point offsets with exclusive ends. The result also has ``doc_id``, ``doc_key``, ``n_words``,
    ``n_hit`` (the number of words in passages), ``item_ids`` (sorted strings) and ``contaminated``
    (whether the percentage of matched words is non-zero and at least ``threshold_percent``).

    Each field, such as question or answer, is windowed separately; a field shorter than
    ``window_words`` forms a single window. Null and empty texts have no words in either input.
    Items with a null id produce matches but are not listed, and duplicate items count once.
    Documents with a null or duplicate ``doc_id`` are preserved.

    If the windows exceed ``automaton_bytes``, they are partitioned across several automata, each
    requiring its own corpus scan.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        partitions = _partition_windows(
            _extract_windows(benchmark, fields, window_words), automaton_bytes, scratch
        )
        scanned = (
            _scan_documents(docs, partitions[0])
            if len(partitions) == 1
            else _scan_window_partitions(docs, partitions)
        )
    return scanned.withColumns(
        {
            "n_hit": _count_matched_words(scanned),
            "contaminated": _is_contaminated(scanned, threshold_percent),
        }
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    threshold_percent: float = CONTAMINATION_THRESHOLD_PERCENT,
    automaton_bytes: int = AUTOMATON_WINDOW_BYTES,
) -> DataFrame:
    """Drop the documents that `find_contamination` flags, preserving all columns.

    With a single automaton, documents are filtered in the task that reads them, regardless of how
    many are dropped.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        partitions = _partition_windows(
            _extract_windows(benchmark, fields, window_words), automaton_bytes, scratch
        )
        if len(partitions) == 1:
            return docs.where(
                ~_is_contaminated(_match_text_column(partitions[0]), threshold_percent)
            )
        scanned = _scan_window_partitions(docs, partitions)
    return exclude_documents(
        docs, scanned.where(_is_contaminated(scanned, threshold_percent))
    )


def _count_matched_words(scan_result: Column | DataFrame) -> Column:
    lengths = F.transform(
        scan_result["passages"],
        lambda passage: passage["end_word"] - passage["first_word"],
    )
    return F.aggregate(lengths, F.lit(0).cast("long"), lambda acc, length: acc + length)


def _is_contaminated(
    scan_result: Column | DataFrame, threshold_percent: float
) -> Column:
    matched_words = _count_matched_words(scan_result)
    return (matched_words > 0) & (
        100 * matched_words >= threshold_percent * scan_result["n_words"]
    )


def _extract_windows(
    benchmark: DataFrame, fields: Sequence[str], window_words: int
) -> DataFrame:
    lowercased = F.translate("field", ascii_uppercase, ascii_lowercase)
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    window = F.array_join(F.slice("words", F.col("start"), window_words), " ")
    return (
        benchmark.select(
            F.col("item_id").cast("string"), F.explode(F.array(*fields)).alias("field")
        )
        .select(
            "item_id",
            F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0).alias("words"),
        )
        .where(F.size("words") > 0)
        .withColumn("start", F.explode(starts))
        .select(window.alias("window"), "item_id")
        .distinct()
    )


def _partition_windows(
    windows: DataFrame, automaton_bytes: int, scratch: ScratchSpace
) -> list[DataFrame]:
    """Store and hash-partition the windows into the fewest automaton-sized tables (at least one)."""
    lookup = LookupTable.of(windows, scratch)
    num_partitions = max(ceil(lookup.size / automaton_bytes), 1)
    partition_id = F.pmod(F.xxhash64("window", "item_id"), F.lit(num_partitions))
    return [lookup.rows.where(partition_id == i) for i in range(num_partitions)]


def _scan_documents(docs: DataFrame, window_partition: DataFrame) -> DataFrame:
    scan_result = _match_text_column(window_partition).alias("scan")
    scanned = docs.select("doc_id", doc_key().alias("doc_key"), scan_result)
    return scanned.select("doc_id", "doc_key", "scan.*")


def _match_text_column(window_partition: DataFrame) -> Column:
    """Scan ``text`` with one automaton, returning ``n_words``, ``passages`` and ``item_ids``."""
    items_by_window = defaultdict(list)
    for window, item_id in window_partition.collect():
        items_by_window[window].append(item_id)

    def scan_slices(slices: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for window in items_by_window:
            automaton.add_word(_normalize_text(window.encode()), window)
        automaton.make_automaton()
        for texts in slices:
            encoded = texts.cast(pa.binary()).to_pylist()
            yield pa.array(
                [_match_text(text, automaton, items_by_window) for text in encoded],
                _SCAN_RESULT_TYPE,
            )

    return apply_text_udf(scan_slices, _SCAN_RESULT_TYPE)


def _normalize_text(text: bytes) -> str:
    """Return the normalised words with a space on both sides of each, one character per byte."""
    return b" ".join([b"", *text.translate(_NORMALIZATION_TABLE).split(), b""]).decode(
        "latin-1"
    )


def _match_text(
    text: bytes, automaton: ahocorasick.Automaton, items_by_window: dict
) -> tuple:
    normalized = _normalize_text(text)
    matches = []
    matched_windows = set()
    end_word = 0
    prev_offset = 0
    for end_offset, window in automaton.iter(normalized) if items_by_window else ():
        end_word += normalized.count(" ", prev_offset, end_offset)
        prev_offset = end_offset
        matches.append((end_word - window.count(" ") - 1, end_word))
        matched_windows.add(window)
    word_spans = (
        [word.span() for word in re.finditer(_WORD_PATTERN, text.decode())]
        if matches
        else []
    )
    passages = _merge_passages(
        (first, end, word_spans[first][0], word_spans[end - 1][1])
        for first, end in matches
    )
    item_ids = {
        item_id for window in matched_windows for item_id in items_by_window[window]
    } - {None}
    return normalized.count(" ") - 1, passages, sorted(item_ids)


def _merge_passages(passages: Iterable[tuple]) -> list[tuple]:
    merged = []
    for first_word, end_word, start, end in sorted(passages):
        if merged and first_word <= merged[-1][1]:
            first_word, prev_end_word, start, prev_end = merged.pop()
            end_word = max(end_word, prev_end_word)
            end = max(end, prev_end)
        merged.append((first_word, end_word, start, end))
    return merged


def _scan_window_partitions(docs: DataFrame, partitions: list[DataFrame]) -> DataFrame:
    scan_results = [
        materialize(_scan_documents(docs, windows)) for windows in partitions
    ]

    @F.arrow_udf(from_arrow_type(_PASSAGES_TYPE))
    def merge_passages_udf(passage_lists: pa.Array) -> pa.Array:
        merged = [
            _merge_passages(tuple(span.values()) for span in spans)
            for spans in passage_lists.to_pylist()
        ]
        return pa.array(merged, _PASSAGES_TYPE)

    def collect_distinct(column: str) -> Column:
        return F.array_distinct(F.flatten(F.collect_set(column)))

    matches = (
        reduce(lambda left, right: left.unionByName(right), scan_results)
        .where(F.size("passages") > 0)
        .groupBy("doc_key")
        .agg(
            merge_passages_udf(collect_distinct("passages")).alias("merged"),
            collect_distinct("item_ids").alias("all_ids"),
        )
    )
    joined = scan_results[0].join(matches, "doc_key", "left")
    return joined.select(
        "doc_id",
        "doc_key",
        "n_words",
        F.coalesce("merged", "passages").alias("passages"),
        F.sort_array(F.coalesce("all_ids", "item_ids")).alias("item_ids"),
    )
