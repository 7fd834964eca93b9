"""Helpers for arrays of text spans: structs with ``start`` and exclusive ``end`` code point offsets."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def summarize_spans(findings: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Return each document's span count per base kind, a digest of those spans, and all ``spans`` as text.

    Spans are serialized as comma-separated ``kind:start:end`` values in their original order.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(span_strings, ",")

    return findings.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(serialize(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        serialize(F.col("spans")).alias("spans"),
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace one or more sorted, non-overlapping spans in ``text``.

    Slicing UTF-8 by code point scans from the start of the string, so UTF-32 is sliced instead.
    """

    def rebuild_text(utf32_bytes: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # The decoder strips one leading byte order mark, so prepend one to preserve any in the text.
            bom = F.lit("\ufeff".encode("utf-32-be"))
            return F.decode(
                F.concat(bom, utf32_bytes.substr(4 * start + 1, 4 * (end - start))),
                "UTF-32",
            )

        def build_segment(span: Column, index: Column) -> Column:
            previous_end = F.coalesce(F.get(spans, index - 1)["end"], F.lit(0))
            return F.concat(slice_text(previous_end, span["start"]), replacement(span))

        suffix = slice_text(F.element_at(spans, -1)["end"], F.length(text))
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

    return F.transform(F.array(F.encode(text, "UTF-32")), rebuild_text)[0]
