"""Detect and redact secrets, with structural validation of encoded secrets.

The three base kinds are reported on a regex match alone. PEM blocks, JWTs and other base64 or hex
strings are only candidates, and are reported if they decode and parse successfully.
All processing happens in the task that reads the document, so no shuffle is needed.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onblock.llm.batches import apply_text_udf
from onblock.llm.key_formats import (
    decode_base64,
    decode_hex_or_base64,
    detect_private_key_format,
    detect_signing_algorithm,
)

_SECRET_KEYWORDS = "password|passwd|secret|token|api_?key"

# Maps each base kind to its regex and the minimum length of the capture group.
_BASE_RULES = {
    "assign": (
        re.compile(
            rf"""(?ai:{_SECRET_KEYWORDS})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
        ),
        12,
    ),
    "access": (re.compile("(AKIA[A-Z0-9]+)"), 18),
    "hex": (re.compile("([0-9a-f]{16,})"), 16),
}
BASE_KINDS = tuple(_BASE_RULES)

_PEM_KEY_PATTERN = re.compile(
    r"-----BEGIN ((?:[A-Z]++ )?PRIVATE KEY)-----([A-Za-z0-9+/=\s\\]++)-----END \1-----"
)
_LINE_BREAK_PATTERN = re.compile(r"\\[nr]|\s")
_JWT_PATTERN = re.compile(r"(?a)(e(?<![\w-]e)[wy][\w-]++)\.[\w-]*+\.([\w-]++)")
_ENCODED_STRING_PATTERN = re.compile("(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{24,}={0,2}")

# Every secret contains a match, so Arrow can filter out most texts far faster than Python could.
_PREFILTER_PATTERN = (
    f"(?i:{_SECRET_KEYWORDS})|AKIA|[0-9a-f]{{16}}|-----BEGIN|[A-Za-z0-9+/_-]{{24}}"
)

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "proof": pa.string(),
        }
    )
)


class SecretSpan(NamedTuple):
    """The span of a detected secret. ``proof`` names the validated structure, or is None for base kinds."""

    kind: str
    start: int
    end: int
    proof: str | None = None


def find_secrets(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans``, an array of `SecretSpan` sorted by start, then kind.

    Kinds are ordered as `BASE_KINDS`, ``private_key``, ``signed_token`` and ``encoded_secret`` (base64
    or hex of text containing a secret). Spans of different kinds may overlap. Null or empty text has
    no spans. Rows with a null or duplicate ``doc_id`` are scanned normally.
    """

    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (pa.array(_scan_batch(texts), _SPANS_TYPE) for texts in batches)

    return docs.select("doc_id", apply_text_udf(scan, _SPANS_TYPE).alias("spans"))


def redact_secrets(docs: DataFrame, mask: str = "[REDACTED]") -> DataFrame:
    """Replace each secret in ``text`` with ``mask``, merging overlapping secrets.

    All rows and columns are preserved. Null texts and texts without secrets are unchanged.
    """

    def redact(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            pairs = zip(texts.to_pylist(), _scan_batch(texts))
            yield pa.array(
                [_mask_secrets(text, secrets, mask) for text, secrets in pairs],
                pa.string(),
            )

    return docs.withColumn(
        "text", F.when(F.isnotnull("text"), apply_text_udf(redact, pa.string()))
    )


def _scan_batch(texts: pa.Array) -> list[list[SecretSpan]]:
    prefilter_mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    return [
        _scan_text(text.as_py()) if is_candidate else []
        for text, is_candidate in zip(texts, prefilter_mask)
    ]


def _scan_text(text: str) -> list[SecretSpan]:
    secrets = [
        SecretSpan(kind, *match.span())
        for kind, (pattern, min_length) in _BASE_RULES.items()
        for match in pattern.finditer(text)
        if len(match[1]) >= min_length
    ]
    keys_and_tokens = sorted(
        [*_find_private_keys(text), *_find_signed_tokens(text)],
        key=lambda secret: secret.start,
    )
    secrets += keys_and_tokens
    for start, end in _non_secret_ranges(keys_and_tokens, len(text)):
        secrets += filter(
            None,
            map(
                _validate_encoded_secret,
                _ENCODED_STRING_PATTERN.finditer(text, start, end),
            ),
        )
    return sorted(secrets, key=lambda secret: secret.start)


def _find_private_keys(text: str) -> Iterator[SecretSpan]:
    for match in _PEM_KEY_PATTERN.finditer(text):
        if key_format := detect_private_key_format(
            decode_base64(_LINE_BREAK_PATTERN.sub("", match[2]))
        ):
            yield SecretSpan("private_key", *match.span(), key_format)


def _find_signed_tokens(text: str) -> Iterator[SecretSpan]:
    for match in _JWT_PATTERN.finditer(text):
        if algorithm := detect_signing_algorithm(match[1], match[2]):
            yield SecretSpan("signed_token", *match.span(), algorithm)


def _validate_encoded_secret(candidate: re.Match) -> SecretSpan | None:
    """Decode ``candidate`` and return its span if it contains a secret.

    Decoding shrinks the text by at least 25%, so recursing into nested encodings takes linear time.
    """
    decoded = decode_hex_or_base64(candidate[0])
    if key_format := detect_private_key_format(decoded):
        return SecretSpan("private_key", *candidate.span(), key_format)
    # Ignore encoded hex strings, which are usually checksums.
    kinds = [
        secret.kind
        for secret in _scan_text(decoded.decode("latin-1"))
        if secret.kind != "hex"
    ]
    return SecretSpan("encoded_secret", *candidate.span(), kinds[0]) if kinds else None


def _non_secret_ranges(
    secrets: list[SecretSpan], text_length: int
) -> Iterator[tuple[int, int]]:
    """Yield the ranges before, between and after ``secrets``, which must be sorted by start."""
    cursor = 0
    for secret in secrets:
        if secret.start >= cursor:
            yield cursor, secret.start
        cursor = max(cursor, secret.end)
    yield cursor, text_length


def _mask_secrets(text: str, secrets: list[SecretSpan], mask: str) -> str:
    return mask.join(
        text[start:end] for start, end in _non_secret_ranges(secrets, len(text))
    )
