"""Tests for secret scanning. All keys and tokens are fake: valid structure with dummy content."""

import base64
import re
from collections import Counter

import pytest

from onblock.llm.key_formats import detect_private_key_format
from onblock.llm.queries import secret_findings
from onblock.llm.secret_scan import BASE_KINDS, find_secrets, redact_secrets
from tests.helpers import get_physical_plan, collect_dicts, collect_tuples
from tests.llm.corpora import reference_report, make_documents_df

SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
ASSIGNMENT_PATTERN = (
    rf"""(?ai)({SECRET_NAME_PATTERN})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)


def encode_der(tag, *parts):
    content = b"".join(parts)
    length = [len(content)] if len(content) < 128 else [0x82, *len(content).to_bytes(2)]
    return bytes([tag, *length]) + content


def encode_ssh_strings(*values):
    return b"".join(len(value).to_bytes(4) + value for value in values)


def encode_pem(data, label="RSA PRIVATE KEY"):
    return f"-----BEGIN {label}-----\n{base64.encodebytes(data).decode()}-----END {label}-----"


def make_jwt(header, signature_length):
    parts = header.encode(), b'{"sub":"nobody"}', b"\xfb" * signature_length
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


NUMBER = encode_der(2, b"\x7b" * 40)
VERSION = encode_der(2, b"\0")
RSA = encode_der(0x30, VERSION, *[NUMBER] * 8)
ALGORITHM = encode_der(
    0x30, encode_der(6, bytes.fromhex("2a864886f70d010101")), encode_der(5)
)
SCHEME = encode_der(0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d")))
SSH_HEADER = (
    b"openssh-key-v1\0" + encode_ssh_strings(b"none", b"none", b"") + (1).to_bytes(4)
)
KEYS = {
    "pkcs1": RSA,
    "dsa": encode_der(0x30, VERSION, *[NUMBER] * 5),
    "sec1": encode_der(
        0x30,
        encode_der(2, b"\1"),
        encode_der(4, b"k" * 32),
        encode_der(0xA0, encode_der(6, b"\x2a")),
    ),
    "pkcs8": encode_der(0x30, VERSION, ALGORITHM, encode_der(4, RSA)),
    "encrypted_pkcs8": encode_der(0x30, SCHEME, encode_der(4, b"k" * 48)),
    "openssh": SSH_HEADER + encode_ssh_strings(b"public", b"private!"),
}


def reference_spans(text):
    spans = [
        ("assign", *m.span())
        for m in re.finditer(ASSIGNMENT_PATTERN, text)
        if len(m[2]) >= 12
    ]
    for kind, pattern, min_length in (
        ("access", "AKIA[A-Z0-9]+", 18),
        ("hex", "[0-9a-f]+", 16),
    ):
        spans += [
            (kind, *m.span())
            for m in re.finditer(pattern, text)
            if len(m[0]) >= min_length
        ]
    return spans


def test_base_spans_match_reference_regexes(spark, corpus):
    findings_df = secret_findings(spark, corpus.folder)

    expected = [
        (n, *reference_report(reference_spans(text), BASE_KINDS))
        for n, text in corpus.texts()
    ]
    assert Counter(collect_tuples(findings_df.drop("spans"))) == Counter(expected)
    assert "Exchange" not in get_physical_plan(findings_df)


@pytest.mark.parametrize("encoding", KEYS)
def test_detects_key_format_and_rejects_truncated_or_padded_keys(encoding):
    key = KEYS[encoding]

    assert detect_private_key_format(key) == encoding
    assert not any(detect_private_key_format(key[:end]) for end in range(len(key)))
    assert not detect_private_key_format(key + b"\0")


def test_rejects_public_keys_and_deeply_nested_der():
    nested = b""
    for _ in range(2000):
        nested = encode_der(0x30, nested)

    assert not detect_private_key_format(
        encode_der(0x30, ALGORITHM, encode_der(3, b"\0" + NUMBER))
    )
    assert not detect_private_key_format(nested)


def test_reports_only_structurally_valid_candidates(spark):
    token = make_jwt('{"alg":"HS256"}', 32)
    valid_secrets = {
        encode_pem(RSA): ("private_key", "pkcs1"),
        encode_pem(KEYS["pkcs8"], "PRIVATE KEY").replace("\n", "\\n"): (
            "private_key",
            "pkcs8",
        ),
        base64.b64encode(KEYS["sec1"]).decode(): ("private_key", "sec1"),
        KEYS["dsa"].hex().upper(): ("private_key", "dsa"),
        token: ("signed_token", "HS256"),
        base64.b64encode(b"password=made-up-for-a-test").decode(): (
            "encoded_secret",
            "assign",
        ),
        base64.b64encode(token.encode()).hex(): ("encoded_secret", "encoded_secret"),
    }
    non_secrets = [
        encode_pem(RSA[:-1]),
        make_jwt('{"alg":"HS256"}', 31),
        make_jwt('{"alg":["HS256"]}', 32),
        base64.b64encode(b"only some harmless words in here").decode(),
    ]
    docs = make_documents_df(
        spark, *(f"é😀 {text} ." for text in [*valid_secrets, *non_secrets])
    )

    rows = collect_dicts(find_secrets(docs).orderBy("doc_id"))

    actual = [
        [tuple(span.values()) for span in row["spans"] if span["proof"]] for row in rows
    ]
    expected = [
        [(kind, 3, 3 + len(text), proof)]
        for text, (kind, proof) in valid_secrets.items()
    ]
    assert actual == expected + [[]] * len(non_secrets)


def test_redaction_merges_overlapping_secrets_and_preserves_clean_texts(spark):
    docs = make_documents_df(
        spark, None, "clean", f"é token=0123456789abcdef, {encode_pem(RSA)}!"
    )

    assert collect_tuples(redact_secrets(docs, "#")) == [
        (0, None),
        (1, "clean"),
        (2, "é #, #!"),
    ]
