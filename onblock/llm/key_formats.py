"""Detect private keys and signed tokens by validating their structure."""

import base64
import json

# DER tags (X.690).
_INTEGER = 0x02
_OCTETS = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
_DER_CONSTRUCTED_BIT = 0x20

# OID prefixes of the PKCS #5 and PKCS #12 password-based encryption schemes.
_PBE_OID_PREFIXES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c01"),
)

# No key format nests its elements this deep.
_MAX_NESTING = 12

_OPENSSH_MAGIC = b"openssh-key-v1\0"

# Valid signature lengths in bytes for each algorithm (RFC 7518, RFC 8037).
_SIGNATURE_BYTES = {
    "HS256": [32],
    "HS384": [48],
    "HS512": [64],
    "ES256": [64],
    "ES384": [96],
    "ES512": [132],
    "EdDSA": [64, 114],
    **{
        f"{prefix}{bits}": range(128, 2049)
        for prefix in ("RS", "PS")
        for bits in (256, 384, 512)
    },
}


def decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64 with optional padding; return empty bytes if invalid."""
    unpadded = text.rstrip("=")
    try:
        return base64.b64decode(
            unpadded + "=" * (-len(unpadded) % 4), altchars="-_", validate=True
        )
    except ValueError:
        return b""


def decode_hex_or_base64(text: str) -> bytes:
    """Decode ``text`` as hex, falling back to base64."""
    try:
        return bytes.fromhex(text.removeprefix("0x"))
    except ValueError:
        return decode_base64(text)


def detect_private_key_format(data: bytes) -> str | None:
    """Return the private key's format, or None if unrecognised or its length fields are invalid."""
    try:
        return (
            _detect_openssh_format(data)
            if data.startswith(_OPENSSH_MAGIC)
            else _detect_der_format(data)
        )
    except ValueError:
        return None


def detect_signing_algorithm(header: str, signature: str) -> str | None:
    """Return the algorithm in a JWT header if the signature length is valid for it, else None."""
    try:
        fields = json.loads(decode_base64(header))
    except (ValueError, RecursionError):
        return None
    match fields:
        case {"alg": str(name)} if len(
            decode_base64(signature)
        ) in _SIGNATURE_BYTES.get(name, ()):
            return name
    return None


def _detect_der_format(data: bytes) -> str | None:
    elements = _parse_der_elements(data) if data[:1] == bytes([_SEQUENCE]) else []
    if len(elements) != 1 or not elements[0][1]:
        return None
    tags, values = zip(*elements[0][1])
    if tags[:9] == (_INTEGER,) * 9 and values[0] in (b"\0", b"\1"):
        return "pkcs1"
    if tags == (_INTEGER,) * 6 and values[0] == b"\0":
        return "dsa"
    if (
        tags[:2] == (_INTEGER, _OCTETS)
        and values[0] == b"\1"
        and 20 <= len(values[1]) <= 72
    ):
        return "sec1"
    if tags[:3] == (_INTEGER, _SEQUENCE, _OCTETS) and _get_algorithm_oid(values[1]):
        return "pkcs8" if len(_parse_der_elements(values[2])) == 1 else None
    if tags == (_SEQUENCE, _OCTETS) and _get_algorithm_oid(values[0]).startswith(
        _PBE_OID_PREFIXES
    ):
        return "encrypted_pkcs8"
    return None


def _get_algorithm_oid(fields: list[tuple]) -> bytes:
    return fields[0][1] if fields and fields[0][0] == _OBJECT_ID else b""


def _parse_der_elements(data: bytes, depth: int = 0) -> list[tuple]:
    """Parse all of ``data`` into (tag, content) pairs, recursing into constructed elements."""
    elements, offset = [], 0
    while offset < len(data):
        tag, length = data[offset : offset + 2]
        offset += 2
        if length > 0x7F:
            num_length_bytes = length & 0x7F
            length = int.from_bytes(data[offset : offset + num_length_bytes])
            offset = offset + num_length_bytes
        if offset + length > len(data) or depth > _MAX_NESTING:
            raise ValueError("an element does not fit into its parent")
        content = data[offset : offset + length]
        offset = offset + length
        elements.append(
            (
                tag,
                (
                    _parse_der_elements(content, depth + 1)
                    if tag & _DER_CONSTRUCTED_BIT
                    else content
                ),
            )
        )
    return elements


def _detect_openssh_format(data: bytes) -> str | None:
    def skip_strings(offset: int, count: int) -> int:
        for _ in range(count):
            offset += 4 + int.from_bytes(data[offset : offset + 4])
        return offset

    # Layout: cipher name, KDF name, KDF options, key count, public key, private key.
    offset = skip_strings(len(_OPENSSH_MAGIC), 3)
    has_single_key = int.from_bytes(data[offset : offset + 4]) == 1
    return (
        "openssh"
        if has_single_key and skip_strings(offset + 4, 2) == len(data)
        else None
    )
