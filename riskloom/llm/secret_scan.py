"""Detect credentials in text.

Three regex patterns flag possible secrets without validation. In addition, base64 and hex candidates are decoded and
parsed, and reported only if they have the structure of a private key, a signed JWT or Basic auth credentials. This
distinguishes secrets from certificates, public keys, images and digests.

Null or empty text has no matches, and long texts are not truncated. Rows are scanned independently: duplicates are
preserved, and empty input produces empty output. Spans of different kinds may overlap; those with the same start
offset are ordered as in KINDS.
"""

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column

from riskloom.llm.batches import map_chunks
from riskloom.llm.text import text_or_empty

PATTERN_KINDS = ("assign", "access", "hex")
CONFIRMED_KINDS = (
    "rsa_key",
    "dsa_key",
    "ec_key",
    "pkcs8_key",
    "encrypted_key",
    "openssh_key",
    "jwt",
    "basic_auth",
)
KINDS = PATTERN_KINDS + CONFIRMED_KINDS

ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
MIN_ASSIGNED_CHARS = 6
ACCESS_KEY_PATTERN = re.compile(r"AKIA[A-Z0-9]{16,}")
LOWER_HEX_PATTERN = re.compile(r"[0-9a-f]{24,}")

HEX_PATTERN = re.compile(r"[0-9A-Fa-f]{64,}")
# Base64 may wrap across line breaks, which are backslash-escaped inside JSON strings.
LINE_BREAK_PATTERN = r"(?:\r?\n|(?:\\r)?\\n)[ \t]*+"
BASE64_BLOCK_PATTERN = re.compile(
    rf"(?<!\\)[A-Za-z0-9+/]{{40,}}+(?:{LINE_BREAK_PATTERN}[A-Za-z0-9+/]++)*+={{0,2}}"
)
BASE64_LINE_PATTERN = re.compile(rf"(?:{LINE_BREAK_PATTERN})?([A-Za-z0-9+/=]+)")
JWT_PATTERN = re.compile(r"(?<![\w-])(e[wy][\w-]{8,}+)\.([\w-]++)\.([\w-]++)", re.ASCII)
BASIC_AUTH_PATTERN = re.compile(r"Basic +([A-Za-z0-9+/]{8,}={0,2})")
# Prefilter: every hex, private key and JWT candidate contains a match, while most prose does not.
LONG_TOKEN_PATTERN = re.compile(r"[A-Za-z0-9+/_-]{24}")

# DER tags, and the leading field tags of the outer sequence for each private key format.
INTEGER = 0x02
OCTETS = 0x04
OBJECT_ID = 0x06
SEQUENCE = 0x30
CONSTRUCTED = 0x20
KEY_FIELDS = {
    "rsa_key": [INTEGER] * 9,
    "dsa_key": [INTEGER] * 6,
    "ec_key": [INTEGER, OCTETS],
    "pkcs8_key": [INTEGER, SEQUENCE, OCTETS],
}
# OID 1.2.840.113549.1, the prefix shared by the password-based encryption schemes.
PKCS_ARC = bytes.fromhex("2a864886f70d01")
OPENSSH_MAGIC = b"openssh-key-v1\0"
# Valid signature lengths in bytes for each JWT signing algorithm.
SIGNATURE_BYTES = {
    **{f"HS{bits}": [bits // 8] for bits in (256, 384, 512)},
    **{
        f"{scheme}{bits}": range(128, 2049)
        for scheme in ("RS", "PS")
        for bits in (256, 384, 512)
    },
    **{
        "ES256": [64],
        "ES256K": [64],
        "ES384": [96],
        "ES512": [132],
        "EdDSA": [64, 114],
    },
}

Span = tuple[str, int, int]


def _parse_der_element(data: memoryview) -> tuple[int, memoryview, int]:
    """Parse the DER element at the start of `data` and return its tag, content and total length."""
    if len(data) < 2 or data[1] == 0x80:
        raise ValueError("no definite length")
    start = 2 + (data[1] - 0x80 if data[1] > 0x80 else 0)
    end = start + (int.from_bytes(data[2:start]) if start > 2 else data[1])
    if end > len(data):
        raise ValueError("the element overruns what holds it")
    return data[0], data[start:end], end


def _iter_der_fields(content: memoryview) -> Iterator[tuple[int, memoryview]]:
    while content:
        tag, value, length = _parse_der_element(content)
        yield tag, value
        content = content[length:]


def _parse_der_key(data: memoryview) -> tuple[str, int]:
    tag, content, length = _parse_der_element(data)
    fields = list(_iter_der_fields(content)) if tag == SEQUENCE else []
    stack = list(fields)
    while stack:
        tag, value = stack.pop()
        if tag & CONSTRUCTED:
            stack.extend(_iter_der_fields(value))

    tags = [tag for tag, _ in fields]
    for kind, expected in KEY_FIELDS.items():
        if tags[: len(expected)] == expected and fields[0][1] in (b"\0", b"\1"):
            return kind, length
    if tags == [SEQUENCE, OCTETS]:
        tag, scheme, _ = _parse_der_element(fields[0][1])
        if tag == OBJECT_ID and scheme[: len(PKCS_ARC)] == PKCS_ARC:
            return "encrypted_key", length
    raise ValueError("not a private key")


def _parse_openssh_key(data: memoryview) -> tuple[str, int]:
    def skip_strings(offset: int, count: int) -> int:
        for _ in range(count):
            offset += 4 + int.from_bytes(data[offset : offset + 4])
            if offset > len(data):
                raise ValueError("a string overruns the key")
        return offset

    # Layout: cipher name, KDF name, KDF options, key count, public keys, private key section.
    offset = skip_strings(len(OPENSSH_MAGIC), 3)
    n_keys = int.from_bytes(data[offset : offset + 4])
    if not n_keys:
        raise ValueError("no key inside")
    return "openssh_key", skip_strings(offset + 4, n_keys + 1)


def _try_parse_private_key(data: memoryview) -> tuple[str, int] | None:
    """Return the kind and length of the private key at the start of `data`, or None if it is absent or malformed."""
    try:
        return (
            _parse_openssh_key(data)
            if data[: len(OPENSSH_MAGIC)] == OPENSSH_MAGIC
            else _parse_der_key(data)
        )
    except ValueError:
        return None


def _decode_base64(encoded: str) -> bytes:
    """Decode standard or URL-safe base64, padded or not. Drop a trailing character that cannot form a full byte."""
    encoded = encoded.rstrip("=")
    return base64.urlsafe_b64decode(
        encoded[: len(encoded) - (len(encoded) % 4 == 1)] + "=="
    )


def _find_base64_keys(text: str) -> Iterator[Span]:
    """Find private keys starting at any line of a base64 block. Each key's parsed length determines its end offset."""
    for block in BASE64_BLOCK_PATTERN.finditer(text):
        lines = list(BASE64_LINE_PATTERN.finditer(text, *block.span()))
        encoded = "".join(line[1] for line in lines)
        decoded = [memoryview(_decode_base64(encoded[shift:])) for shift in range(4)]
        offset, pending_key = 0, None
        for line in lines:
            if not pending_key and (
                key := _try_parse_private_key(decoded[offset % 4][offset // 4 * 3 :])
            ):
                pending_key = (
                    key[0],
                    line.start(1),
                    min(offset + (key[1] + 2) // 3 * 4, len(encoded)),
                )
            offset += len(line[1])
            if pending_key and pending_key[2] <= offset:
                kind, start, end_offset = pending_key
                yield kind, start, line.end(1) - (offset - end_offset)
                pending_key = None


def _find_hex_keys(text: str) -> Iterator[Span]:
    for match in HEX_PATTERN.finditer(text):
        if key := _try_parse_private_key(
            memoryview(binascii.unhexlify(match[0][: len(match[0]) // 2 * 2]))
        ):
            yield key[0], match.start(), match.start() + 2 * key[1]


def _is_jwt(header: str, claims: str, signature: str) -> bool:
    try:
        valid_lengths = SIGNATURE_BYTES[json.loads(_decode_base64(header))["alg"]]
        return (
            isinstance(json.loads(_decode_base64(claims)), dict)
            and len(_decode_base64(signature)) in valid_lengths
        )
    except (ValueError, KeyError, TypeError, RecursionError):
        return False


def _is_basic_auth(encoded: str) -> bool:
    return (
        len(encoded) % 4 == 0
        and re.fullmatch(rb"[\w.@+\\-]+:[!-~]+", _decode_base64(encoded)) is not None
    )


def scan_text(text: str) -> list[Span]:
    """Return the `(kind, start, end)` span of each secret, sorted by start offset and then kind."""
    spans = [
        ("assign", *match.span())
        for match in ASSIGNMENT_PATTERN.finditer(text)
        if len(match[2]) >= MIN_ASSIGNED_CHARS
    ]
    spans += [("access", *match.span()) for match in ACCESS_KEY_PATTERN.finditer(text)]
    spans += [
        ("basic_auth", *match.span(1))
        for match in BASIC_AUTH_PATTERN.finditer(text)
        if _is_basic_auth(match[1])
    ]
    if LONG_TOKEN_PATTERN.search(text):
        spans += [("hex", *match.span()) for match in LOWER_HEX_PATTERN.finditer(text)]
        spans += [
            ("jwt", *match.span())
            for match in JWT_PATTERN.finditer(text)
            if _is_jwt(*match.groups())
        ]
        spans += [*_find_base64_keys(text), *_find_hex_keys(text)]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def secret_spans(text: Column | str) -> Column:
    """Return secrets as an array of `(kind, start, end)`, using zero-based, end-exclusive code point offsets."""
    span_type = pa.struct(
        [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
    )

    def scan_chunk(texts: pa.Array) -> pa.Array:
        return pa.array(
            [scan_text(value) for value in texts.to_pylist()], pa.list_(span_type)
        )

    return map_chunks(
        text_or_empty(text),
        lambda: scan_chunk,
        "array<struct<kind: string, start: long, end: long>>",
    )
