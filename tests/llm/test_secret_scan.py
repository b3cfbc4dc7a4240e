"""Tests for secret scanning. All keys, tokens and passwords in this module are synthetic."""

import base64
import hashlib
import json
import random
import re

import pytest

from riskloom.llm import queries
from riskloom.llm.secret_scan import CONFIRMED_KINDS, scan_text, secret_spans
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import generate_text, table, add_conflicting_columns

SECRET_ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def make_random_bytes(n_bytes: int) -> bytes:
    return random.Random(n_bytes).randbytes(n_bytes)


def encode_der(tag: int, *parts: bytes) -> bytes:
    content = b"".join(parts)
    length = (
        bytes([len(content)])
        if len(content) < 128
        else b"\x82" + len(content).to_bytes(2)
    )
    return bytes([tag]) + length + content


def encode_length_prefixed(*values: bytes) -> bytes:
    return b"".join(len(value).to_bytes(4) + value for value in values)


def wrapped(data: bytes, width: int = 64, line_break: str = "\n") -> str:
    return line_break.join(
        re.findall(f".{{1,{width}}}", base64.b64encode(data).decode())
    )


def token(header: object, signature: bytes) -> str:
    parts = (json.dumps(header).encode(), b'{"sub": "nobody"}', signature)
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


DER_ALGORITHM_ID = encode_der(
    0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d")), encode_der(5)
)
SAMPLE_KEYS = {
    "rsa_key": encode_der(
        0x30,
        encode_der(2, b"\0"),
        *[encode_der(2, make_random_bytes(60 + n)) for n in range(8)],
    ),
    "dsa_key": encode_der(
        0x30,
        encode_der(2, b"\0"),
        *[encode_der(2, make_random_bytes(60 + n)) for n in range(5)],
    ),
    "ec_key": encode_der(
        0x30,
        encode_der(2, b"\1"),
        encode_der(4, make_random_bytes(32)),
        encode_der(0xA0, encode_der(6, make_random_bytes(8))),
    ),
    "pkcs8_key": encode_der(
        0x30,
        encode_der(2, b"\0"),
        DER_ALGORITHM_ID,
        encode_der(4, make_random_bytes(200)),
    ),
    "encrypted_key": encode_der(
        0x30, DER_ALGORITHM_ID, encode_der(4, make_random_bytes(144))
    ),
    "openssh_key": b"openssh-key-v1\0"
    + encode_length_prefixed(b"none", b"none", b"")
    + b"\0\0\0\1"
    + encode_length_prefixed(make_random_bytes(51), make_random_bytes(136)),
}


def find_regex_spans(text: str) -> list[tuple]:
    spans = [
        (match.start(), 0, "assign", match.end())
        for match in re.finditer(SECRET_ASSIGNMENT_PATTERN, text)
        if len(match[2]) >= 6
    ]
    for priority, kind, pattern, min_length in (
        (1, "access", "AKIA[A-Z0-9]+", 20),
        (2, "hex", "[0-9a-f]+", 24),
    ):
        spans += [
            (match.start(), priority, kind, match.end())
            for match in re.finditer(pattern, text)
            if len(match[0]) >= min_length
        ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


@pytest.mark.parametrize("kind", SAMPLE_KEYS)
def test_confirms_private_keys_in_all_encodings(kind):
    key = SAMPLE_KEYS[kind]
    for encoded in (
        wrapped(key),
        wrapped(key, 70, "\r\n  "),
        wrapped(key, 64, r"\n"),
        key.hex().upper(),
    ):
        confirmed = [
            span
            for span in scan_text(f"é🙂-\n{encoded}\nthen more")
            if span[0] in CONFIRMED_KINDS
        ]
        assert confirmed == [(kind, 4, 4 + len(encoded))]
    json_text = json.dumps({"key": f"-----\n{wrapped(key)}\n-----"})
    assert scan_text(json_text) == [(kind, 16, len(json_text) - 9)]


@pytest.mark.parametrize("kind", SAMPLE_KEYS)
def test_ignores_truncated_keys(kind):
    assert scan_text(wrapped(SAMPLE_KEYS[kind][:-3])) == []


def test_ignores_non_secret_encoded_data():
    public_key = encode_der(
        0x30, DER_ALGORITHM_ID, encode_der(3, make_random_bytes(140))
    )
    malformed_key = encode_der(
        0x30,
        encode_der(2, b"\0"),
        encode_der(0x30, b"\x06\x7f\x01"),
        encode_der(4, make_random_bytes(100)),
    )
    assert (
        scan_text(
            "\n\n".join(
                map(wrapped, (public_key, malformed_key, make_random_bytes(900)))
            )
        )
        == []
    )


def test_jwt_signature_length_must_match_header_algorithm():
    valid_jwt = token({"alg": "HS256"}, make_random_bytes(32))
    assert scan_text(f"Bearer {valid_jwt}.") == [("jwt", 7, 7 + len(valid_jwt))]
    for header, n_bytes in (
        ({"alg": "HS256"}, 31),
        ({"alg": "none"}, 32),
        ({"typ": "JWT"}, 32),
        ({"alg": [1]}, 32),
    ):
        assert scan_text(token(header, make_random_bytes(n_bytes))) == []


def test_basic_auth_must_decode_to_username_and_password():
    assert scan_text("Basic " + base64.b64encode(b"someone:letmein").decode()) == [
        ("basic_auth", 6, 26)
    ]
    assert scan_text("Basic training and Basic instructions") == []


def test_scan_matches_reference_regexes_on_fuzzed_text():
    rng = random.Random(0)
    fragments = ["token", "PassWord", "api_key", "ſecret", "=", ":", " ", "'"]
    fragments += ["abc", "AKIA", "A1B2C3D4", "0123456789ab", "🙂"]
    for _ in range(3000):
        text = "".join(rng.choices(fragments, k=14))
        assert scan_text(text) == find_regex_spans(text)


def test_secret_report_matches_reference_regexes(spark, data_dir, texts):
    def build_expected_row(doc_id: int, spans: list[tuple]) -> tuple:
        spans_text = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        return (
            doc_id,
            *counts,
            hashlib.sha256(spans_text.encode()).hexdigest(),
            spans_text,
        )

    expected = [
        build_expected_row(doc_id, find_regex_spans(text))
        for doc_id, text in texts.items()
    ]
    assert collect_sorted_rows(queries.secret_report(spark, data_dir)) == expected


def test_handles_edge_case_rows(spark):
    long_text = f"{generate_text(0, 100_000)} {'Q' * 500_000} "
    documents_df = add_conflicting_columns(
        table(
            spark,
            [None, "", long_text + "token=abcdef", *[(None, "secret: abcdef")] * 2],
        )
    )
    result_df = documents_df.select(
        "doc_id", secret_spans("text").alias("spans")
    ).selectExpr("doc_id", "spans.start")
    assert collect_sorted_rows(result_df) == [
        (None, [0]),
        (None, [0]),
        (0, []),
        (1, []),
        (2, [len(long_text)]),
    ]
    assert table(spark, []).select(secret_spans("text")).collect() == []
