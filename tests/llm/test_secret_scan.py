"""Tests for secret scanning. All credentials and keys here are fake and grant no access."""

from __future__ import annotations

import base64
import json
import random
import textwrap
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feverline.llm.key_formats import is_private_key
from feverline.llm.secret_scan import find_secrets, redact_secrets, scan_secrets
from tests.llm.building import (
    make_corpus,
    make_documents,
    sort_rows,
    make_edge_case_rows,
)


def encode_der(tag: int, *contents: bytes) -> bytes:
    body = b"".join(contents)
    length = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2)
    return bytes([tag]) + length + body


def integers(*numbers: int) -> bytes:
    return b"".join(
        encode_der(2, number.to_bytes(number.bit_length() // 8 + 1))
        for number in numbers
    )


def encode_ssh_strings(*values: bytes) -> bytes:
    return b"".join(len(value).to_bytes(4) + value for value in values)


def b64(content: bytes) -> str:
    return base64.b64encode(content).decode()


def wrapped(content: bytes) -> str:
    return textwrap.fill(b64(content), 64)


def armoured(
    content: bytes, label: str = "PRIVATE KEY", head: str = "", tail: str = ""
) -> str:
    return f"-----BEGIN {label}-----\n{head}{wrapped(content)}\n{tail}-----END {label}-----"


def make_jwt(header: object, signature_bytes: int) -> str:
    parts = (
        json.dumps(header).encode(),
        b'{"sub": "nobody"}',
        RANDOM_BYTES[:signature_bytes],
    )
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


RANDOM_BYTES = random.Random(0).randbytes(512)
P = int.from_bytes(RANDOM_BYTES[:64])
Q = int.from_bytes(RANDOM_BYTES[64:128])
RSA_PRIVATE_KEY = encode_der(0x30, integers(0, P * Q, 65537, 5, P, Q, 1, 1, 1))
ED25519_ALGORITHM_ID = encode_der(0x30, encode_der(6, bytes.fromhex("2b6570")))
PBES2_ALGORITHM_ID = encode_der(
    0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d"))
)
SSH_HEADER = (
    b"openssh-key-v1\0" + encode_ssh_strings(b"none", b"none", b"") + (1).to_bytes(4)
)
PKCS12_CONTENT_INFO = encode_der(
    0x30,
    encode_der(6, bytes.fromhex("2a864886f70d010701")),
    encode_der(0xA0, encode_der(4, RANDOM_BYTES)),
)
PGP_KEY = b"\4" + bytes(4) + b"\1" + RANDOM_BYTES[:294]
VALID_KEYS = {
    "store": encode_der(0x30, integers(3), PKCS12_CONTENT_INFO),
    "pgp": b"\xc5\xc0\x6c"
    + PGP_KEY
    + b"\xcd\x06nobody"
    + b"\xc2\xff\0\0\0\x09"
    + RANDOM_BYTES[:9],
    "legacy pgp": b"\x95\x01\x2c" + PGP_KEY + b"\xb4\x06nobody",
    "rsa": RSA_PRIVATE_KEY,
    "dsa": encode_der(0x30, integers(0, 6 * P + 1, P, 2, 3, 12345)),
    "curve": encode_der(
        0x30,
        integers(1),
        encode_der(4, RANDOM_BYTES[:32]),
        encode_der(0xA0, encode_der(6, b"\x2b\x81\x04")),
    ),
    "wrapped": encode_der(
        0x30,
        integers(0),
        ED25519_ALGORITHM_ID,
        encode_der(4, encode_der(4, RANDOM_BYTES[:32])),
    ),
    "encrypted": encode_der(0x30, PBES2_ALGORITHM_ID, encode_der(4, RANDOM_BYTES[:64])),
    "ssh": SSH_HEADER
    + encode_ssh_strings(RANDOM_BYTES[:51], b"abcdabcd" + RANDOM_BYTES[:64]),
    "json": b'{"kty": "OKP", "crv": "Ed25519", "d": "made-up"}',
}
INVALID_KEYS = {
    "noise": RANDOM_BYTES,
    "cut short": RSA_PRIVATE_KEY[:-1],
    "trailing byte": RSA_PRIVATE_KEY + b"\0",
    "wrong modulus": encode_der(0x30, integers(0, P * Q + 2, 65537, 5, P, Q, 1, 1, 1)),
    "inner length": encode_der(
        0x30,
        integers(0),
        ED25519_ALGORITHM_ID,
        encode_der(4, b"\x04\x21" + RANDOM_BYTES[:32]),
    ),
    "public key": encode_der(
        0x30, ED25519_ALGORITHM_ID, encode_der(3, RANDOM_BYTES[:33])
    ),
    "ssh check": SSH_HEADER
    + encode_ssh_strings(RANDOM_BYTES[:51], b"abcdefgh" + RANDOM_BYTES[:64]),
    "public pgp": b"\x99\x01\x2c" + PGP_KEY,
    "pgp length": b"\x95\x01\x2c" + PGP_KEY + b"\xb4\x07nobody",
    "store content": encode_der(
        0x30,
        integers(3),
        ED25519_ALGORITHM_ID,
        encode_der(0x30, encode_der(4, RANDOM_BYTES[:32])),
    ),
    "public json": b'{"kty": "OKP", "crv": "Ed25519", "x": "made-up"}',
}
KEY_ENCODERS = (
    armoured,
    b64,
    wrapped,
    lambda key: key.hex().upper(),
    lambda key: json.dumps(armoured(key))[1:-1],
    lambda key: json.dumps(wrapped(key))[1:-1],
    lambda key: wrapped(key).replace("\n", "\r\n    "),
    lambda key: armoured(
        key, "PGP PRIVATE KEY BLOCK", "Comment: made up\n\n", "=AAAA\n"
    ),
)


def get_findings(text: str) -> list[tuple[str, str]]:
    return [(kind, text[start:end]) for kind, start, end in find_secrets(text)]


def get_non_hex_findings(text: str) -> list[tuple[str, str]]:
    """Return all findings except plain hex, which matches any long run of digits."""
    return [finding for finding in get_findings(text) if finding[0] != "hex"]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('🙂 "API_Key" : "abc.def" token=short', [("assign", 'API_Key" : "abc.def')]),
        ("secret=token=abcdef", [("assign", "secret=token=abcdef")]),
        ("secret: token : abcdef", []),
        ("to\N{KELVIN SIGN}en=abcdef password=\tabcdef password=abcdéf", []),
        (f"AKIA{'X' * 15} AKIA{'X' * 16}", [("access", "AKIA" + "X" * 16)]),
        (
            f"{'a' * 23} passwd={'b' * 24}",
            [("assign", "passwd=" + "b" * 24), ("hex", "b" * 24)],
        ),
    ],
)
def test_detects_plaintext_patterns(text, expected):
    assert get_findings(text) == expected


@pytest.mark.parametrize("name", VALID_KEYS)
def test_valid_key_is_detected_in_every_encoding(name):
    for encoded in (encode(VALID_KEYS[name]) for encode in KEY_ENCODERS):
        assert get_non_hex_findings(f"é {encoded} end") == [("private_key", encoded)]


@pytest.mark.parametrize("name", INVALID_KEYS)
def test_invalid_key_is_not_reported(name):
    assert [
        get_non_hex_findings(encode(INVALID_KEYS[name])) for encode in KEY_ENCODERS
    ] == [[]] * len(KEY_ENCODERS)


@pytest.mark.parametrize("after", ["", "\n", "\nnext line", "\\nnext"])
def test_key_with_full_last_line_excludes_trailing_text(after):
    encoded_key = wrapped(
        encode_der(
            0x30,
            integers(1),
            encode_der(4, RANDOM_BYTES[:48]),
            encode_der(0xA1, encode_der(3, RANDOM_BYTES[:37])),
        )
    )
    assert list(map(len, encoded_key.split())) == [64, 64]
    assert get_non_hex_findings(encoded_key + after) == [("private_key", encoded_key)]


@pytest.mark.parametrize(
    ("cipher", "vector", "size", "is_key"),
    [
        ("AES-128-CBC", 16, 128, True),
        ("DES-EDE3-CBC", 8, 120, True),
        ("AES-128-CBC", 16, 120, False),
        ("AES-128-CBC", 8, 128, False),
        ("ROT-13", 16, 128, False),
    ],
)
def test_encrypted_key_must_match_cipher_in_header(cipher, vector, size, is_key):
    header = f"Proc-Type: 4,ENCRYPTED\nDEK-Info: {cipher},{RANDOM_BYTES[:vector].hex().upper()}\n\n"
    key = armoured(RANDOM_BYTES[:size], "RSA PRIVATE KEY", header)
    for text in (key, json.dumps(key)[1:-1]):
        assert get_non_hex_findings(text) == [("private_key", text)] * is_key


def test_multiline_encoded_file_produces_single_finding():
    for content in (
        armoured(RSA_PRIVATE_KEY).encode(),
        b"password=made-up-value\n" + b"# remark\n" * 20,
    ):
        assert get_non_hex_findings(wrapped(content)) == [
            ("encoded_secret", wrapped(content))
        ]


@pytest.mark.parametrize(
    "unit", ["Z", "Z" * 60 + "\n", "a: -----BEGIN A-----\n", " " * 9999 + "Z"]
)
def test_repetitive_text_does_not_take_quadratic_time(unit):
    start = time.process_time()
    assert find_secrets("Z" * 60 + "\n" + unit * (300_000 // len(unit))) == []
    assert time.process_time() - start < 10


def test_jwt_algorithm_must_match_signature_length():
    for token in (make_jwt({"alg": "HS256"}, 32), make_jwt({"alg": "RS512"}, 256)):
        assert get_findings(f"see the_previous_one.{token}.") == [
            ("signed_token", token)
        ]
    for header, size in (
        ({"alg": "HS256"}, 48),
        ({"alg": ["x"]}, 32),
        ({"typ": "JWT"}, 32),
    ):
        assert get_findings(make_jwt(header, size)) == []


def test_detects_secrets_in_nested_base64():
    for encoded in (
        b64(b"db_password = made-up-value"),
        b64(b64(armoured(RSA_PRIVATE_KEY).encode()).encode()),
    ):
        assert get_findings(encoded) == [("encoded_secret", encoded)]
    assert get_findings(b64(b"only an ordinary sentence, nothing more")) == []


@given(st.sampled_from(sorted(VALID_KEYS)), st.integers(0, 60), st.binary(max_size=4))
def test_corrupted_key_never_raises(name, offset, replacement):
    key = VALID_KEYS[name]
    assert is_private_key(
        key[:offset] + replacement + key[offset + len(replacement) :]
    ) in (True, False)


def test_prefilter_keeps_all_secret_types_and_edge_cases_have_no_findings(spark):
    texts = [
        "TOKEN:abcdef",
        f"AKIA{'X' * 16}",
        "0" * 24,
        armoured(RSA_PRIVATE_KEY),
        b64(b"password=made-up-1"),
    ]
    rows = [
        *make_edge_case_rows(),
        *enumerate([*texts, make_jwt({"alg": "HS256"}, 32)], 100),
    ]
    result = scan_secrets(make_documents(spark, rows)).collect()
    assert sort_rows(result) == sort_rows(
        (doc_id, find_secrets(text or "")) for doc_id, text in rows
    )
    assert sorted(row.doc_id for row in result if row.spans) == list(range(100, 106))
    assert scan_secrets(make_corpus(spark, [])).isEmpty()


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    def make_docs_with_text(text: str):
        docs_df = make_documents(spark, [*make_edge_case_rows(), (None, text)])
        return docs_df.withColumn("n_chars", F.length("text").cast("bigint"))

    redacted_df = redact_secrets(
        make_docs_with_text(
            f"{'0' * 30} é token='x{'f' * 30}x' {armoured(RSA_PRIVATE_KEY)}"
        )
    )
    expected_df = make_docs_with_text("[REDACTED] é token='[REDACTED]' [REDACTED]")
    assert redacted_df.dtypes == expected_df.dtypes
    assert sort_rows(redacted_df.collect()) == sort_rows(expected_df.collect())
