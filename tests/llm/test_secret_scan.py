"""Tests for secret scanning. All credentials are fake; the keys have a valid structure but random contents."""

import base64
import hashlib
import json
import random
import re
import textwrap

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from haysift.llm.key_formats import private_key_size
from haysift.llm.queries import secret_findings
from haysift.llm.secret_scan import find_secrets, redact_secrets, secret_spans
from tests.helpers import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents


def noise(size):
    return random.Random(size).randbytes(size)


def encode_der(tag, *contents):
    content = b"".join(contents)
    length = (
        bytes([len(content)])
        if len(content) < 128
        else b"\x82" + len(content).to_bytes(2)
    )
    return bytes([tag]) + length + content


def encode_ssh_strings(*contents):
    return b"".join(len(content).to_bytes(4) + content for content in contents)


def b64(data):
    return base64.b64encode(data).decode()


def encode_pem(data, line_break="\n"):
    return line_break.join(
        [
            "-----BEGIN PRIVATE KEY-----",
            *textwrap.wrap(b64(data), 64),
            "-----END PRIVATE KEY-----",
        ]
    )


def make_jwt(header, signature_size):
    parts = json.dumps(header).encode(), b'{"sub": "nobody"}', noise(signature_size)
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


FRAGMENTS = [
    "Token",
    "api_key",
    "toKen",
    "=",
    ": ",
    "'",
    "AKIA",
    "ABC123",
    "0fa1" * 4,
    "😀",
    " ",
]
RSA = encode_der(
    0x30, encode_der(2, b"\0"), *(encode_der(2, noise(60 + i)) for i in range(8))
)
ED25519_ALGORITHM = encode_der(0x30, encode_der(6, bytes.fromhex("2b6570")))
OPENSSH_HEADER = (
    b"openssh-key-v1\0" + encode_ssh_strings(b"none", b"none", b"") + b"\0\0\0\1"
)
VALID_PRIVATE_KEYS = {
    "rsa": RSA,
    "ed25519": encode_der(
        0x30,
        encode_der(2, b"\0"),
        ED25519_ALGORITHM,
        encode_der(4, encode_der(4, noise(32))),
    ),
    "curve": encode_der(
        0x30,
        encode_der(2, b"\1"),
        encode_der(4, noise(32)),
        encode_der(0xA0, encode_der(6, noise(8))),
        encode_der(0xA1, encode_der(3, noise(66))),
    ),
    "encrypted": encode_der(
        0x30,
        encode_der(0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d"))),
        encode_der(4, noise(144)),
    ),
    "openssh": OPENSSH_HEADER + encode_ssh_strings(noise(51), noise(136)),
}
INVALID_PRIVATE_KEYS = {
    "public": encode_der(0x30, ED25519_ALGORITHM, encode_der(3, noise(33))),
    "cut off": RSA[:-40],
    "inner length too long": RSA[:8] + b"\x7f" + RSA[9:],
    "unknown version": encode_der(
        0x30, encode_der(2, b"\7"), ED25519_ALGORITHM, encode_der(4, noise(34))
    ),
    "openssh cut off": VALID_PRIVATE_KEYS["openssh"][:-40],
    "noise": b"\x30" + noise(200),
}


def reference_pattern_spans(text):
    """Return the spans matched by the three conventional regexes, filtering out short matches afterwards."""
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def found(text, kind):
    return [
        text[span.start : span.end] for span in find_secrets(text) if span.kind == kind
    ]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_find_secrets_matches_reference_patterns(fragments):
    assert find_secrets("".join(fragments)) == reference_pattern_spans(
        "".join(fragments)
    )


@pytest.mark.parametrize("name", VALID_PRIVATE_KEYS)
def test_detects_private_key_in_every_encoding(name):
    key = VALID_PRIVATE_KEYS[name]
    encoded_keys = [
        b64(key),
        key.hex(),
        key.hex().upper(),
        encode_pem(key),
        encode_pem(key, "\r\n  "),
        encode_pem(key, "\\n"),
    ]
    encoded_keys += [
        b64(encode_pem(key).encode()),
        "\n".join(textwrap.wrap(b64(key), 40)),
    ]
    encoded_keys += [base64.urlsafe_b64encode(key).decode()]

    assert (
        found("é " + "\nand then\n".join(encoded_keys) + " after", "private_key")
        == encoded_keys
    )


@pytest.mark.parametrize("name", INVALID_PRIVATE_KEYS)
def test_ignores_invalid_private_keys(name):
    data = INVALID_PRIVATE_KEYS[name]

    assert found(f"{encode_pem(data)}, {b64(data)}, {data.hex()}", "private_key") == []


@settings(max_examples=500, deadline=None)
@given(
    st.sampled_from(list(VALID_PRIVATE_KEYS.values())),
    st.integers(0, 60),
    st.binary(max_size=6),
)
def test_corrupt_keys_do_not_crash_parser(key, offset, replacement):
    data = key[:offset] + replacement + key[offset + 1 :]

    assert 0 <= private_key_size(data) <= len(data) and private_key_size(
        data[:offset]
    ) in (0, len(key))


def test_jwt_requires_signing_algorithm_and_matching_signature_length():
    valid_tokens = [
        make_jwt({"alg": "HS256", "typ": "JWT"}, 32),
        make_jwt({"kid": "1", "alg": "RS256"}, 256),
    ]
    invalid_tokens = [
        make_jwt({"alg": "HS256"}, 40),
        make_jwt({"alg": "none"}, 32),
        make_jwt(["alg", "HS256"], 32),
    ]

    assert (
        found(
            "Bearer "
            + ". ".join([*invalid_tokens, *valid_tokens, "a" * 20 + ".b." + "c" * 43]),
            "signed_token",
        )
        == valid_tokens
    )


def test_scanning_and_redaction_preserve_all_rows(spark):
    secret = f"😀 token = '{'ab12' * 10}' and {encode_pem(RSA)}."
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, secret),
        (None, secret),
        (3, "M" * 1_000_000 + " password=madeup123"),
    ]
    docs_df = documents(spark, rows)

    spans, redacted_df = docs_df.select(
        "text", secret_spans("text")
    ).collect(), redact_secrets(docs_df, "#")

    assert_same_rows(spans, [(text, find_secrets(text or "")) for _, text in rows])
    expected = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "😀 #' and #."),
        (None, "😀 #' and #."),
        (3, "M" * 1_000_000 + " #"),
    ]
    assert_same_rows(redacted_df.select("doc_id", "text").collect(), expected)
    assert (
        redacted_df.columns == docs_df.columns
        and redact_secrets(documents(spark, [])).collect() == []
    )


def test_secret_findings_lists_and_counts_spans(spark, small_dir):
    def build_expected_row(doc_id, spans):
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        kinds = [span[0] for span in spans]
        counts = map(kinds.count, ("assign", "access", "hex"))
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        )

    docs = pd.read_parquet(f"{small_dir}/documents.parquet")

    expected = [
        build_expected_row(doc.doc_id, reference_pattern_spans(doc.text))
        for doc in docs.itertuples()
    ]
    assert_same_rows(secret_findings(spark, small_dir).collect(), expected)
