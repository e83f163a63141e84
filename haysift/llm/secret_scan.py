"""Secret detection and redaction using regex patterns and structural validation of long encoded strings.

Three patterns are always reported: ``assign`` (a value assigned to a name such as password), ``access`` (a cloud access
key id) and ``hex`` (a long hexadecimal string). Base64 and hexadecimal candidates are also decoded and parsed, and are
reported only if they have the structure of a ``private_key`` or a ``signed_token``. No shuffle is required.
"""

import base64
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce

from haysift.llm.batches import as_strings, make_arrow_udf
from haysift.llm.key_formats import is_signed_token, may_start_key, private_key_size

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "private_key", "signed_token")
PLACEHOLDER = "[REDACTED]"

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.I | re.A,
)
_MIN_VALUE_LENGTH = 8
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")

_ENCODED_RUN = re.compile(r"(?<![\w+/.-])[\w+/.-]{32}", re.A)
_HEX_CANDIDATE = re.compile(r"(?:[0-9a-fA-F]{2}){32,}+")
# Also match escaped line breaks, as found in JSON strings.
_BREAK = r"(?:\s|\\[rn])"
_BASE64_HEAD = re.compile(
    r"(?:(?<![A-Za-z0-9+/\\])|(?<=\\n))[A-Za-z0-9][\w+/-]{31}", re.A
)
_BASE64_LINE = re.compile(rf"{_BREAK}*+([\w+/-]+)", re.A)
_PEM_HEADER = re.compile(rf"-----BEGIN [A-Z0-9 ]+-----{_BREAK}*\Z")
_PEM_FOOTER = re.compile(rf"={{0,2}}(?:{_BREAK}*-----END [A-Z0-9 ]+-----)?")
_MAX_PEM_HEADER_CHARS = 128
_JWT_CANDIDATE = re.compile(
    r"(?<![\w-])(?=(([\w-]{12,}+)\.[\w-]*+\.([\w-]{40,}+)))", re.A
)
# Several times the encoded length of the largest keys in use (16,384-bit RSA).
_MAX_KEY_CHARS = 1 << 16

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


class Span(NamedTuple):
    """A detected secret, located by zero-based code point offsets with an exclusive end."""

    kind: str
    start: int
    end: int


def secret_spans(text: Column | str) -> Column:
    """Return an array column with the ``kind``, ``start`` and ``end`` of each finding. Texts are never truncated.

    Spans are sorted by start offset, then by ``KINDS`` order, and spans of different kinds may overlap. Null or empty
    text produces an empty array. The result depends only on the text, so duplicate rows get the same spans and empty
    input produces empty output.
    """

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([find_secrets(text) for text in as_strings(texts)], _SPANS_TYPE)

    return make_arrow_udf(scan, "array<struct<kind: string, start: int, end: int>>")(
        text
    )


def redact_secrets(docs: DataFrame, placeholder: str = PLACEHOLDER) -> DataFrame:
    """Replace secrets in ``text`` with ``placeholder``, merging overlaps. Preserves rows, other columns and nulls."""

    def redact(texts: pa.Array) -> pa.Array:
        findings = ((text, find_secrets(text)) for text in as_strings(texts))
        return pa.array(
            [
                _replace(text, spans, placeholder) if spans else None
                for text, spans in findings
            ],
            pa.string(),
        )

    return docs.withColumn(
        "text", coalesce(make_arrow_udf(redact, "string")("text"), "text")
    )


def find_secrets(text: str) -> list[Span]:
    """Return the sorted spans of all secrets detected in ``text``."""
    spans = [
        Span("assign", *match.span())
        for match in _ASSIGN.finditer(text)
        if len(match[2]) >= _MIN_VALUE_LENGTH
    ]
    spans += (Span("access", *match.span()) for match in _ACCESS.finditer(text))
    if _ENCODED_RUN.search(text):
        spans += (Span("hex", *match.span()) for match in _HEX.finditer(text))
        spans += (
            *_find_hex_keys(text),
            *_find_base64_keys(text),
            *_find_signed_tokens(text),
        )
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def _find_hex_keys(text: str) -> Iterator[Span]:
    for match in _HEX_CANDIDATE.finditer(text):
        if size := private_key_size(bytes.fromhex(match[0])):
            yield Span("private_key", match.start(), match.start() + 2 * size)


def _find_base64_keys(text: str) -> Iterator[Span]:
    """Yield the spans of single-line and multiline base64 private keys, including any PEM header and footer."""
    offset = 0
    while prefix_match := _BASE64_HEAD.search(text, offset):
        offset = prefix_match.end()
        if end := _find_base64_key_end(text, prefix_match):
            pem_header = _PEM_HEADER.search(
                text,
                max(prefix_match.start() - _MAX_PEM_HEADER_CHARS, 0),
                prefix_match.start(),
            )
            offset = _PEM_FOOTER.match(text, end).end()
            yield Span("private_key", (pem_header or prefix_match).start(), offset)


def _find_base64_key_end(text: str, prefix_match: re.Match) -> int | None:
    """Return the end offset of the key at ``prefix_match`` based on its length fields, or None if there is no key.

    Also handles PEM keys wrapped in another layer of base64.
    """
    is_pem = (first_bytes := _decode_base64(prefix_match[0])).startswith(b"-----BEGIN")
    if not is_pem and not may_start_key(first_bytes):
        return None
    lines, offset = [], prefix_match.start()
    while line := _BASE64_LINE.match(
        text, offset, prefix_match.start() + _MAX_KEY_CHARS
    ):
        lines.append(line)
        offset = line.end()
    data = _decode_base64("".join(line[1] for line in lines))
    if is_pem:
        size = max(
            (span.end for span in _find_base64_keys(data.decode("latin-1"))), default=0
        )
    else:
        size = private_key_size(data)
    remaining_chars = -(-4 * size // 3)
    for line in lines if size else ():
        if remaining_chars <= len(line[1]):
            return line.start(1) + remaining_chars
        remaining_chars -= len(line[1])
    return None


def _find_signed_tokens(text: str) -> Iterator[Span]:
    for match in _JWT_CANDIDATE.finditer(text):
        if is_signed_token(_decode_base64(match[2]), _decode_base64(match[3])):
            yield Span("signed_token", *match.span(1))


def _decode_base64(encoded: str) -> bytes:
    """Decode unpadded standard or URL-safe base64, ignoring a trailing character that does not complete a byte."""
    return base64.urlsafe_b64decode(
        encoded[: len(encoded) - (len(encoded) % 4 == 1)] + "=="
    )


def _replace(text: str, spans: list[Span], placeholder: str) -> str:
    parts, offset = [], 0
    for span in spans:
        if span.start >= offset:
            parts += (text[offset : span.start], placeholder)
        offset = max(offset, span.end)
    return "".join(parts) + text[offset:]
