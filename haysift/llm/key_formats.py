"""Structural validation of decoded bytes to detect private keys and signed tokens."""

import json
import re

OPENSSH_MAGIC = b"openssh-key-v1\0"

_INTEGER = 0x02
_OCTETS = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
# For each private key format: the pattern of its DER field tags and the allowed values of its leading version field.
_KEY_LAYOUTS = {
    "PKCS #1": (re.compile(rb"\x02{9}\x30?"), (b"\0", b"\1")),
    "PKCS #8": (re.compile(rb"\x02\x30\x04\xa0?[\x81\xa1]?"), (b"\0", b"\1")),
    "SEC 1": (re.compile(rb"\x02\x04\xa0?\xa1?"), (b"\1",)),
    "DSA": (re.compile(rb"\x02{6}"), (b"\0",)),
}
# OID prefixes of the PKCS #5 and PKCS #12 password-based encryption schemes.
_PASSWORD_SCHEMES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c01"),
)
# Valid signature sizes in bytes for each JSON Web Signature (JWS) algorithm. RSA signatures are as long as the key.
_SIGNATURE_BYTES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
    **dict.fromkeys(
        ("RS256", "RS384", "RS512", "PS256", "PS384", "PS512"), range(128, 2049)
    ),
}


def may_start_key(prefix: bytes) -> bool:
    """Return whether ``prefix`` could start a DER or OpenSSH key, as a cheap check before a full decode."""
    return prefix.startswith((bytes([_SEQUENCE]), OPENSSH_MAGIC))


def private_key_size(data: bytes) -> int:
    """Return the size in bytes of the DER or OpenSSH private key at the start of ``data``, or 0 if there is none.

    Public keys, certificates, truncated keys and structures with inconsistent nested lengths all return 0.
    """
    try:
        if data.startswith(OPENSSH_MAGIC):
            return _openssh_size(data)
        tag, content, size = _parse_der_element(data, 0)
        return (
            size
            if tag == _SEQUENCE and _is_private_key(_parse_der_sequence(content))
            else 0
        )
    except (ValueError, RecursionError):
        return 0


def is_signed_token(header: bytes, signature: bytes) -> bool:
    """Return whether ``header`` is a JSON object whose ``alg`` is a JWS algorithm matching the signature's size."""
    try:
        return len(signature) in _SIGNATURE_BYTES[json.loads(header)["alg"]]
    except (ValueError, KeyError, TypeError, RecursionError):
        return False


def _parse_der_element(data: bytes, offset: int) -> tuple[int, bytes, int]:
    """Return the tag, content and end offset of the DER element at ``offset``."""
    tag, length = data[offset : offset + 2]
    offset += 2
    if length >= 0x80:
        n_length_bytes = length - 0x80
        length = int.from_bytes(data[offset : offset + n_length_bytes])
        offset += n_length_bytes
    if offset + length > len(data):
        raise ValueError("an element is longer than what holds it")
    return tag, data[offset : offset + length], offset + length


def _parse_der_sequence(content: bytes) -> list[tuple[int, bytes]]:
    """Parse a DER sequence into (tag, value) pairs, recursively checking that elements fill each sequence exactly."""
    fields, offset = [], 0
    while offset < len(content):
        tag, value, offset = _parse_der_element(content, offset)
        if tag == _SEQUENCE:
            _parse_der_sequence(value)
        fields.append((tag, value))
    return fields


def _is_private_key(fields: list[tuple[int, bytes]]) -> bool:
    tags = bytes(tag for tag, _ in fields)
    if tags == bytes([_SEQUENCE, _OCTETS]):
        return _parse_algorithm_oid(fields[0][1]).startswith(_PASSWORD_SCHEMES)
    if tags.startswith(bytes([_INTEGER, _SEQUENCE])) and not _parse_algorithm_oid(
        fields[1][1]
    ):
        return False
    return any(
        layout.fullmatch(tags) and fields[0][1] in versions
        for layout, versions in _KEY_LAYOUTS.values()
    )


def _parse_algorithm_oid(identifier: bytes) -> bytes:
    tag, content, _ = _parse_der_element(identifier, 0)
    return content if tag == _OBJECT_ID else b""


def _openssh_size(data: bytes) -> int:
    """Measure an OpenSSH key by skipping its cipher, KDF, KDF options, key count, public keys and private section."""

    def read_uint32(offset: int) -> int:
        if offset + 4 > len(data):
            raise ValueError("the key is cut off")
        return int.from_bytes(data[offset : offset + 4])

    def skip_strings(offset: int, count: int) -> int:
        for _ in range(count):
            offset += 4 + read_uint32(offset)
        return offset

    offset = skip_strings(len(OPENSSH_MAGIC), 3)
    n_keys = read_uint32(offset)
    end = skip_strings(offset + 4, n_keys + 1)
    return end if n_keys and end <= len(data) else 0
