"""Structural validation of private keys and signed JWTs."""

from __future__ import annotations

import base64
import json

_INTEGER = 0x02
_OCTETS = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
_DER_CONSTRUCTED_BIT = 0x20

# OIDs of password-based encryption schemes start with the PKCS #5 or PKCS #12 prefix.
_PBE_OID_PREFIXES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c"),
)
_OPENSSH_MAGIC = b"openssh-key-v1\0"

# Valid signature sizes in bytes, keyed by the JWT header's `alg` value.
_SIGNATURE_SIZES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
    **{
        f"{padding}{bits}": range(128, 1025)
        for padding in ("RS", "PS")
        for bits in (256, 384, 512)
    },
}


def from_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, with or without padding. Return empty bytes for invalid input."""
    unpadded = text.rstrip("=")
    try:
        return base64.b64decode(
            unpadded.replace("-", "+").replace("_", "/") + "=" * (-len(unpadded) % 4),
            validate=True,
        )
    except ValueError:
        return b""


def _parse_der_fields(data: bytes) -> list[tuple[int, bytes]]:
    """Parse DER fields into (tag, content) pairs. Raise ValueError if lengths are inconsistent at any nesting level."""
    fields, offset = [], 0
    while offset < len(data):
        tag, length = data[offset : offset + 2]
        offset += 2
        if length >= 0x80:
            length, offset = (
                int.from_bytes(data[offset : offset + length - 0x80], "big"),
                offset + length - 0x80,
            )
        if offset + length > len(data):
            raise ValueError("A field runs past the end of its parent")
        fields.append((tag, data[offset : offset + length]))
        if tag & _DER_CONSTRUCTED_BIT:
            _parse_der_fields(fields[-1][1])
        offset += length
    return fields


def _detect_der_key_format(data: bytes) -> str | None:
    ((_, body),) = _parse_der_fields(data)
    tags, contents = zip(*_parse_der_fields(body))
    numbers = [int.from_bytes(content, "big") for content in contents]
    if tags[:9] == (_INTEGER,) * 9 and numbers[1] == numbers[4] * numbers[5]:
        return "rsa_key"
    if (
        tags == (_INTEGER,) * 6
        and numbers[0] == 0
        and numbers[2]
        and numbers[1] % numbers[2] == 1
    ):
        return "dsa_key"
    if (
        tags[:2] == (_INTEGER, _OCTETS)
        and numbers[0] == 1
        and 20 <= len(contents[1]) <= 72
    ):
        return "ec_key"
    if tags[:3] == (_INTEGER, _SEQUENCE, _OCTETS) and numbers[0] <= 1:
        (tag, _), *_ = _parse_der_fields(contents[1])
        return (
            "pkcs8_key"
            if tag == _OBJECT_ID and len(_parse_der_fields(contents[2])) == 1
            else None
        )
    if tags == (_SEQUENCE, _OCTETS):
        (tag, cipher_oid), *_ = _parse_der_fields(contents[0])
        return (
            "encrypted_key"
            if tag == _OBJECT_ID and cipher_oid.startswith(_PBE_OID_PREFIXES)
            else None
        )
    return None


def _is_openssh_key(data: bytes) -> bool:
    """Check the OpenSSH key layout: cipher, KDF, KDF options, a key count of 1, public key and private key."""

    def skip_strings(offset: int, count: int) -> int:
        for _ in range(count):
            offset += 4 + int.from_bytes(data[offset : offset + 4], "big")
        return offset

    offset = skip_strings(len(_OPENSSH_MAGIC), 3)
    return data[offset : offset + 4] == b"\0\0\0\1" and skip_strings(
        offset + 4, 2
    ) == len(data)


def detect_private_key_format(data: bytes) -> str | None:
    """Return the format of the private key in `data`, or None for public keys, certificates and malformed keys."""
    if data.startswith(_OPENSSH_MAGIC):
        return "openssh_key" if _is_openssh_key(data) else None
    try:
        return (
            _detect_der_key_format(data)
            if data.startswith(bytes([_SEQUENCE]))
            else None
        )
    except (ValueError, RecursionError):
        return None


def is_signed_jwt(text: str) -> bool:
    """Check that three dot-separated parts are a JSON header, a payload and a signature of a valid size for its `alg`."""
    header, payload, signature = map(from_base64, text.split("."))
    try:
        return (
            bool(payload)
            and len(signature) in _SIGNATURE_SIZES[json.loads(header)["alg"]]
        )
    except (ValueError, KeyError, TypeError, RecursionError):
        return False
