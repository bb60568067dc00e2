"""Tests for secret scanning. All keys, tokens and passwords here are synthetic and grant no access."""

import base64
import hashlib
import json
import re
import textwrap

import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelwright.llm import queries
from reelwright.llm.key_formats import is_signed_jwt, detect_private_key_format
from tests.helpers import read_records
from tests.llm.corpora import frame


def encode_der(tag, *contents):
    content = b"".join(contents)
    length = (
        bytes([len(content)])
        if len(content) < 128
        else b"\x82" + len(content).to_bytes(2, "big")
    )
    return bytes([tag]) + length + content


def integers(*numbers):
    return encode_der(
        0x30,
        *(
            encode_der(2, number.to_bytes(number.bit_length() // 8 + 1, "big"))
            for number in numbers
        ),
    )


def encode_ssh_strings(*fields):
    return b"".join(len(field).to_bytes(4, "big") + field for field in fields)


def make_jwt(header, signature_size):
    parts = (
        json.dumps(header).encode(),
        b'{"sub": "nobody"}',
        bytes(range(signature_size)),
    )
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def encode_pem(data, label="PRIVATE KEY", line_break="\n"):
    lines = [
        f"-----BEGIN {label}-----",
        *textwrap.wrap(base64.b64encode(data).decode(), 64),
        f"-----END {label}-----",
    ]
    return line_break.join(lines)


P, Q = 2**521 - 1, 2**607 - 1
RSA_KEY = integers(0, P * Q, 65537, 5, P, Q, 7, 11, 13)
KEYS = {
    "rsa_key": RSA_KEY,
    "dsa_key": integers(0, 6 * P + 1, P, 2, 3, 4),
    "ec_key": encode_der(
        0x30,
        encode_der(2, b"\1"),
        encode_der(4, bytes(32)),
        encode_der(0xA0, encode_der(6, b"\x2b\x81\x04\x00\x0a")),
    ),
    "pkcs8_key": encode_der(
        0x30,
        encode_der(2, b"\0"),
        encode_der(0x30, encode_der(6, b"\x2b\x65\x70")),
        encode_der(4, encode_der(4, bytes(32))),
    ),
    "encrypted_key": encode_der(
        0x30,
        encode_der(0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d"))),
        encode_der(4, bytes(64)),
    ),
    "openssh_key": b"openssh-key-v1\0"
    + encode_ssh_strings(b"none", b"none", b"")
    + b"\0\0\0\1"
    + encode_ssh_strings(b"a", b"b" * 40),
}


def find_regex_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assignment_pattern, text, re.IGNORECASE | re.ASCII)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


@given(st.binary(max_size=60))
def test_parsers_do_not_raise_on_arbitrary_bytes(data):
    for candidate in (
        data,
        encode_der(0x30, data),
        encode_der(0x30, encode_der(0x30, data), encode_der(4, data)),
        b"openssh-key-v1\0" + data,
    ):
        assert detect_private_key_format(candidate) in (None, *KEYS)
    assert not is_signed_jwt(base64.urlsafe_b64encode(data).decode() + ".e30.AAAA")
