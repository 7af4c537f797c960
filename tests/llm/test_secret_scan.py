"""Secret scans. Every key, token and password here is made up for the tests: none opens anything."""

from __future__ import annotations

import base64
import hashlib
import json
import random
import re

import pytest

from tickerlake.llm.jobs import document_secrets
from tickerlake.llm.secret_scan import find_secrets, scan_secrets

RSA_ALGORITHM = bytes.fromhex("06092a864886f70d0101010500")
PASSWORD_ALGORITHM = bytes.fromhex("06092a864886f70d01050d3000")


def der(tag: int, *parts: bytes) -> bytes:
    content = b"".join(parts)
    size = len(content)
    length = bytes([size]) if size < 128 else bytes([0x81, size]) if size < 256 else b"\x82" + size.to_bytes(2)
    return bytes([tag]) + length + content


def number(size: int) -> bytes:
    return der(2, b"\x01" + random.Random(size).randbytes(size))


ZERO = der(2, b"\0")
RSA_KEY = der(0x30, ZERO, *[number(n) for n in (64, 3, 63, 32, 31, 30, 29, 28)])
CURVE_KEY = der(0x30, der(2, b"\x01"), der(4, random.Random(1).randbytes(32)))
WRAPPED_KEY = der(0x30, ZERO, der(0x30, RSA_ALGORITHM), der(4, RSA_KEY))
LOCKED_KEY = der(0x30, der(0x30, PASSWORD_ALGORITHM), der(4, random.Random(2).randbytes(90)))
PUBLIC_KEY = der(0x30, der(0x30, RSA_ALGORITHM), der(3, b"\0" + der(0x30, number(64), number(3))))


def field(data: bytes) -> bytes:
    return len(data).to_bytes(4) + data


OPENSSH_KEY = b"openssh-key-v1\0" + field(b"none") * 2 + field(b"") + (1).to_bytes(4) + field(b"p" * 51) + field(b"q" * 136)


def of_kind(text: str, *kinds: str) -> list[str]:
    return [text[start:end] for kind, start, end in find_secrets(text) if kind in kinds]


@pytest.mark.parametrize("key", [RSA_KEY, CURVE_KEY, WRAPPED_KEY, LOCKED_KEY, OPENSSH_KEY])
def test_private_keys_are_found_as_written(key):
    digits = base64.b64encode(key).decode()
    wrapped = "\n".join(digits[at : at + 64] for at in range(0, len(digits), 64))
    for text in (digits, wrapped, wrapped.replace("\n", "\r\n"), wrapped.replace("\n", "\\n"), key.hex(), key.hex().upper()):
        whole = f"é begin\n{text}\nNext line"
        assert of_kind(whole, "key") == [text]
        assert of_kind(f"\\n{text}", "key") == [text]
        # One digit less, and the lengths no longer fit.
        assert of_kind(text.rstrip("=")[:-1], "key") == []


def test_other_encoded_data_is_left_alone():
    damaged = bytearray(RSA_KEY)
    damaged[8] ^= 1
    for data in (PUBLIC_KEY, bytes(damaged), b"0" * 300, random.Random(3).randbytes(500), OPENSSH_KEY[:60]):
        assert of_kind(base64.b64encode(data).decode(), "key", "signed") == []


def url_part(value) -> str:
    return base64.urlsafe_b64encode(json.dumps(value).encode()).decode().rstrip("=")


def test_signed_tokens_need_a_real_header():
    signature = "c2lnbmF0dXJlLW1hZGUtdXA"
    good = f"{url_part({'alg': 'HS256'})}.{url_part({'sub': 'é'})}.{signature}"
    assert of_kind(f"Bearer {good}, and more.", "signed") == [good]
    for header, claims in (({"typ": "JWT"}, {}), ({"alg": 5}, {}), ({"alg": "HS256"}, [1])):
        assert of_kind(f"{url_part(header)}.{url_part(claims)}.{signature}", "signed") == []
    assert of_kind(f"eyJhbGci.eyJzdWIi.{signature}", "signed") == []


def test_patterns():
    text = 'é Password: "abc12" PASSWD=abcdef token = \'x/y+z=.-_\' apikey:123456 api_key : ſecret=abcdefg ſtoken=abcdefg'
    assert of_kind(text, "assign") == ["PASSWD=abcdef", "token = 'x/y+z=.-_", "apikey:123456", "token=abcdefg"]
    assert of_kind("AKIA" + "B" * 15 + " AKIA" + "C7" * 8, "access") == ["AKIA" + "C7" * 8]
    assert of_kind("f" * 23 + " " + "0a" * 12 + "G" + "ABCDEF" * 6, "hex") == ["0a" * 12]


def test_scan_keeps_every_row(spark):
    long = "word " * 200_000 + "secret=abcdef"
    rows = [(1, None, "x"), (2, "", "x"), (3, long, None), (3, long, None)]
    found = scan_secrets(spark.createDataFrame(rows, "id long, text string, secrets string"), "text")
    assert found.columns == ["id", "text", "secrets"]
    spans = sorted((row.id, [tuple(span) for span in row.secrets]) for row in found.collect())
    last = [("assign", 1_000_000, 1_000_013)]
    assert spans == [(1, []), (2, []), (3, last), (3, last)]
    assert scan_secrets(found.where("id > 9"), "text").count() == 0


def test_document_secrets_of_the_tables(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    texts = {row.doc_id: row.text or "" for row in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = document_secrets(spark, folder).collect()
    assert len(rows) == len(texts) and sum(row.n_assign for row in rows) > 0
    assignment = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for row in rows:
        text = texts[row.doc_id]
        spans = [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in re.finditer(assignment, text) if len(m[2]) >= 6]
        spans += [(m.start(), 1, f"access:{m.start()}:{m.end()}") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        spans += [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        base = ",".join(span for _, _, span in sorted(spans))
        assert row.base_sha256 == hashlib.sha256(base.encode()).hexdigest()
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(sum(kind == k for _, k, _ in spans) for kind in range(3))
        assert row.spans == base
