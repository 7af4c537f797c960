"""Recognising encoded secrets by their structure.

A run of base64 or hexadecimal digits is only reported after it has been decoded
and parsed: as a private key whose nested lengths fit each other (DER, or the
length-prefixed fields of OpenSSH), or as a signed token whose header and claims
are JSON. A key's own first length says where it ends, so line breaks inside it
and text right after it do no harm.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Iterator

INTEGER, OCTET_STRING, OBJECT_ID, SEQUENCE = 0x02, 0x04, 0x06, 0x30
OPENSSH_START = b"openssh-key-v1\0"

# Algorithms that encrypt a private key with a password (PKCS #5 and #12), as the start of an object identifier.
PASSWORD_ALGORITHMS = (bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c"))

# Where a DER sequence or an OpenSSH key can begin, in base64 and in hexadecimal digits. A written "\n" may come before it.
BASE64_KEY = re.compile(r"(?:(?<![A-Za-z0-9+/])|(?<=\\n))(?:M[A-I][A-Za-z0-9+/]{10}|b3BlbnNzaC1rZXktdjEA)")
HEX_KEY = re.compile(r"(?<![0-9A-Fa-f])(?:30[2-8][0-9A-Fa-f]{13}|6[Ff]70656[Ee]7373682[Dd]6)")
# Three parts in base64 for URLs; the first two are JSON objects, which begin with a brace.
SIGNED_TOKEN = re.compile(r"(?<![A-Za-z0-9_.-])(e[wy][A-Za-z0-9_-]+)\.(e[wy][A-Za-z0-9_-]+)\.[A-Za-z0-9_-]{16,}")
LINE_BREAK = re.compile(r"[ \t]*(?:\r?\n|(?:\\r)?\\n)[ \t]*")
BASE64_RUN, HEX_RUN, PADDING = re.compile("[A-Za-z0-9+/]+"), re.compile("[0-9A-Fa-f]+"), re.compile("={0,2}")
# No private key is longer than this many bytes.
MOST_BYTES = 1 << 16


def read_der(data: bytes, at: int = 0, end: int | None = None) -> tuple[int, int, int] | None:
    """Tag of the element at a position, and where its content begins and ends; None if it does not fit before `end`."""
    end = len(data) if end is None else end
    if at + 2 > end:
        return None
    length, begin = data[at + 1], at + 2
    if length & 0x80:
        digits = length & 0x7F
        if not 1 <= digits <= 3 or begin + digits > end:
            return None
        length, begin = int.from_bytes(data[begin : begin + digits]), begin + digits
        if length < 0x80:
            return None
    return (data[at], begin, begin + length) if begin + length <= end else None


def der_children(data: bytes, begin: int, end: int) -> list[tuple[int, int, int]] | None:
    """The elements that fill a range exactly; None if their lengths do not add up."""
    found = []
    while begin < end:
        element = read_der(data, begin, end)
        if element is None:
            return None
        found.append(element)
        begin = element[2]
    return found


def is_private_der(data: bytes) -> bool:
    """Whether bytes are one DER private key: RSA, DSA or elliptic-curve on its own, or any in an (encrypted) PKCS #8 wrapper."""
    outer = read_der(data)
    if outer is None or outer[0] != SEQUENCE or outer[2] != len(data):
        return False
    parts = der_children(data, *outer[1:])
    if not parts:
        return False
    tags = [tag for tag, _, _ in parts]
    version = int.from_bytes(data[parts[0][1] : parts[0][2]]) if tags[0] == INTEGER else None
    if version in (0, 1) and set(tags) == {INTEGER} and len(tags) in (6, 9):
        return True
    if version == 1 and tags[1:2] == [OCTET_STRING]:
        return True
    algorithm = 0 if version is None else 1
    if version not in (None, 0, 1) or tags[algorithm : algorithm + 2] != [SEQUENCE, OCTET_STRING]:
        return False
    inner = der_children(data, *parts[algorithm][1:])
    if not inner or inner[0][0] != OBJECT_ID:
        return False
    return version is not None or data[inner[0][1] : inner[0][2]].startswith(PASSWORD_ALGORITHMS)


def openssh_length(data: bytes) -> int | None:
    """Length of an OpenSSH private key at the start of the data; None if its fields do not fit."""
    at = len(OPENSSH_START)
    if not data.startswith(OPENSSH_START):
        return None
    for field in ("cipher", "kdf", "kdf options", "keys", "public key", "private keys"):
        if at + 4 > len(data):
            return None
        size = int.from_bytes(data[at : at + 4])
        at += 4
        if field == "keys":
            if size != 1:
                return None
        else:
            at += size
    return at if at <= len(data) else None


def _from_base64(digits: str) -> bytes:
    return base64.b64decode(digits + "A" * (-len(digits) % 4))[: len(digits) * 6 // 8]


def _from_hex(digits: str) -> bytes:
    return bytes.fromhex(digits[: len(digits) // 2 * 2])


def _digits(text: str, at: int, run: re.Pattern, count: int) -> tuple[str, int]:
    """Up to `count` digits from a position on, over line breaks, and where they end."""
    parts, end = [], at
    while count > 0 and (found := run.match(text, at)):
        parts.append(found.group()[:count])
        count -= len(parts[-1])
        end = found.start() + len(parts[-1])
        gap = LINE_BREAK.match(text, end)
        if gap is None:
            break
        at = gap.end()
    return "".join(parts), end


def _keys(text: str, start: re.Pattern, run: re.Pattern, decode, bits: int) -> Iterator[tuple[int, int]]:
    """Where private keys begin and end. bits: how many each digit holds."""
    at = 0
    while found := start.search(text, at):
        begin = found.start()
        at = begin + 1
        head = decode(_digits(text, begin, run, 12)[0])
        if head[:1] == OPENSSH_START[:1]:
            length = openssh_length(decode(_digits(text, begin, run, MOST_BYTES * 8 // bits)[0]))
        else:
            outer = read_der(head, 0, MOST_BYTES)
            length = outer and outer[2]
        if not length:
            continue
        digits, end = _digits(text, begin, run, -(-length * 8 // bits))
        data = decode(digits)
        if len(data) == length and (head[:1] == OPENSSH_START[:1] or is_private_der(data)):
            at = PADDING.match(text, end).end() if run is BASE64_RUN else end
            yield begin, at


def private_keys(text: str) -> list[tuple[int, int]]:
    """Begin and end of every encoded private key of a text."""
    return sorted([*_keys(text, BASE64_KEY, BASE64_RUN, _from_base64, 6), *_keys(text, HEX_KEY, HEX_RUN, _from_hex, 4)])


def _json_object(part: str) -> dict | None:
    try:
        value = json.loads(base64.urlsafe_b64decode(part + "=" * (-len(part) % 4)))
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def signed_tokens(text: str) -> list[tuple[int, int]]:
    """Begin and end of every signed JSON web token of a text: its header names an algorithm, its claims are an object."""
    found = []
    for match in SIGNED_TOKEN.finditer(text):
        header = _json_object(match[1])
        if header and isinstance(header.get("alg"), str) and _json_object(match[2]) is not None:
            found.append(match.span())
    return found
