"""Finding secrets in texts: by how they are written, and by decoding what could be a key or a token.

Patterns find assigned passwords, cloud access ids and long hexadecimal digits.
Private keys and signed tokens are reported only if they decode to their format
(see `key_formats`), which random digits and other encoded files do not.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.columns import pack, unpack
from tickerlake.llm.key_formats import private_keys, signed_tokens

ASSIGNMENT = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS_ID = re.compile(r"AKIA[A-Z0-9]+")
LEAST_VALUE, LEAST_ACCESS_ID = 6, 20
HEX_DIGITS = re.compile(r"[0-9a-f]{24,}")
# In the order in which spans with the same beginning are listed.
KINDS = ("assign", "access", "hex", "key", "signed")
SPANS = "array<struct<kind:string,start:int,end:int>>"


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret in a text, by start and then in the order of KINDS; ends are exclusive."""
    found = [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if len(m[1]) >= LEAST_VALUE]
    found += [(m.start(), 1, m.end()) for m in ACCESS_ID.finditer(text) if m.end() - m.start() >= LEAST_ACCESS_ID]
    found += [(m.start(), 2, m.end()) for m in HEX_DIGITS.finditer(text)]
    found += [(start, 3, end) for start, end in private_keys(text)]
    found += [(start, 4, end) for start, end in signed_tokens(text)]
    return [(KINDS[kind], start, end) for start, kind, end in sorted(found)]


def _secrets(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: [{"kind": k, "start": s, "end": e} for k, s, e in find_secrets(text or "")])


def scan_secrets(rows: DataFrame, text: str) -> DataFrame:
    """Add `secrets`, every secret of each whole text with its kind and place in code points.

    Secrets of different kinds may overlap; those of one kind do not. A null or
    empty text has none. Every other column stays as it is; a column named
    `secrets` is replaced.
    """
    packed = pack(rows, text=F.col(f"`{text}`"))
    return unpack(packed.withColumn("secrets", F.pandas_udf(_secrets, SPANS)("text")), "secrets")
