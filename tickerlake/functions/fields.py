"""Column expressions for price-file names, headers and field text.

Every function returns a JVM-side `Column`, so the work stays inside
whole-stage code generation; nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schema import BAR_VALUE_COLUMNS, HEADER_SPELLINGS

# Text patterns a non-empty field must match to be typed.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_price_file(file_name) -> Column:
    """True when the name ends in '.csv' in any letter case."""
    return F.lower(_col(file_name)).endswith(".csv")


def symbol_from_file_name(file_name) -> Column:
    """Ticker carried by a price file name: drop the final '.csv', upper-case the rest.

    Dots, plus signs, spaces and other characters are kept, so 'brk.b.CSV'
    gives 'BRK.B' and names differing only in letter case give one ticker.
    """
    name = _col(file_name)
    return F.upper(F.left(name, F.length(name) - F.lit(4)))


def _spelling_map() -> Column:
    pairs = []
    for spelling, standard in HEADER_SPELLINGS.items():
        pairs += [F.lit(spelling), F.lit(standard)]
    return F.create_map(*pairs)


def _spellings_of(standard: str) -> list[str]:
    return [sp for sp, st in HEADER_SPELLINGS.items() if st == standard]


def header_fields(header) -> Column:
    """Header names split at commas (no quoting); an absent header gives no names."""
    h = _col(header)
    return F.when(h.isNull(), F.array().cast("array<string>")).otherwise(F.split(h, ",", -1))


def standard_counts(fields) -> dict[str, Column]:
    """How many header fields map to each standard column.

    Counted as size(fields) - size(array_remove(fields, spelling)) summed
    over the column's spellings: plain array functions, no lambdas, so the
    expression is cheap to analyse and compiles to straight-line code.
    """
    f = _col(fields)
    out = {}
    for name in BAR_VALUE_COLUMNS:
        total = F.lit(0)
        for sp in _spellings_of(name):
            total = total + (F.size(f) - F.size(F.array_remove(f, F.lit(sp))))
        out[name] = total
    return out


def standard_positions(fields) -> dict[str, Column]:
    """1-based field position of each standard column (0 when absent).

    Meaningful when the column occurs once; then exactly one spelling has a
    non-zero position.
    """
    f = _col(fields)
    return {
        name: F.greatest(*[F.array_position(f, F.lit(sp)) for sp in _spellings_of(name)], F.lit(0)).cast("int")
        for name in BAR_VALUE_COLUMNS
    }


def header_ok(counts: dict[str, Column]) -> Column:
    """All seven standard names occur exactly once."""
    out = F.lit(True)
    for name in BAR_VALUE_COLUMNS:
        out = out & (counts[name] == 1)
    return out


def missing_columns(counts: dict[str, Column]) -> Column:
    """Standard names no header field maps to, in standard order."""
    return F.array_compact(F.array(*[F.when(counts[n] == 0, F.lit(n)) for n in BAR_VALUE_COLUMNS]))


def repeated_columns(counts: dict[str, Column]) -> Column:
    """Standard names two or more header fields map to, in standard order."""
    return F.array_compact(F.array(*[F.when(counts[n] >= 2, F.lit(n)) for n in BAR_VALUE_COLUMNS]))


def mapped_header(fields) -> Column:
    """Standard column each header name maps to, NULL for names that map to none."""
    spelling = _spelling_map()
    return F.transform(_col(fields), lambda f: F.try_element_at(spelling, f))


def extra_fields(fields) -> Column:
    """Header fields that map to no standard name, in file order (repeats kept)."""
    known = F.array(*[F.lit(sp) for sp in HEADER_SPELLINGS])
    return F.filter(_col(fields), lambda f: ~F.array_contains(known, f))


def field_at(fields, position) -> Column:
    """Text of the field at a 1-based position; an empty or absent field is NULL."""
    return F.nullif(F.try_element_at(_col(fields), _col(position)), F.lit(""))


def date_valid(text) -> Column:
    """NULL text is valid; otherwise yyyy-MM-dd naming a real calendar day."""
    t = _col(text)
    return t.isNull() | (t.rlike(DATE_PATTERN) & F.try_to_date(t, "yyyy-MM-dd").isNotNull())


def decimal_valid(text) -> Column:
    t = _col(text)
    return t.isNull() | t.rlike(DECIMAL_PATTERN)


def integer_valid(text) -> Column:
    t = _col(text)
    return t.isNull() | (t.rlike(INTEGER_PATTERN) & t.try_cast("bigint").isNotNull())


def parse_date(text) -> Column:
    return F.try_to_date(_col(text), "yyyy-MM-dd")


def parse_double(text) -> Column:
    return _col(text).try_cast("double")


def parse_long(text) -> Column:
    return _col(text).try_cast("bigint")
