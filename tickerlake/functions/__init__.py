"""Column expressions used by the sources and operators."""

from .fields import (
    date_valid,
    decimal_valid,
    extra_fields,
    field_at,
    header_fields,
    header_ok,
    integer_valid,
    is_price_file,
    mapped_header,
    missing_columns,
    parse_date,
    parse_double,
    parse_long,
    repeated_columns,
    standard_counts,
    standard_positions,
    symbol_from_file_name,
)

__all__ = [
    "date_valid",
    "decimal_valid",
    "extra_fields",
    "field_at",
    "header_fields",
    "header_ok",
    "integer_valid",
    "is_price_file",
    "mapped_header",
    "missing_columns",
    "parse_date",
    "parse_double",
    "parse_long",
    "repeated_columns",
    "standard_counts",
    "standard_positions",
    "symbol_from_file_name",
]
