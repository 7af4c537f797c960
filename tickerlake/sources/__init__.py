"""Readers and checks for delivered price files and symbol listings."""

from .bars import checked_headers, clean_bars, count_ingest, ingest_bars, parse_lines, quarantine_lines, require_ingestable
from .folders import read_delivery_folder, read_delivery_folders
from .files import delivery_manifest, file_listing, file_symbols, price_files, require_price_files
from .headers import check_bar_headers, file_headers, header_checks, header_variants, require_valid_headers
from .listings import check_listings, ingest_listings, read_listings_file
from .tables import Deliveries, read_deliveries, read_raw_listings, read_table

__all__ = [
    "Deliveries",
    "check_bar_headers",
    "checked_headers",
    "check_listings",
    "clean_bars",
    "count_ingest",
    "delivery_manifest",
    "file_headers",
    "file_listing",
    "file_symbols",
    "header_checks",
    "header_variants",
    "ingest_bars",
    "ingest_listings",
    "parse_lines",
    "price_files",
    "quarantine_lines",
    "read_deliveries",
    "read_delivery_folder",
    "read_delivery_folders",
    "read_listings_file",
    "read_raw_listings",
    "read_table",
    "require_ingestable",
    "require_price_files",
    "require_valid_headers",
]
