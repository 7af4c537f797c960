"""Reports, SQL and the batch jobs built from the sources and operators."""
from .pipeline import (
    DailyRun,
    append_indicators,
    read_consolidated,
    read_indicators,
    enriched_result,
    refresh_partitions,
    run_daily_job,
    run_daily_table_job,
    upsert_deliveries,
    upsert_delivery,
    validate_run_inputs,
)
from .quality import file_quality_report, late_deliveries
from .sql import ORDERED_SAMPLE_SQL, SYMBOL_SUMMARY_SQL, VIEW_NAME, SqlReports, register_view, sql_reports
from .withdrawal import withdraw_delivery

__all__ = [
    "DailyRun",
    "append_indicators",
    "read_consolidated",
    "read_indicators",
    "ORDERED_SAMPLE_SQL",
    "SYMBOL_SUMMARY_SQL",
    "SqlReports",
    "VIEW_NAME",
    "enriched_result",
    "file_quality_report",
    "late_deliveries",
    "refresh_partitions",
    "register_view",
    "run_daily_job",
    "run_daily_table_job",
    "sql_reports",
    "upsert_deliveries",
    "upsert_delivery",
    "validate_run_inputs",
    "withdraw_delivery",
]
