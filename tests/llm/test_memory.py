"""What the text operators leave in memory."""

from __future__ import annotations

import os
from pathlib import Path

from tickerlake.llm.memory import giving_back
from tickerlake.llm.mixing import mix_sources


def resident_mb() -> float:
    return int(Path("/proc/self/statm").read_text().split()[1]) * os.sysconf("SC_PAGE_SIZE") / 1e6


def test_freed_memory_goes_back_at_the_end_of_a_task():
    held = []

    def compute(parts):
        for part in parts:
            blocks = [b"x" * 100_000 for _ in range(1500)]
            # What is allocated last and stays keeps the C library from giving back the rest by itself.
            held.append(b"y" * 100_000)
            yield part + len(blocks)

    before = resident_mb()
    assert list(giving_back(compute)(iter([1, 2]))) == [1501, 1502]
    assert resident_mb() < before + 50


def test_the_plan_of_a_mix_needs_no_python_workers(spark):
    rows = spark.range(40).selectExpr("id", "concat('s', id % 3) source", "id size")
    mixed = mix_sources(rows, "source", "id", "size", block_size=64)
    assert "ExistingRDD" not in mixed._jdf.queryExecution().toString()
    assert mixed.count() == 40
    assert mix_sources(rows.limit(0), "source", "id", "size").count() == 0
