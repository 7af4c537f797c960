"""Size-checked broadcasts: beyond the limit the joins fall back to shuffles with the same result."""

from __future__ import annotations

import os
import re

from tickerlake import jobs
from tickerlake.session import BROADCAST_LIMIT_CONF

from .compare import diff_rows


def test_results_do_not_depend_on_the_broadcast_limit(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    broadcast = jobs.enriched_bars(spark, folder)
    assert "BroadcastHashJoin" in broadcast._jdf.queryExecution().executedPlan().toString()
    expected = broadcast.collect()
    spark.conf.set(BROADCAST_LIMIT_CONF, "0")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = jobs.enriched_bars(spark, folder)
        plan = shuffled._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" not in plan and "SortMergeJoin" in plan
        # By ticker alone, the bars are shuffled once (for the windows), the listings once (for the join)
        # and the short list of price files once (to rank them).
        by_symbol = re.findall(r"Exchange hashpartitioning\(symbol#\d+, \d+\)", plan)
        assert len(by_symbol) == 3
        assert not diff_rows(shuffled.collect(), expected)
    finally:
        spark.conf.unset(BROADCAST_LIMIT_CONF)
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
