"""Plan shape of the marts: no Python in the hot path, no single-task
exchange of fact-sized data, pushed-down scans."""

from __future__ import annotations

import os

from tillroll.jobs.common import clean_inputs
from tillroll.plans import marts


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_mart_plan(spark, small_dir):
    inputs = clean_inputs(spark, small_dir)
    agg = marts.build_daily_item_aggregate(inputs.order_clean, inputs.menu_clean, inputs.promotion_clean)
    plan = _plan(marts.daily_sales(agg))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    lines = plan.split("\n")
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            # Only the per-period row counts behind the id offsets (one row
            # per date) may be gathered into one task.
            assert "functions=[count(1)]" in lines[i + 1]
    assert "BroadcastHashJoin" in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    inputs = clean_inputs(spark, small_dir)
    plan = _plan(inputs.order_clean)
    assert "row_index" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    inputs = clean_inputs(spark, small_dir)
    agg = marts.build_daily_item_aggregate(inputs.order_clean.repartition(3), inputs.menu_clean,
                                           inputs.promotion_clean)
    other = marts.build_daily_item_aggregate(inputs.order_clean.repartition(11, "sales_date"), inputs.menu_clean,
                                             inputs.promotion_clean)
    assert sorted(marts.daily_sales(agg).collect()) == sorted(marts.daily_sales(other).collect())
    assert os.path.isdir(small_dir)
