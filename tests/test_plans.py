"""Physical plans: date filters reach the Parquet scan, unread columns are
pruned, no batch job evaluates Python per row and none joins without keys."""

import contextlib
import inspect
import io
import re

from tillroll.plans import analyses, exports, mining, reports, uploads


def _plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def test_report_date_filters_are_pushed_into_the_scan(spark, small_dir):
    plan = _plan(reports.state_totals_job(spark, small_dir))
    assert "GreaterThan(scan_date,2019-11-01T00:00)" in plan
    assert "ReadSchema: struct<store_state:string,scan_date:timestamp_ntz,receipt_total:double>" in plan
    plan = _plan(reports.category_discounts_job(spark, small_dir))
    assert "GreaterThan(receipt_purchase_date,2019-11-01T00:00)" in plan
    assert "ReadSchema: struct<receipt_id:string,receipt_purchase_date:timestamp_ntz>" in plan
    assert "Not(EqualTo(item_price,0.0))" in plan


def test_batch_jobs_stay_in_the_jvm(spark, small_dir):
    for module in (reports, analyses, uploads, exports, mining):
        for name, job in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or not name.endswith("_job") or job.__module__ != module.__name__:
                continue
            plan = _plan(job(spark, small_dir))
            assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan, name
            assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name


def test_item_copies_are_counted_in_partitions_of_bounded_size(spark, small_dir):
    # Each count holds its rows in memory, so none may follow a scan of whole files directly.
    tree = _plan(analyses.dedup_receipt_items_job(spark, small_dir)).split("(1)")[0] + "Scan"
    assert re.findall("HashAggregate|Exchange|Scan", tree)[:5] == ["HashAggregate", "Exchange", "HashAggregate", "Exchange", "Scan"]
