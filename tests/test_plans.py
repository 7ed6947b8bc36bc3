"""Plan shape: no Python UDFs, filters and columns reach the scan, no unpartitioned window over readings."""

import os

from brume.plans import catalog


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udf_and_partitioned_windows(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    for fn in (catalog.rebuild_clean_by_country, catalog.upsert_facts, catalog.check_constraints,
               catalog.stamp_metadata, catalog.replan_failed_requests, catalog.flatten_measurements):
        plan = _plan(fn(spark, folder))
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
        assert "SinglePartition" not in plan or "Window" not in plan


def test_scan_reads_only_needed_columns(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    plan = _plan(catalog.fetch_outcome_report(spark, folder))
    assert "ReadSchema: struct<kind:string,body:string,error:string>" in plan or \
        "struct<kind:string,body:string,error:string>" in plan
