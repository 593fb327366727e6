"""Physical plans: filters reach the scan, hot keys are cut before shuffles, work is shared."""

from __future__ import annotations

from pyspark.sql import functions as F

from filingdesk.operators import checks as C
from filingdesk.operators.dedup import build_staging
from filingdesk.session import fresh_location, fresh_name
from filingdesk.sources.archive import day_lines
from filingdesk.sources.tables import append_raw, create_raw_table, read_raw, scan_raw


def plan_of(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filter_prunes_partitions(spark, data_dir):
    name = fresh_name("raw_plan")
    create_raw_table(spark, name, fresh_location(spark, "raw_plan"))
    append_raw(read_raw(spark, f"{data_dir}/sf0.001"), name)
    counted = scan_raw(spark, name).where(F.col("index_file_date") == "20240214").groupBy("index_file_date").count()
    plan = counted._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(index_file_date" in plan and "20240214" in plan


def test_staging_limits_each_key_before_the_shuffle(spark, data_dir):
    plan = plan_of(build_staging(read_raw(spark, f"{data_dir}/sf0.001")))
    assert plan.count("WindowGroupLimit") == 2
    # The plan prints top-down: the final limit, then the shuffle, then the partial limit below it.
    final_limit, shuffle = plan.index("WindowGroupLimit"), plan.index("Exchange hashpartitioning(filename")
    partial_limit = plan.index("Partial")
    assert final_limit < shuffle < partial_limit


def test_rule_suite_computes_staging_once(spark, data_dir):
    raw = read_raw(spark, f"{data_dir}/sf0.001")
    plan = plan_of(C.run_checks(raw, build_staging(raw), "2024-04-01 00:00:00"))
    assert plan.count("Window [row_number()") == 1


def test_archive_decoding_stays_in_the_jvm(spark, data_dir):
    archive = spark.read.parquet(f"{data_dir}/sf0.001/index_archive.parquet")
    plan = plan_of(day_lines(archive))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_scans_read_only_needed_columns(spark, data_dir):
    from filingdesk import catalog

    folder = f"{data_dir}/sf0.001"
    expected = {
        "form_type_counts": "struct<form_type:string>",
        "low_volume_dates": "struct<index_file_date:string>",
        "check_freshness": "struct<loaded_at:timestamp_ntz>",
        "duplicate_count": "struct<filename:string>",
    }
    for name, schema in expected.items():
        plan = getattr(catalog, name)(spark, folder)._jdf.queryExecution().executedPlan().toString()
        assert f"ReadSchema: {schema}" in plan, name
