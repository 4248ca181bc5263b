"""Tests for the physical plan properties that the jobs need in order to scale."""

import re
import shutil
from pathlib import Path

import pytest
from pyspark.sql.functions import expr

from sheetmill.operators.joins import join_group_summary
from sheetmill.plans import (
    cleaning,
    controls,
    dispatch,
    forms,
    payments,
    periods,
    profiles,
    users,
    weekly_reports,
)
from sheetmill.sources.tables import schema_of
from sheetmill.storage import materialize, new_scratch_path, scratch_scope
from tests.support.compare import executed_plans, settings

TINY_PARTITIONS_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.files.maxPartitionBytes": "1m",
}


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        cleaning.records_to_table,
        cleaning.transform_rules,
        dispatch.template_routing,
        forms.cell_number_formats,
        forms.clear_data_region,
    ],
)
def test_row_level_jobs_avoid_shuffles_and_python_udfs(spark, sample_dir, job):
    assert not re.search(
        "Exchange|Python|Arrow", get_physical_plan(job(spark, sample_dir))
    )


@pytest.mark.parametrize(
    "job",
    [profiles.group_sum_count_mean, profiles.group_first_last, forms.column_widths],
)
def test_aggregations_use_partial_aggregation_and_one_shuffle(spark, sample_dir, job):
    plan = get_physical_plan(job(spark, sample_dir))
    assert plan.count("Exchange") == 1 and "partial_" in plan.partition("Exchange")[2]


def test_python_only_reducers_use_one_scan_and_no_join(spark, sample_dir):
    plan = get_physical_plan(profiles.group_typed_reducers(spark, sample_dir))
    assert plan.count("FileScan") == plan.count("Exchange") == 1
    assert "Join" not in plan and "amount" not in plan


@pytest.mark.parametrize(
    "job", [profiles.group_typed_reducers, profiles.group_python_reducer]
)
def test_python_reducers_use_map_in_arrow(spark, sample_dir, job):
    plan = get_physical_plan(job(spark, sample_dir))
    assert "MapInArrow" in plan and "ArrowAggregatePython" not in plan


@pytest.mark.parametrize(
    "job",
    [
        controls.double_charge_report,
        dispatch.run_outcome_counts,
        forms.form_overlay,
        periods.weekly_series,
        profiles.group_median_distinct,
        users.payment_login_attribution,
        users.weekly_user_turnover,
    ],
)
def test_jobs_avoid_cartesian_joins_and_buffering_whole_groups(spark, sample_dir, job):
    plan = get_physical_plan(job(spark, sample_dir))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|collect_list|percentile", plan
    )


def test_run_date_filter_is_pushed_down_and_columns_are_pruned(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_physical_plan(
            periods.period_to_date_report(spark, sample_dir, "2026-02-02")
        )
    assert "LessThan(txn_time,2026-02-02T00:00)" in plan and "remark" not in plan


def test_top_n_applies_partial_window_group_limit(spark, sample_dir):
    plan = get_physical_plan(payments.top_merchants_weekly(spark, sample_dir))
    assert re.search("WindowGroupLimit .*Partial", plan)


def test_join_group_summary_uses_skew_join(spark):
    df = spark.range(0, 40_000, 1, 8).selectExpr(
        "id", "if(id % 10 = 0, id % 1000, 0) AS key"
    )
    with settings(spark, TINY_PARTITIONS_CONF):
        joined_df = join_group_summary(df, df.groupBy("key").count(), ["key"], "left")
        assert len(joined_df.collect()) == 40_000
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.fixture(scope="module")
def skewed_dir(spark, sample_dir, tmp_path_factory):
    """Write skewed tables in which merchant 1 has most transactions and user 1 referred most users."""
    data_path = tmp_path_factory.mktemp("skewed")
    skewed_key_expr = "if(id % 10 = 0, id div 10 % 40, 1)"
    tables = {
        "txns": {
            "txn_id": "id",
            "merchant_id": skewed_key_expr,
            "user_id": "id",
            "branch_id": "id % 90",
        }
        | {
            "status": "'success'",
            "txn_time": "'2026-03-20'",
            "amount": "id",
            "price_factor": "id",
        },
        "app_users": {
            "user_id": "id",
            "referrer_id": f"if(id > 40, {skewed_key_expr}, NULL)",
        },
        "merchants": {"merchant_id": "id + 1", "report_name": "'statement'"},
    }
    for name, column_exprs in tables.items():
        columns = [
            expr(column_exprs.get(field.name, "NULL"))
            .cast(field.dataType)
            .alias(field.name)
            for field in schema_of(name)
        ]
        df = spark.range(0, 40 if name == "merchants" else 24_000, 1, 8).select(
            *columns
        )
        df.write.parquet(str(data_path / f"{name}.parquet"))
    for name in ("branches", "report_templates"):
        shutil.copyfile(f"{sample_dir}/{name}.parquet", data_path / f"{name}.parquet")
    return str(data_path)


@pytest.mark.parametrize(
    ("job", "keys"),
    [
        (payments.subtotal_report, ["merchant_id"]),
        (weekly_reports.merchant_report_run, ["merchant_id"]),
        (controls.source_quality_checks, ["merchant_id"]),
        (users.referral_chains, ["jump", "root_id"]),
    ],
)
def test_joins_on_unaggregated_rows_use_skew_join(spark, skewed_dir, job, keys):
    with settings(spark, TINY_PARTITIONS_CONF), executed_plans(spark) as plans:
        job(spark, skewed_dir).collect()
    assert set(keys) <= set(re.findall(r"skew=true\) \[(\w+)#", "".join(plans)))


@pytest.mark.parametrize(
    "job",
    [
        profiles.group_median_distinct,
        profiles.group_custom_reducer,
        forms.sheet_row_positions,
        forms.cell_layout,
    ],
)
def test_ranking_scans_table_twice_and_slices_skewed_group(spark, skewed_dir, job):
    with executed_plans(spark) as plans:
        job(spark, skewed_dir).collect()
    assert len(re.findall(r"FileScan .*/txns\.parquet", "\n".join(plans))) == 2
    assert re.search(r"hashpartitioning\([^)]*_slice", plans[-1])


def test_scratch_uses_checkpoint_dir_and_scope_deletes_only_its_own_files(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    assert checkpoint_dir is None or checkpoint_dir in new_scratch_path(spark, "test")
    unscoped_df = materialize(spark.range(3))
    with scratch_scope():
        (scoped_file,) = materialize(spark.range(3).coalesce(1)).inputFiles()
    assert unscoped_df.count() == 3
    assert not Path(scoped_file.removeprefix("file://")).exists()
