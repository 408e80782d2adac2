"""Tests for physical plan properties whose impact is only visible at scale."""

import re

import pytest

from recordnest.catalog import COUNTERPARTY_LINES, RATING_LINES
from recordnest.cli import discover_commands
from recordnest.plans.counterparties.fragments import counterparty_fragments
from tests.support import get_final_plan, get_plan


@pytest.fixture
def plan(spark, odd_data, configure):
    configure("spark.sql.maxMetadataStringLength", 10_000)
    return lambda name: get_plan(discover_commands()[name](spark, odd_data))


@pytest.mark.parametrize(
    "name",
    [
        "default_horizon",
        "exposure_rollup",
        "loan_rating_at_start",
        "mentor_matches",
        "monthly_outstanding",
        "person_profile_listing",
        "rating_pages",
        "rating_summaries",
    ],
)
def test_reports_avoid_python_udfs_and_nested_loop_joins(plan, name):
    assert not re.search("Python|CartesianProduct|NestedLoop", plan(name))


@pytest.mark.parametrize(
    ("name", "lowest_table"),
    [
        ("counterparty_version_history", "counterparty_lines"),
        ("counterparty_dossier", "drawings"),
        ("customer_order_statements", "lineitem"),
        ("loan_xml_export", "drawings"),
    ],
)
def test_scan_and_shuffle_counts_stay_bounded_with_hot_keys(
    spark, odd_data, configure, thin_slices, monkeypatch, name, lowest_table
):
    configure("spark.sql.maxMetadataStringLength", 10_000)
    dataframe_cls = type(spark.range(0))
    write_plans = []
    get_writer = dataframe_cls.write.fget

    def record_plan(df):
        write_plans.append(get_plan(df))
        return get_writer(df)

    monkeypatch.setattr(dataframe_cls, "write", property(record_plan))
    discover_commands()[name](spark, odd_data)
    # Exclude the sampling and quarantine plans: each has its own scan, with or without hot keys.
    plan_text = "".join(
        plan
        for plan in write_plans
        if "Sample" not in plan and "token_count" not in plan
    )
    assert "_slice" in plan_text
    assert plan_text.count(f"/{lowest_table}.parquet") <= (
        2 if lowest_table == "lineitem" else 1
    )
    assert plan_text.count("Exchange hashpartitioning") <= 18


def test_orders_are_aggregated_after_single_shuffle_by_customer(plan):
    plan_text = plan("customer_order_statements")
    steps = re.findall(
        r"hashpartitioning\(o_custkey|partial_collect_list\(struct\(o_", plan_text
    )
    assert steps[::-1] == [
        "hashpartitioning(o_custkey",
        "partial_collect_list(struct(o_",
    ]


def test_scans_prune_unused_columns(plan):
    assert (
        "ReadSchema: struct<counterparty_id:string,rating_type:string,grade:string>"
        in plan("rating_summaries")
    )
    assert "ReadSchema: struct<outstanding:struct<currency:string>>" in plan(
        "unknown_code_summary"
    )


def test_reporting_date_predicate_is_pushed_down(plan):
    assert "LessThanOrEqual(valid_from,2024-06-30)" in plan("ratings_as_of")


def test_orphan_children_aggregates_before_joining_parents(plan):
    assert "LeftAnti" not in plan("orphan_children")


def test_each_document_is_parsed_once(plan):
    assert plan("documents_register_diff").count("ArrowEvalPython") == 1


def test_nested_lists_are_not_broadcast_despite_small_size_estimate(spark, odd_data):
    fragments_df = counterparty_fragments(
        COUNTERPARTY_LINES.load(spark, odd_data), RATING_LINES.load(spark, odd_data)
    )
    assert "Broadcast" not in get_final_plan(fragments_df)
