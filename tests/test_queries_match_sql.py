"""Tests that each query with a plain SQL equivalent returns exactly the same rows as that SQL."""

import pytest

from recordnest.cli import discover_commands
from recordnest.equivalent_sql import get_equivalent_sql
from tests.support import assert_matches_sql

QUERIES_WITH_SQL = {
    name: query
    for name, query in discover_commands().items()
    if get_equivalent_sql(query)
}
SKEW_HANDLING_QUERIES = [
    "counterparty_documents_export",
    "counterparty_dossier",
    "counterparty_export_backfill",
    "counterparty_loans",
    "counterparty_xml_export",
    "counterparty_xml_pages",
    "customer_order_statements",
    "grade_histories",
    "loan_documents_export",
    "loan_xml_export",
    "mentor_matches",
    "person_interests_untyped",
    "person_profile_export",
    "rating_pages",
    "skill_directory",
    "stream_person_profiles",
]


def assert_query_matches_sql(spark, name, data_dir):
    assert_matches_sql(
        QUERIES_WITH_SQL[name](spark, data_dir),
        data_dir,
        get_equivalent_sql(QUERIES_WITH_SQL[name]),
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_equivalent_sql(spark, name, any_data):
    assert_query_matches_sql(spark, name, any_data)


@pytest.mark.parametrize(
    "name",
    [
        "counterparty_documents_export",
        "counterparty_export_backfill",
        "counterparty_identity_clusters",
        "counterparty_xml_export",
        "export_control_totals",
        "frequent_skill_sets",
        "loan_documents_export",
        "loan_limit_usage",
        "stream_counterparty_xml",
        "stream_latest_rating",
        "strict_file_gate",
    ],
)
def test_empty_tables(spark, name, empty_data):
    assert_query_matches_sql(spark, name, empty_data)


@pytest.mark.parametrize(
    "name",
    ["load_person_files", "loan_xml_export", "rating_period_audit", "rating_pages"],
)
def test_results_do_not_depend_on_ansi_mode(spark, name, odd_data, configure):
    configure("spark.sql.ansi.enabled", False)
    assert_query_matches_sql(spark, name, odd_data)
