"""The Spark reports against independently written DuckDB SQL over the same raw tables."""

from __future__ import annotations

import pytest

from oracle import duckdb_rows, normalized
from tillstream.plans import reports
from tillstream.plans.reports_sql import REPORT_SQL


@pytest.mark.parametrize("name", sorted(REPORT_SQL))
def test_report_matches_reference_sql(spark, data_dir, name):
    folder = data_dir / "sf0.01"
    expected = normalized(duckdb_rows(folder, REPORT_SQL[name]))
    got = normalized(getattr(reports, name)(spark, str(folder)).collect())
    assert got == expected


# Reports most sensitive to malformed, repeated and missing fields, also on the tables with odd rows.
ODD_CHECKED = (
    "normalize_pos",
    "normalize_ecom",
    "rejected_payloads",
    "bronze_parse_report",
    "stage_crm",
    "scd2_history",
    "customer_profiles",
    "clean_inventory",
    "dq_report",
)


@pytest.mark.parametrize("name", ODD_CHECKED)
def test_report_matches_reference_sql_on_odd_rows(spark, data_dir, name):
    folder = data_dir / "odd"
    expected = normalized(duckdb_rows(folder, REPORT_SQL[name]))
    got = normalized(getattr(reports, name)(spark, str(folder)).collect())
    assert got == expected
