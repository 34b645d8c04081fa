"""Salting hot invoice keys and pre-aggregating duplicates change the plan but not the result."""

import pytest

from songmart.operators.salting import HOT_KEY_MIN_ROWS
from songmart.registry import JOBS
from songmart.sources.shop import Shop
from songmart.sql_specs import load_sql_spec
from tests.support.odd_shop import make_edge_case_tables
from tests.support.shops import write_export
from tests.support.sql import assert_matches_sql, run_sql


@pytest.fixture(scope="module", params=["different lines", "copies"])
def hot_dir(request, spark, odd_dir, tmp_path_factory):
    """Write the edge-case dataset with two hot invoice keys: one valid ID and null."""
    (sale,) = run_sql(
        f"FROM ({load_sql_spec('sales')}) WHERE amount > 0 ORDER BY ALL LIMIT 1",
        odd_dir,
    )
    tables = make_edge_case_tables()
    id_step = 0 if request.param == "copies" else 2
    for first_id, invoice_id in ((10_000, sale["invoice_id"]), (10_001, None)):
        tables["invoice_lines"] += (
            {
                **sale,
                "invoice_id": invoice_id,
                "invoice_line_id": first_id + id_step * i,
            }
            for i in range(2 * HOT_KEY_MIN_ROWS)
        )
    data_dir = write_export(tmp_path_factory.mktemp("hot"), **tables)
    assert set(Shop.open(spark, data_dir).hot_invoices) == {sale["invoice_id"], None}
    return data_dir


@pytest.mark.parametrize(
    "job",
    [
        "fact_sales",
        "fact_dropped_lines",
        "invoice_total_reconciliation",
        "composer_performance_stats",
        "composer_performance_as_written",
        "legacy_inflation_report",
        "calendar_rollup",
    ],
)
def test_job_matches_sql_spec(spark, hot_dir, job):
    assert_matches_sql(JOBS[job](spark, hot_dir).toArrow(), load_sql_spec(job), hot_dir)
