"""Every query with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import duckdb
import pytest

from stocknet import jobs
from stocknet.oracles import oracle_statements
from stocknet.sources.tables import TABLE_NAMES
from tests.compare import assert_same_rows

ORACLES = oracle_statements()
# Quantities read from float columns are summed as exact decimals in both engines.
JOB_FOR = {"scan_snapshot": jobs.scan_snapshot_stock}


def _duck(root):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLE_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    root = str(data_dir / request.param)
    return root, _duck(root)


# Queries built on prepared orders, which refuse to run when an order cannot be back-scheduled.
NEEDS_ROUTES = {"prepare_orders", "filter_line_orders", "horizon_demand", "net_positions", "department_kpis",
                "line_kpis", "pool_general_demand", "list_due_orders", "overdue_orders", "dispatch_load_by_day",
                "receiver_demand", "multi_line_materials", "top_shortage_materials", "orphan_supply",
                "idle_free_stock"}


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_reference_sql(spark, tables, name):
    root, con = tables
    job = JOB_FOR.get(name) or getattr(jobs, name)
    if name in NEEDS_ROUTES and con.execute(f"SELECT count(*) FROM ({ORACLES['validate_routes']})").fetchone()[0]:
        with pytest.raises(Exception, match="cannot be back-scheduled"):
            job(spark, root).collect()
        return
    result = job(spark, root)
    columns = result.columns
    expected_df = con.execute(ORACLES[name]).df()
    expected = expected_df[columns].to_dict("records")
    actual = [r.asDict() for r in result.collect()]
    assert_same_rows(actual, expected, columns, name)
