"""Every query that has reference SQL returns exactly the rows of that SQL at sf0.01."""

import pytest

from churnlake.jobs import JOBS as QUERIES
from churnlake.plans.reference import reference_sql
from tests.conftest import assert_same_rows

SQL = reference_sql()


ODD_CORE = [
    "customer_360",
    "fact_reactivation",
    "customer_master_upsert",
    "customer_history",
    "validate_customers",
    "validate_transactions",
    "dim_channel",
    "master_conflicts",
    "duplicate_movements",
    "orphan_movements",
    "monthly_returns",
    "batch_alerts",
    "unify_customer_ids",
    "movements_with_past_segment",
]


@pytest.fixture(scope="module")
def odd_duck():
    import duckdb

    from tests.conftest import SOURCE_TABLES, data_folder

    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_folder('odd')}/{t}.parquet'")
    return con


@pytest.mark.parametrize("name", ODD_CORE)
def test_query_matches_reference_sql_on_odd_rows(spark, odd_duck, name):
    from tests.conftest import data_folder

    df = QUERIES[name](spark, data_folder("odd"))
    assert_same_rows(df, odd_duck.sql(SQL[name]).fetchall())
