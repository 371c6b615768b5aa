"""One account holding a third of all movements changes no result."""

import os
import tempfile

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from churnlake.jobs import JOBS
from churnlake.plans.reference import reference_sql
from tests.conftest import SOURCE_TABLES, assert_same_rows

CHECKED = ["customer_360", "fact_reactivation", "channel_mix_by_status", "latest_balance", "customer_monthly_activity"]


@pytest.fixture(scope="module")
def hot_folder(sf001):
    folder = tempfile.mkdtemp(prefix="run-hot-")
    for name in SOURCE_TABLES:
        table = pq.read_table(os.path.join(sf001, f"{name}.parquet"))
        if name == "clientes_transacciones":
            # Copies of existing rows re-assigned to one existing customer, for the test.
            hot_id = pc.min(table.column("id_cliente")).as_py()
            extra = table.slice(0, table.num_rows // 2)
            extra = extra.set_column(0, "id_cliente", pa.array([hot_id] * extra.num_rows, pa.string()))
            table = pa.concat_tables([table, extra])
        pq.write_table(table, os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.fixture(scope="module")
def hot_duck(hot_folder):
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{hot_folder}/{t}.parquet'")
    return con


@pytest.mark.parametrize("name", CHECKED)
def test_hot_account_results(spark, hot_folder, hot_duck, name):
    assert_same_rows(JOBS[name](spark, hot_folder), hot_duck.sql(reference_sql()[name]).fetchall())
