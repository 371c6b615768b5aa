import contextlib
import io
import os
import tempfile
from datetime import date, datetime
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

SOURCE_TABLES = (
    "clientes_transacciones",
    "maestra_clientes",
    "transacciones_legado",
    "eventos_llegada",
    "archivos_landing",
    "categorias_canal",
    "categorias_tipo",
)


def data_folder(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="churnlake-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("churnlake-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "64KB")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def duck(sf001):
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{sf001}/{t}.parquet'")
    return con


def normalize(value):
    """Comparable form of a cell from Spark or DuckDB."""
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, Decimal):
        return round(float(value), 6)
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, date):
        return value
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return float(value)
    return value


def row_key(row):
    return tuple((v is None, str(type(v).__name__), str(v)) for v in row)


def as_rows(rows):
    return sorted((tuple(normalize(v) for v in r) for r in rows), key=row_key)


def assert_same_rows(spark_df, duck_rows, columns=None):
    columns = columns or spark_df.columns
    got = as_rows(tuple(r[c] for c in columns) for r in spark_df.collect())
    want = as_rows(duck_rows)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want, strict=True):
        for gv, wv in zip(g, w, strict=True):
            if isinstance(gv, float) and isinstance(wv, float):
                assert abs(gv - wv) <= 1e-6 * max(1.0, abs(wv)), (g, w)
            else:
                assert gv == wv, (g, w)


def plan_text(df, mode: str = "formatted") -> str:
    """The physical plan of ``df`` as printed by ``explain``."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()
