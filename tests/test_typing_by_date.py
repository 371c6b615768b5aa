import duckdb
import pytest

from churnlake.operators.conform import conform
from churnlake.plans import conforming
from churnlake.plans.conforming import raw_tables_to_typed, type_run_date
from churnlake.plans.data_quality import partition_stats
from churnlake.sources.lake import Lake, fresh_run_root
from tests.conftest import data_folder


def test_one_run_date_of_each_table(spark):
    folder, day = data_folder("sf0.01"), "2023-07-01"
    found = {r["tabla"]: r for r in raw_tables_to_typed(spark, folder).collect()}
    for table, column in (("clientes_transacciones", "fecha_rutina"), ("transacciones_legado", "fecha"), ("maestra_clientes", "fecha_rutina")):
        total, batch = duckdb.sql(
            f"SELECT count(*), count(*) FILTER ({column} = '{day}') FROM '{folder}/{table}.parquet'"
        ).fetchall()[0]
        row = found[table]
        assert (row["filas_tabla"], row["filas_lote"], row["filas_tipadas"]) == (total, batch, batch)
        assert 0 <= row["sin_fecha"] <= batch and (row["monto"] is None) == (table == "maestra_clientes")


def test_tables_without_batch_column_or_layout(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS sin_lote")
    lake = Lake(fresh_run_root(spark, "typing"), "sin_lote")
    columns = "id_cliente string, fecha_transaccion string, tipo_transaccion string, monto string, saldo_cuenta string, canal string"
    rows = spark.createDataFrame([("A", "2024-01-01", "PAGO", "1.5", "2", "WEB"), ("B", "x", None, None, None, None)], columns)
    path = f"{fresh_run_root(spark, 'plain')}/plain"
    rows.write.parquet(path)
    spark.sql(f"CREATE TABLE sin_lote.clientes_transacciones ({columns}) USING parquet LOCATION '{path}'")
    row = type_run_date(spark, " Clientes_Transacciones ", "2024-01-05", lake).first()
    assert tuple(row)[1:5] == (2, 2, 2, 1) and row["monto"] == 1.5
    with pytest.raises(ValueError, match="no typed layout"):
        type_run_date(spark, "otra", "2024-01-05", lake)


def test_each_batch_has_statistics_in_the_catalog(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS medidas")
    lake = Lake(fresh_run_root(spark, "statistics"), "medidas")
    stats = {r["fecha_rutina"]: r for r in partition_stats(spark, data_folder("sf0.001"), lake).collect()}
    day = max(stats)
    told = spark.sql(f"DESCRIBE EXTENDED medidas.rdv_clientes_transacciones PARTITION (fecha_rutina = '{day}')").collect()
    told = next(r["data_type"] for r in told if r["col_name"] == "Partition Statistics")
    assert told == f"{stats[day]['bytes']} bytes, {stats[day]['filas']} rows"


def test_stage_counts_show_rows_lost_in_typing(spark, sf001, monkeypatch):
    def lossy(raw, dataset):
        return conform(raw, dataset).where("monto IS NOT NULL")

    whole = {r["fecha_rutina"]: r for r in conforming.batch_stage_counts(spark, sf001).collect()}
    assert all(r["filas_tipadas"] == r["filas_lote"] for r in whole.values())
    monkeypatch.setattr(conforming, "conform", lossy)
    for r in conforming.batch_stage_counts(spark, sf001).collect():
        before = whole[r["fecha_rutina"]]
        assert r["filas_lote"] == before["filas_lote"]
        assert r["filas_tipadas"] == before["filas_tipadas"] - before["sin_monto"]
