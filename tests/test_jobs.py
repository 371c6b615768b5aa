"""Batch jobs: CSV landing, typing one batch, reruns and plan shape."""

import os
import tempfile
from churnlake.plans import star
from churnlake.sources.landing import resolve_dataset
from tests.conftest import plan_text

# Invented movements for the test.
CSV = (
    "id_cliente,fecha_transaccion,tipo_transaccion,monto,saldo_cuenta,canal\n"
    "C1,2024-12-01,COMPRA,\"S/ 1,234.50\",10,WEB\n"
    "C2,2024-12-02,RETIRO,12,50,POS\n"
)


def write_csv(text):
    folder = tempfile.mkdtemp(prefix="run-csv-")
    path = os.path.join(folder, "clientes_transacciones.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_resolve_dataset_is_lenient_but_exact_on_names():
    assert resolve_dataset(" in/2024/CLIENTES_TRANSACCIONES.CSV ") == "clientes_transacciones"
    assert resolve_dataset("maestra_clientes") == "maestra_clientes"
    for bad in ("otros.csv", "maestra_clientes.csv.gz"):
        try:
            resolve_dataset(bad)
        except ValueError:
            continue
        raise AssertionError(bad)


def test_batch_slice_reads_one_partition(spark, sf001):
    sliced = star.batch_slice(spark, sf001)
    plan = plan_text(sliced)
    assert "PartitionFilters: [isnotnull(fecha_rutina" in plan and "2024-12-15" in plan
    assert sliced.count() > 0
