"""Table layouts, dataset names and the business constants shared by every layer."""

from __future__ import annotations

from pyspark.sql import types as T

TRANSACTIONS = "clientes_transacciones"
CUSTOMERS = "maestra_clientes"
LEGACY_TRANSACTIONS = "transacciones_legado"
ARRIVAL_EVENTS = "eventos_llegada"
LANDING_FILES = "archivos_landing"
CHANNEL_CATEGORIES = "categorias_canal"
TYPE_CATEGORIES = "categorias_tipo"

DATASETS = (TRANSACTIONS, CUSTOMERS)

BATCH = "fecha_rutina"
LEGACY_BATCH = "fecha"

TRANSACTION_COLUMNS = (
    "id_cliente",
    "fecha_transaccion",
    "tipo_transaccion",
    "monto",
    "saldo_cuenta",
    "canal",
)
CUSTOMER_COLUMNS = (
    "id_cliente",
    "nombre_completo",
    "fecha_nacimiento",
    "genero",
    "ciudad",
    "segmento_cliente",
    "fecha_alta_cliente",
)
DATASET_COLUMNS = {TRANSACTIONS: TRANSACTION_COLUMNS, CUSTOMERS: CUSTOMER_COLUMNS}

MONEY = T.DecimalType(18, 2)
MONEY_TOTAL = T.DecimalType(28, 2)

# Lifecycle thresholds in idle days: under INACTIVE_DAYS is active, ABANDONED_DAYS or more is abandoned.
INACTIVE_DAYS = 30
ABANDONED_DAYS = 60

# Lifecycle status labels.
ACTIVE = "activo"
INACTIVE = "inactivo"
ABANDONED = "abandonado"
NEW = "nuevo"

# Category assigned to channel and transaction-type codes missing from their lookup.
OTHER_CATEGORY = "otro"

# Spanish month names, January to December, as used by the calendar dimension.
SPANISH_MONTHS = (
    "enero", "febrero", "marzo", "abril", "mayo", "junio",
    "julio", "agosto", "septiembre", "octubre", "noviembre", "diciembre",
)
# Spanish three-letter month abbreviations, January to December, used in report labels.
SPANISH_MONTH_ABBREVIATIONS = (
    "Ene", "Feb", "Mar", "Abr", "May", "Jun", "Jul", "Ago", "Sep", "Oct", "Nov", "Dic",
)


def raw_schema(dataset: str, with_batch: bool = False) -> T.StructType:
    """All-text schema of a landing file (or raw table when ``with_batch``); never inferred."""
    names = columns_of(dataset) + ((BATCH,) if with_batch else ())
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


def columns_of(dataset: str) -> tuple[str, ...]:
    key = dataset.strip().lower()
    if key not in DATASET_COLUMNS:
        raise ValueError(f"unknown dataset {dataset!r}; expected one of {sorted(DATASET_COLUMNS)}")
    return DATASET_COLUMNS[key]


TYPED_TRANSACTIONS = T.StructType(
    [
        T.StructField("id_cliente", T.StringType()),
        T.StructField("fecha_transaccion", T.DateType()),
        T.StructField("tipo_transaccion", T.StringType()),
        T.StructField("monto", MONEY),
        T.StructField("saldo_cuenta", MONEY),
        T.StructField("canal", T.StringType()),
        T.StructField(BATCH, T.StringType()),
    ]
)
TYPED_CUSTOMERS = T.StructType(
    [
        T.StructField("id_cliente", T.StringType()),
        T.StructField("nombre_completo", T.StringType()),
        T.StructField("fecha_nacimiento", T.DateType()),
        T.StructField("genero", T.StringType()),
        T.StructField("ciudad", T.StringType()),
        T.StructField("segmento_cliente", T.StringType()),
        T.StructField("fecha_alta_cliente", T.DateType()),
        T.StructField(BATCH, T.StringType()),
    ]
)
