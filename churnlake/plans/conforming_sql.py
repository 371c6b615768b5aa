"""Reference SQL (DuckDB) of the typing jobs."""

from churnlake.plans.sql_base import parse_date_sql, parse_money_sql, with_typed

RAW_TO_TYPED_TRANSACTIONS_SQL = with_typed("SELECT * FROM typed_tx")

RAW_TO_TYPED_CUSTOMERS_SQL = with_typed("SELECT * FROM typed_cust")

CONFORM_LEGACY_BATCHES_SQL = f"""SELECT id_cliente, {parse_date_sql('fecha_transaccion')} AS fecha_transaccion, tipo_transaccion,
       {parse_money_sql('monto')} AS monto, {parse_money_sql('saldo_cuenta')} AS saldo_cuenta, canal,
       fecha AS fecha_rutina
FROM transacciones_legado"""

BATCH_STAGE_COUNTS_SQL = with_typed(
    """SELECT fecha_rutina, (SELECT count(*) FROM clientes_transacciones) AS filas_tabla, count(*) AS filas_lote,
       count(*) AS filas_tipadas, count(*) FILTER (WHERE fecha_transaccion IS NULL) AS sin_fecha,
       count(*) FILTER (WHERE monto IS NULL) AS sin_monto
FROM typed_tx GROUP BY fecha_rutina"""
)
