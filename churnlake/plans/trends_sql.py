"""Reference SQL (DuckDB) of the activity-trend queries with exact results."""

from churnlake.plans.sql_base import with_lifecycle, with_typed

MONTHLY_ACTIVITY_TREND_SQL = with_lifecycle(
    """SELECT strftime(fecha_transaccion, '%Y-%m') AS mes, count(DISTINCT id_cliente) AS clientes_activos,
       count(*) AS movimientos, CAST(sum(monto) AS DECIMAL(28,2)) AS monto_total
FROM used GROUP BY 1"""
)

CUSTOMER_MONTHLY_ACTIVITY_SQL = with_lifecycle(
    """SELECT id_cliente, strftime(fecha_transaccion, '%Y-%m') AS mes, count(*) AS movimientos,
       CAST(sum(monto) AS DECIMAL(28,2)) AS monto_total, count(DISTINCT fecha_transaccion) AS dias_activos
FROM used GROUP BY 1, 2"""
)

CHANNEL_TYPE_CUBE_SQL = with_typed(
    """SELECT mes, canal, tipo_transaccion, CAST(grouping(mes, canal, tipo_transaccion) AS INTEGER) AS nivel,
       count(*) AS movimientos, CAST(sum(monto) AS DECIMAL(28,2)) AS monto_total
FROM (SELECT strftime(fecha_transaccion, '%Y-%m') AS mes, canal, tipo_transaccion, monto FROM typed_tx
      WHERE fecha_rutina <= '2024-12-15' AND fecha_transaccion IS NOT NULL AND fecha_transaccion <= DATE '2024-12-15')
GROUP BY CUBE (mes, canal, tipo_transaccion)"""
)
