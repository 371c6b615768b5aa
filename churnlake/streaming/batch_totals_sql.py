"""Reference SQL (DuckDB) of the streaming batch totals, over the whole movement table."""

from churnlake.plans.sql_base import with_typed

STREAMING_BATCH_TOTALS_SQL = with_typed(
    """SELECT fecha_rutina, canal, count(*) AS movimientos, CAST(sum(monto) AS DECIMAL(28,2)) AS monto_total,
       count(*) FILTER (WHERE monto IS NULL) AS sin_monto
FROM typed_tx GROUP BY fecha_rutina, canal"""
)
