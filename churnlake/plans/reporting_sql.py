"""Reference SQL (DuckDB) of the standard reports, at the default as-of date."""

from churnlake.plans.sql_base import with_lifecycle

PREVIEW_CUSTOMERS_SQL = with_lifecycle("SELECT * FROM dim ORDER BY id_cliente LIMIT 10")

SEGMENT_DISTRIBUTION_SQL = with_lifecycle(
    """SELECT segmento_cliente, count(*) AS total_clientes FROM dim
GROUP BY segmento_cliente ORDER BY total_clientes DESC, segmento_cliente NULLS LAST"""
)

LIFECYCLE_SUMMARY_SQL = with_lifecycle(
    """, seg AS (
  SELECT d.segmento_cliente FROM aband f JOIN dim d USING (id_cliente)
  GROUP BY d.segmento_cliente ORDER BY count(DISTINCT f.id_cliente) DESC, d.segmento_cliente NULLS LAST LIMIT 1
)
SELECT (SELECT count(*) FROM aband) AS abandonados,
       (SELECT avg(dias_sin_transaccion) FROM aband) AS promedio_dias_sin_transaccion,
       (SELECT count(*) FROM react) AS reactivaciones,
       (SELECT count(DISTINCT id_cliente) FROM react) AS clientes_reactivados,
       (SELECT avg(dias_abandono) FROM react) AS promedio_dias_abandono,
       (SELECT avg(transacciones_post_reactivacion) FROM react) AS promedio_transacciones_post,
       (SELECT avg(CAST(monto_post_reactivacion AS DOUBLE)) FROM react) AS promedio_monto_post,
       (SELECT segmento_cliente FROM seg) AS segmento_mas_abandono"""
)
