"""Reference SQL (DuckDB) of the star tables and the reports read from them (first build,
default as-of date)."""

from churnlake.plans.sql_base import lifecycle_ctes, typed_ctes, with_typed

_MOVES = "(SELECT * FROM typed_tx WHERE fecha_rutina <= '2024-12-15')"

DIM_TIME_SQL = with_typed(
    f"""SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS fecha_id, CAST(d AS DATE) AS fecha,
       CAST(year(d) AS INTEGER) AS anio, CAST(month(d) AS INTEGER) AS mes, CAST(day(d) AS INTEGER) AS dia,
       ['enero', 'febrero', 'marzo', 'abril', 'mayo', 'junio', 'julio', 'agosto', 'septiembre', 'octubre',
        'noviembre', 'diciembre'][month(d)] AS nombre_mes
FROM (SELECT unnest(generate_series(min(fecha_transaccion), max(fecha_transaccion), INTERVAL 1 DAY)) AS d
      FROM {_MOVES} m WHERE fecha_transaccion IS NOT NULL)"""
)


def _code_dimension_sql(col: str, key: str, lookup: str) -> str:
    return with_typed(
        f"""SELECT CAST(CASE WHEN v IS NULL THEN 0 ELSE row_number() OVER (PARTITION BY v IS NULL ORDER BY v) END AS INTEGER)
         AS {key}, v AS {col}, coalesce(l.categoria, 'otro') AS categoria
FROM (SELECT DISTINCT {col} AS v FROM {_MOVES} m) LEFT JOIN {lookup} l ON l.{col} = v"""
    )


DIM_CHANNEL_SQL = _code_dimension_sql("canal", "canal_id", "categorias_canal")
DIM_TRANSACTION_TYPE_SQL = _code_dimension_sql("tipo_transaccion", "tipo_id", "categorias_tipo")


def _fact_body() -> str:
    return f"""
moves AS {_MOVES},
ch AS (SELECT canal, row_number() OVER (ORDER BY canal) AS canal_id FROM (SELECT DISTINCT canal FROM moves WHERE canal IS NOT NULL)),
ty AS (SELECT tipo_transaccion, row_number() OVER (ORDER BY tipo_transaccion) AS tipo_id
       FROM (SELECT DISTINCT tipo_transaccion FROM moves WHERE tipo_transaccion IS NOT NULL)),
fact AS (
  SELECT m.id_cliente,
         CAST(year(m.fecha_transaccion) * 10000 + month(m.fecha_transaccion) * 100 + day(m.fecha_transaccion) AS INTEGER)
           AS fecha_id,
         CAST(coalesce(ch.canal_id, 0) AS INTEGER) AS canal_id, CAST(coalesce(ty.tipo_id, 0) AS INTEGER) AS tipo_id,
         m.monto, m.saldo_cuenta AS saldo, m.fecha_rutina
  FROM moves m LEFT JOIN ch ON ch.canal = m.canal LEFT JOIN ty ON ty.tipo_transaccion = m.tipo_transaccion
)"""


def _fact_ctes() -> str:
    return f"WITH {typed_ctes()},{_fact_body()}"


FACT_TRANSACTIONS_SQL = _fact_ctes() + "\nSELECT * FROM fact"

BATCH_SLICE_SQL = _fact_ctes() + "\nSELECT id_cliente, fecha_id, monto FROM fact WHERE fecha_rutina = '2024-12-15'"

BATCH_RECONCILIATION_SQL = with_typed(
    """SELECT r.fecha_rutina, r.n AS filas_raw, t.n AS filas_tipadas, t.n AS filas_fact,
       CAST(t.amt AS DECIMAL(28,2)) AS monto_tipado, CAST(t.amt AS DECIMAL(28,2)) AS monto_fact, t.sin_monto,
       r.n = t.n AS cuadra
FROM (SELECT fecha_rutina, count(*) AS n FROM clientes_transacciones WHERE fecha_rutina <= '2024-12-15' GROUP BY 1) r
JOIN (SELECT fecha_rutina, count(*) AS n, sum(monto) AS amt, count(*) FILTER (WHERE monto IS NULL) AS sin_monto
      FROM typed_tx WHERE fecha_rutina <= '2024-12-15' GROUP BY 1) t USING (fecha_rutina)"""
)

STAR_VIEW_SQL = (
    f"WITH {typed_ctes()},{lifecycle_ctes()},{_fact_body()}"
    + """
SELECT f.id_cliente, d.nombre_completo, d.segmento_cliente, CAST(strptime(CAST(f.fecha_id AS VARCHAR), '%Y%m%d') AS DATE)
       AS fecha, CAST(f.fecha_id // 10000 AS INTEGER) AS anio, CAST(f.fecha_id // 100 % 100 AS INTEGER) AS mes,
       ['enero', 'febrero', 'marzo', 'abril', 'mayo', 'junio', 'julio', 'agosto', 'septiembre', 'octubre',
        'noviembre', 'diciembre'][f.fecha_id // 100 % 100] AS nombre_mes,
       ch.canal, coalesce(lc.categoria, 'otro') AS categoria_canal, ty.tipo_transaccion,
       coalesce(lt.categoria, 'otro') AS categoria_tipo, f.monto, f.saldo, f.fecha_rutina
FROM fact f
LEFT JOIN dim d USING (id_cliente)
LEFT JOIN (SELECT canal, canal_id FROM ch UNION ALL SELECT NULL, 0) ch ON ch.canal_id = f.canal_id
LEFT JOIN categorias_canal lc ON lc.canal = ch.canal
LEFT JOIN (SELECT tipo_transaccion, tipo_id FROM ty UNION ALL SELECT NULL, 0) ty ON ty.tipo_id = f.tipo_id
LEFT JOIN categorias_tipo lt ON lt.tipo_transaccion = ty.tipo_transaccion"""
)
