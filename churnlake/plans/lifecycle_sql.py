"""Reference SQL (DuckDB) of the lifecycle queries, at the default as-of date."""

from churnlake.plans.sql_base import lifecycle_ctes, typed_ctes, with_lifecycle

CUSTOMER_360_SQL = with_lifecycle("SELECT * FROM c360")

DIM_CUSTOMER_SQL = with_lifecycle("SELECT * FROM dim")

FACT_ABANDONMENT_SQL = with_lifecycle("SELECT * FROM aband")

FACT_REACTIVATION_SQL = with_lifecycle("SELECT * FROM react")

ACTIVITY_GAPS_SQL = with_lifecycle(
    "SELECT id_cliente, fecha, movimientos, dias_desde_anterior FROM gaps"
)

ACTIVITY_EPISODES_SQL = with_lifecycle(
    "SELECT id_cliente, episodio, inicio, fin, dias_activos, movimientos, monto_total FROM episodes"
)

AT_RISK_CUSTOMERS_SQL = with_lifecycle(
    """SELECT id_cliente, nombre_completo, segmento_cliente, dias_sin_transaccion, total_transacciones, monto_total,
       CAST(60 - dias_sin_transaccion AS INTEGER) AS dias_para_abandono
FROM c360 WHERE dias_sin_transaccion BETWEEN 30 AND 59
ORDER BY dias_sin_transaccion DESC, id_cliente"""
)

STATUS_BY_SEGMENT_SQL = with_lifecycle(
    """SELECT segmento_cliente, estado_cliente, count(*) AS clientes,
       count(*) / sum(count(*)) OVER (PARTITION BY segmento_cliente) AS share
FROM c360 GROUP BY segmento_cliente, estado_cliente"""
)

ABANDONMENT_BY_CITY_SQL = with_lifecycle(
    """SELECT ciudad, count(*) AS clientes, count(*) FILTER (WHERE estado_cliente = 'abandonado') AS abandonados,
       count(*) FILTER (WHERE estado_cliente = 'abandonado') / count(*) AS tasa_abandono
FROM c360 GROUP BY ciudad"""
)

ABANDONMENT_BY_AGE_BAND_SQL = with_lifecycle(
    """SELECT CAST(floor(edad / 10.0) * 10 AS INTEGER) AS banda_edad, count(*) AS clientes,
       count(*) FILTER (WHERE estado_cliente = 'abandonado') AS abandonados,
       count(*) FILTER (WHERE estado_cliente = 'abandonado') / count(*) AS tasa_abandono,
       avg(edad) AS edad_media
FROM c360 GROUP BY 1"""
)

REACTIVATION_BY_SEGMENT_SQL = with_lifecycle(
    """SELECT d.segmento_cliente, count(*) AS reactivaciones, count(DISTINCT r.id_cliente) AS clientes_reactivados,
       avg(r.dias_abandono) AS promedio_dias_abandono, avg(CAST(r.monto_post_reactivacion AS DOUBLE)) AS promedio_monto_post
FROM react r JOIN dim d USING (id_cliente)
GROUP BY d.segmento_cliente
ORDER BY reactivaciones DESC, d.segmento_cliente NULLS LAST"""
)

GAP_LENGTH_DISTRIBUTION_SQL = with_lifecycle(
    """SELECT CAST(floor(dias_abandono / 30.0) * 30 AS INTEGER) AS desde_dias, count(*) AS reactivaciones,
       count(DISTINCT id_cliente) AS clientes, avg(transacciones_post_reactivacion) AS promedio_post
FROM react GROUP BY 1"""
)

LATEST_BALANCE_SQL = with_lifecycle(
    """SELECT u.id_cliente, a.last_d AS ultima_transaccion, count(*) AS movimientos_ultimo_dia,
       min(u.saldo_cuenta) AS saldo_min, max(u.saldo_cuenta) AS saldo_max
FROM used u JOIN act a ON a.id_cliente = u.id_cliente AND u.fecha_transaccion = a.last_d
WHERE u.id_cliente IN (SELECT id_cliente FROM cust)
GROUP BY u.id_cliente, a.last_d"""
)

CHANNEL_MIX_BY_STATUS_SQL = with_lifecycle(
    """SELECT c.estado_cliente, u.canal, count(*) AS movimientos, CAST(sum(u.monto) AS DECIMAL(28,2)) AS monto_total,
       count(DISTINCT u.id_cliente) AS clientes
FROM used u JOIN c360 c USING (id_cliente)
GROUP BY c.estado_cliente, u.canal"""
)

MONTHLY_RETURNS_SQL = with_lifecycle(
    """, months AS (
  SELECT strftime(m, '%Y-%m') AS mes
  FROM (SELECT unnest(generate_series(date_trunc('month', min(fecha)), date_trunc('month', DATE '2024-12-15'),
                                      INTERVAL 1 MONTH)) AS m FROM days)
), r AS (
  SELECT strftime(fecha_reactivacion, '%Y-%m') AS mes, count(*) AS n FROM react GROUP BY 1
), a AS (
  SELECT strftime(fecha + INTERVAL 60 DAY, '%Y-%m') AS mes, count(*) AS n FROM gaps
  WHERE fecha + INTERVAL 60 DAY <= DATE '2024-12-15' AND (siguiente IS NULL OR siguiente > fecha + INTERVAL 60 DAY)
  GROUP BY 1
)
SELECT months.mes, coalesce(r.n, 0) AS reactivaciones, coalesce(a.n, 0) AS nuevos_abandonos
FROM months LEFT JOIN r USING (mes) LEFT JOIN a USING (mes)"""
)

COHORT_RETENTION_SQL = with_lifecycle(
    """, members AS (
  SELECT id_cliente, year(fecha_alta_cliente) * 12 + month(fecha_alta_cliente) - 1 AS cn
  FROM cust WHERE fecha_alta_cliente BETWEEN DATE '2023-01-01' AND DATE '2024-12-15'
), sizes AS (SELECT cn, count(*) AS clientes_cohorte FROM members GROUP BY cn),
grid AS (
  SELECT cn, clientes_cohorte, unnest(range(0, (2024 * 12 + 12 - 1) - cn + 1)) AS mes_offset FROM sizes
), active AS (
  SELECT DISTINCT id_cliente, year(fecha) * 12 + month(fecha) - 1 AS mn FROM days
), hits AS (
  SELECT m.cn, a.mn - m.cn AS mes_offset, count(*) AS activos
  FROM active a JOIN members m USING (id_cliente) WHERE a.mn >= m.cn GROUP BY 1, 2
)
SELECT printf('%04d-%02d', g.cn // 12, g.cn % 12 + 1) AS cohorte, CAST(g.mes_offset AS INTEGER) AS mes_offset,
       g.clientes_cohorte, coalesce(h.activos, 0) AS activos, coalesce(h.activos, 0) / g.clientes_cohorte AS tasa
FROM grid g LEFT JOIN hits h ON h.cn = g.cn AND h.mes_offset = g.mes_offset"""
)

STATUS_TRANSITION_MATRIX_SQL = (
    f"WITH {typed_ctes()},{lifecycle_ctes('2024-12-15')},{lifecycle_ctes('2024-11-15', '_desde')}\n"
    """SELECT coalesce(d.estado_cliente, 'nuevo') AS estado_antes, h.estado_cliente AS estado_despues, count(*) AS clientes
FROM c360 h LEFT JOIN c360_desde d USING (id_cliente)
GROUP BY 1, 2"""
)

ABANDONMENT_BY_TENURE_BAND_SQL = with_lifecycle(
    """SELECT CAST(floor(antiguedad_dias / 365.0) AS INTEGER) AS antiguedad_anios, count(*) AS clientes,
       count(*) FILTER (WHERE estado_cliente = 'abandonado') AS abandonados,
       count(*) FILTER (WHERE estado_cliente = 'abandonado') / count(*) AS tasa_abandono
FROM c360 GROUP BY 1"""
)

SEGMENT_MIGRATION_SQL = with_lifecycle(
    """, winners AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY id_cliente, fecha_rutina
        ORDER BY fecha_alta_cliente DESC NULLS LAST, nombre_completo DESC NULLS LAST, segmento_cliente DESC NULLS LAST,
                 ciudad DESC NULLS LAST, genero DESC NULLS LAST, fecha_nacimiento DESC NULLS LAST) AS rn
    FROM typed_cust WHERE id_cliente IS NOT NULL AND fecha_rutina <= '2024-12-15') WHERE rn = 1
), flagged AS (
  SELECT *, lag(struct_pack(nombre_completo, fecha_nacimiento, genero, ciudad, segmento_cliente, fecha_alta_cliente))
              OVER (PARTITION BY id_cliente ORDER BY fecha_rutina) AS prev
  FROM winners
), versions AS (
  SELECT id_cliente, fecha_rutina, segmento_cliente,
         lag(segmento_cliente) OVER (PARTITION BY id_cliente ORDER BY fecha_rutina) AS segmento_anterior,
         row_number() OVER (PARTITION BY id_cliente ORDER BY fecha_rutina) AS k
  FROM flagged
  WHERE prev IS NULL OR prev IS DISTINCT FROM
        struct_pack(nombre_completo, fecha_nacimiento, genero, ciudad, segmento_cliente, fecha_alta_cliente)
), movers AS (
  SELECT DISTINCT id_cliente, segmento_anterior, segmento_cliente AS segmento_nuevo FROM versions
  WHERE k > 1 AND segmento_anterior IS DISTINCT FROM segmento_cliente
)
SELECT m.segmento_anterior, m.segmento_nuevo, count(*) AS clientes,
       count(*) FILTER (WHERE c.estado_cliente = 'abandonado') AS abandonados,
       count(*) FILTER (WHERE c.estado_cliente = 'abandonado') / count(*) AS tasa_abandono
FROM movers m LEFT JOIN c360 c USING (id_cliente)
GROUP BY 1, 2"""
)

CHANNEL_SHIFT_BEFORE_ABANDONMENT_SQL = with_lifecycle(
    """SELECT u.canal,
       count(*) FILTER (WHERE u.fecha_transaccion > a.ultima_transaccion - INTERVAL 90 DAY) AS movimientos_finales,
       count(*) FILTER (WHERE u.fecha_transaccion <= a.ultima_transaccion - INTERVAL 90 DAY) AS movimientos_previos,
       count(*) FILTER (WHERE u.fecha_transaccion > a.ultima_transaccion - INTERVAL 90 DAY) / count(*) AS fraccion_final,
       count(DISTINCT u.id_cliente) AS clientes
FROM used u JOIN aband a USING (id_cliente)
GROUP BY u.canal"""
)
