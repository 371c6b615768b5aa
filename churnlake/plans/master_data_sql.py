"""Reference SQL (DuckDB) of the customer-master queries."""

from churnlake.plans.sql_base import master_cte, parse_date_sql, typed_ctes

CUSTOMER_MASTER_UPSERT_SQL = f"WITH {typed_ctes()},{master_cte('cust', '2024-12-15')}\nSELECT * FROM cust"

CUSTOMER_HISTORY_SQL = f"""WITH {typed_ctes()},
winners AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY id_cliente, fecha_rutina
        ORDER BY fecha_alta_cliente DESC NULLS LAST, nombre_completo DESC NULLS LAST, segmento_cliente DESC NULLS LAST,
                 ciudad DESC NULLS LAST, genero DESC NULLS LAST, fecha_nacimiento DESC NULLS LAST) AS rn
    FROM typed_cust WHERE id_cliente IS NOT NULL) WHERE rn = 1
),
flagged AS (
  SELECT *, lag(struct_pack(nombre_completo, fecha_nacimiento, genero, ciudad, segmento_cliente, fecha_alta_cliente))
              OVER (PARTITION BY id_cliente ORDER BY fecha_rutina) AS prev
  FROM winners
),
opened AS (
  SELECT * FROM flagged
  WHERE prev IS NULL OR prev IS DISTINCT FROM
        struct_pack(nombre_completo, fecha_nacimiento, genero, ciudad, segmento_cliente, fecha_alta_cliente)
)
SELECT id_cliente, fecha_rutina AS valido_desde,
       lead(fecha_rutina) OVER (PARTITION BY id_cliente ORDER BY fecha_rutina) AS valido_hasta,
       lead(fecha_rutina) OVER (PARTITION BY id_cliente ORDER BY fecha_rutina) IS NULL AS vigente,
       nombre_completo, fecha_nacimiento, genero, ciudad, segmento_cliente, fecha_alta_cliente
FROM opened"""

MOVEMENTS_WITH_PAST_SEGMENT_SQL = f"""WITH {typed_ctes()},
history AS ({CUSTOMER_HISTORY_SQL})
SELECT t.id_cliente, t.fecha_transaccion, t.tipo_transaccion, t.canal, t.monto, h.segmento_cliente, h.ciudad,
       h.valido_desde, t.fecha_rutina
FROM typed_tx t LEFT JOIN history h
  ON h.id_cliente = t.id_cliente AND h.valido_desde <= CAST(t.fecha_transaccion AS VARCHAR)
 AND (h.valido_hasta IS NULL OR CAST(t.fecha_transaccion AS VARCHAR) < h.valido_hasta)"""

MASTER_CONFLICTS_SQL = """SELECT id_cliente, fecha_rutina, sum(n) AS filas, count(*) AS versiones
FROM (SELECT id_cliente, nombre_completo, fecha_nacimiento, genero, ciudad, segmento_cliente, fecha_alta_cliente,
             fecha_rutina, count(*) AS n
      FROM maestra_clientes WHERE id_cliente IS NOT NULL GROUP BY ALL)
GROUP BY id_cliente, fecha_rutina HAVING count(*) >= 2"""

_CLEAN = "nullif(trim(regexp_replace({c}, '[\\s\\x{{0B}}\\x{{85}}\\p{{Z}}]+', ' ', 'g'), ' '), '')"

NORMALIZE_CUSTOMER_TEXT_SQL = f"""SELECT {_CLEAN.format(c='id_cliente')} AS id_cliente,
       {_CLEAN.format(c='nombre_completo')} AS nombre_completo, fecha_nacimiento,
       {_CLEAN.format(c='genero')} AS genero, {_CLEAN.format(c='ciudad')} AS ciudad,
       {_CLEAN.format(c='segmento_cliente')} AS segmento_cliente, fecha_alta_cliente, fecha_rutina
FROM maestra_clientes"""

VALIDATE_CUSTOMERS_SQL = f"""WITH {typed_ctes()},
spread AS (
  SELECT id_cliente, fecha_rutina
  FROM (SELECT DISTINCT id_cliente, nombre_completo, fecha_nacimiento, genero, ciudad, segmento_cliente,
                        fecha_alta_cliente, fecha_rutina FROM maestra_clientes WHERE id_cliente IS NOT NULL)
  GROUP BY 1, 2 HAVING count(*) >= 2
),
checked AS (
  SELECT m.*,
         {parse_date_sql('m.fecha_nacimiento')} AS nac, {parse_date_sql('m.fecha_alta_cliente')} AS alta,
         s.id_cliente IS NOT NULL AS conflicto
  FROM maestra_clientes m LEFT JOIN spread s ON s.id_cliente = m.id_cliente AND s.fecha_rutina = m.fecha_rutina
)
SELECT id_cliente, nombre_completo, fecha_nacimiento, genero, ciudad, segmento_cliente, fecha_alta_cliente, fecha_rutina,
       list_filter([
         CASE WHEN id_cliente IS NULL OR trim(id_cliente) = '' THEN 'missing_id' END,
         CASE WHEN (fecha_nacimiento IS NOT NULL AND nac IS NULL) OR (fecha_alta_cliente IS NOT NULL AND alta IS NULL)
              THEN 'bad_date' END,
         CASE WHEN fecha_nacimiento IS NULL OR fecha_nacimiento = '' OR fecha_alta_cliente IS NULL OR fecha_alta_cliente = ''
              THEN 'missing_date' END,
         CASE WHEN alta > CAST(fecha_rutina AS DATE) OR nac > alta THEN 'future_date' END,
         CASE WHEN conflicto THEN 'conflict' END
       ], lambda x: x IS NOT NULL) AS motivos
FROM checked"""
