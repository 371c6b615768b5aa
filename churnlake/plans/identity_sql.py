"""Reference SQL (DuckDB) of the unified customer ids."""

from churnlake.plans.sql_base import lifecycle_ctes, typed_ctes

_BLANK = r"[\s\x{0B}\x{85}\p{Z}]+"
_UNIFIED = (
    f"nullif(translate(regexp_replace(id_cliente, '^{_BLANK}|{_BLANK}$', '', 'g'), "
    "'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '')"
)

UNIFY_CUSTOMER_IDS_SQL = f"""WITH {typed_ctes()},{lifecycle_ctes()},
spelt AS (
  SELECT {_UNIFIED} AS id, id_cliente, 1 AS moved FROM used
  UNION ALL
  SELECT {_UNIFIED}, id_cliente, 0 FROM typed_cust WHERE fecha_rutina <= '2024-12-15' AND id_cliente IS NOT NULL
),
master AS (SELECT DISTINCT {_UNIFIED} AS id FROM typed_cust WHERE fecha_rutina <= '2024-12-15'),
moves AS (
  SELECT {_UNIFIED} AS id, count(*) AS n, max(fecha_transaccion) AS last_d FROM used GROUP BY 1
)
SELECT m.id AS id_cliente, coalesce(v.n, 0) AS total_transacciones, v.last_d AS ultima_transaccion,
       CASE WHEN date_diff('day', v.last_d, DATE '2024-12-15') < 30 THEN 'activo'
            WHEN date_diff('day', v.last_d, DATE '2024-12-15') >= 60 THEN 'abandonado' ELSE 'inactivo' END AS estado_cliente,
       (SELECT count(DISTINCT s.id_cliente) FROM spelt s WHERE s.id = m.id) AS escrituras,
       (SELECT count(*) FROM spelt s WHERE s.id = m.id AND s.moved = 1 AND s.id_cliente != m.id) AS recuperadas,
       c.estado_cliente AS estado_anterior
FROM master m LEFT JOIN moves v ON v.id = m.id LEFT JOIN c360 c ON c.id_cliente = m.id
WHERE m.id IS NOT NULL"""
