"""Reference SQL (DuckDB) of the movement data-quality queries."""

from churnlake.plans.sql_base import master_cte, parse_date_sql, parse_money_sql, typed_ctes, with_typed

_PLAIN_AMOUNT = r"^(S/|\$)? ?-?(([0-9]{1,3}(,[0-9]{3})+|[0-9]+)(\.[0-9]*)?|\.[0-9]+)$"

VALIDATE_TRANSACTIONS_SQL = f"""SELECT id_cliente, fecha_transaccion, tipo_transaccion, monto, saldo_cuenta, canal, fecha_rutina,
       list_filter([
         CASE WHEN id_cliente IS NULL OR trim(id_cliente) = '' THEN 'missing_id' END,
         CASE WHEN d IS NULL THEN 'bad_date' END,
         CASE WHEN d > CAST(fecha_rutina AS DATE) THEN 'future_date' END,
         CASE WHEN m IS NULL THEN 'bad_amount' END,
         CASE WHEN m IS NOT NULL AND NOT regexp_matches(monto, '{_PLAIN_AMOUNT}') THEN 'ambiguous_amount' END
       ], lambda x: x IS NOT NULL) AS motivos
FROM (SELECT *, {parse_date_sql('fecha_transaccion')} AS d, {parse_money_sql('monto')} AS m FROM clientes_transacciones)"""

DUPLICATE_MOVEMENTS_SQL = """SELECT id_cliente, fecha_transaccion, tipo_transaccion, monto, saldo_cuenta, canal, fecha_rutina,
       count(*) AS veces
FROM clientes_transacciones GROUP BY ALL HAVING count(*) >= 2"""

ORPHAN_MOVEMENTS_SQL = f"""WITH {typed_ctes()},{master_cte('cust', '2024-12-15')}
SELECT id_cliente, count(*) AS movimientos, min(fecha_rutina) AS primer_lote, max(fecha_rutina) AS ultimo_lote
FROM clientes_transacciones
WHERE fecha_rutina <= '2024-12-15' AND id_cliente IS NOT NULL AND id_cliente NOT IN (SELECT id_cliente FROM cust)
GROUP BY id_cliente"""

LATE_ARRIVALS_SQL = with_typed(
    """SELECT fecha_rutina, count(*) FILTER (WHERE delay >= 7) AS tardias, CAST(max(delay) AS INTEGER) AS max_retraso,
       count(*) FILTER (WHERE delay < 0) AS futuras
FROM (SELECT fecha_rutina, date_diff('day', fecha_transaccion, CAST(fecha_rutina AS DATE)) AS delay
      FROM typed_tx WHERE fecha_transaccion IS NOT NULL)
GROUP BY fecha_rutina HAVING count(*) FILTER (WHERE delay >= 7) > 0"""
)

BATCH_ALERTS_SQL = f"""WITH {typed_ctes()},
batches AS (
  SELECT {parse_date_sql('fecha_rutina')} AS d, count(*) AS filas,
         count(*) FILTER (WHERE id_cliente IS NOT NULL AND fecha_transaccion IS NOT NULL) AS utiles
  FROM typed_tx GROUP BY 1
),
days AS (
  SELECT CAST(unnest(generate_series(min(d), DATE '2024-12-15', INTERVAL 1 DAY)) AS DATE) AS d FROM batches
),
counts AS (
  SELECT d, coalesce(filas, 0) AS filas, coalesce(utiles, 0) AS utiles FROM days LEFT JOIN batches USING (d)
),
usual AS (
  SELECT *, CASE WHEN row_number() OVER (ORDER BY d) > 28
                 THEN median(utiles) OVER (ORDER BY d ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) END AS mediana
  FROM counts
)
SELECT CAST(d AS VARCHAR) AS fecha_rutina, filas, utiles, mediana,
       CASE WHEN filas = 0 THEN 'falta' WHEN utiles < mediana / 2 THEN 'bajo' WHEN utiles > mediana * 2 THEN 'alto' END AS alerta
FROM usual"""
