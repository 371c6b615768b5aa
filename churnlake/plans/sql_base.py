"""Shared DuckDB SQL building blocks for the reference SQL of the queries.

The reference SQL states in plain SQL what each query returns, over the source tables
registered as views under their own names; tests compare every query with it.
"""

from __future__ import annotations

from churnlake import DEFAULT_AS_OF


def parse_date_sql(col: str) -> str:
    """Exactly ``yyyy-MM-dd`` naming a real day, else NULL."""
    return (
        f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({col}, '%Y-%m-%d') AS DATE) END"
    )


def parse_money_sql(col: str) -> str:
    """Digits, '.' and '-' kept, then decimal(18,2); NULL when malformed."""
    return f"TRY_CAST(regexp_replace({col}, '[^0-9.\\-]', '', 'g') AS DECIMAL(18,2))"


def ymd_sql(col: str) -> str:
    return f"(year({col}) * 10000 + month({col}) * 100 + day({col}))"


def typed_ctes() -> str:
    """``typed_tx`` and ``typed_cust``: all batches, typed."""
    return f"""
typed_tx AS (
  SELECT id_cliente, {parse_date_sql('fecha_transaccion')} AS fecha_transaccion, tipo_transaccion,
         {parse_money_sql('monto')} AS monto, {parse_money_sql('saldo_cuenta')} AS saldo_cuenta,
         canal, fecha_rutina
  FROM clientes_transacciones
),
typed_cust AS (
  SELECT id_cliente, nombre_completo, {parse_date_sql('fecha_nacimiento')} AS fecha_nacimiento, genero,
         ciudad, segmento_cliente, {parse_date_sql('fecha_alta_cliente')} AS fecha_alta_cliente, fecha_rutina
  FROM maestra_clientes
)"""


def master_cte(name: str, run_date: str) -> str:
    """``name``: current master as of ``run_date``, latest delivery winning."""
    return f"""
{name}_ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY id_cliente
      ORDER BY fecha_rutina DESC, fecha_alta_cliente DESC NULLS LAST, nombre_completo DESC NULLS LAST,
               segmento_cliente DESC NULLS LAST, ciudad DESC NULLS LAST, genero DESC NULLS LAST,
               fecha_nacimiento DESC NULLS LAST) AS rn
  FROM typed_cust WHERE id_cliente IS NOT NULL AND fecha_rutina <= '{run_date}'
),
{name}_deliveries AS (
  SELECT id_cliente, min(fecha_rutina) AS primera_entrega, count(DISTINCT fecha_rutina) AS entregas
  FROM typed_cust WHERE id_cliente IS NOT NULL AND fecha_rutina <= '{run_date}' GROUP BY id_cliente
),
{name} AS (
  SELECT r.id_cliente, r.nombre_completo, r.fecha_nacimiento, r.genero, r.ciudad, r.segmento_cliente,
         r.fecha_alta_cliente, r.fecha_rutina, d.primera_entrega, d.entregas
  FROM {name}_ranked r JOIN {name}_deliveries d USING (id_cliente) WHERE r.rn = 1
)"""


def lifecycle_ctes(as_of: str = DEFAULT_AS_OF, suffix: str = "") -> str:
    """``used``, ``cust``, ``c360``, ``days``, ``episodes``, ``react`` as of ``as_of``.

    ``suffix`` renames every CTE (for two dates in one statement); the typed CTEs are
    not included.
    """
    s = suffix
    ref = f"DATE '{as_of}'"
    return f"""
used{s} AS (
  SELECT * FROM typed_tx
  WHERE fecha_rutina <= '{as_of}' AND id_cliente IS NOT NULL AND fecha_transaccion IS NOT NULL
    AND fecha_transaccion <= {ref}
),
{master_cte('cust' + s, as_of)},
act{s} AS (
  SELECT id_cliente, count(*) AS n, sum(monto) AS amt, min(fecha_transaccion) AS first_d,
         max(fecha_transaccion) AS last_d
  FROM used{s} GROUP BY id_cliente
),
c360{s} AS (
  SELECT c.id_cliente, c.nombre_completo, c.fecha_nacimiento, c.genero, c.ciudad, c.segmento_cliente,
         c.fecha_alta_cliente,
         CAST(floor(({ymd_sql(ref)} - {ymd_sql('c.fecha_nacimiento')}) / 10000.0) AS INTEGER) AS edad,
         CAST(date_diff('day', c.fecha_alta_cliente, {ref}) AS INTEGER) AS antiguedad_dias,
         CAST(coalesce(a.n, 0) AS BIGINT) AS total_transacciones,
         CAST(coalesce(a.amt, 0) AS DECIMAL(28,2)) AS monto_total,
         a.first_d AS primera_transaccion, a.last_d AS ultima_transaccion,
         CAST(date_diff('day', a.last_d, {ref}) AS INTEGER) AS dias_sin_transaccion,
         coalesce(CAST(a.n AS DOUBLE) / ((year({ref}) * 12 + month({ref})) - (year(a.first_d) * 12 + month(a.first_d)) + 1), 0.0)
           AS frecuencia_mensual,
         CASE WHEN a.last_d IS NULL THEN 'inactivo'
              WHEN date_diff('day', a.last_d, {ref}) < 30 THEN 'activo'
              WHEN date_diff('day', a.last_d, {ref}) >= 60 THEN 'abandonado'
              ELSE 'inactivo' END AS estado_cliente,
         '{as_of}' AS fecha_rutina
  FROM cust{s} c LEFT JOIN act{s} a USING (id_cliente)
),
days{s} AS (
  SELECT u.id_cliente, u.fecha_transaccion AS fecha, count(*) AS movimientos, sum(u.monto) AS monto
  FROM used{s} u WHERE u.id_cliente IN (SELECT id_cliente FROM cust{s})
  GROUP BY u.id_cliente, u.fecha_transaccion
),
gaps{s} AS (
  SELECT *, CAST(date_diff('day', lag(fecha) OVER (PARTITION BY id_cliente ORDER BY fecha), fecha) AS INTEGER)
              AS dias_desde_anterior,
         lead(fecha) OVER (PARTITION BY id_cliente ORDER BY fecha) AS siguiente
  FROM days{s}
),
numbered{s} AS (
  SELECT *, CAST(sum(CASE WHEN dias_desde_anterior IS NULL OR dias_desde_anterior >= 60 THEN 1 ELSE 0 END)
             OVER (PARTITION BY id_cliente ORDER BY fecha ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
             AS INTEGER) AS episodio
  FROM gaps{s}
),
episodes{s} AS (
  SELECT id_cliente, episodio, min(fecha) AS inicio, max(fecha) AS fin, count(*) AS dias_activos,
         CAST(sum(movimientos) AS BIGINT) AS movimientos,
         CAST(coalesce(sum(monto), 0) AS DECIMAL(28,2)) AS monto_total,
         arg_min(dias_desde_anterior, fecha) AS dias_abandono
  FROM numbered{s} GROUP BY id_cliente, episodio
),
react{s} AS (
  SELECT id_cliente, CAST(dias_abandono AS INTEGER) AS dias_abandono, inicio AS fecha_reactivacion,
         movimientos AS transacciones_post_reactivacion, monto_total AS monto_post_reactivacion
  FROM episodes{s} WHERE episodio > 1
),
dim{s} AS (SELECT id_cliente, nombre_completo, edad, segmento_cliente FROM c360{s}),
aband{s} AS (
  SELECT id_cliente, dias_sin_transaccion, ultima_transaccion, total_transacciones AS transacciones_historicas,
         monto_total AS monto_total_historico
  FROM c360{s} WHERE dias_sin_transaccion >= 60
)"""


def with_lifecycle(select: str, as_of: str = DEFAULT_AS_OF) -> str:
    """``WITH`` typed and lifecycle CTEs as of ``as_of``, then ``select``."""
    return f"WITH {typed_ctes()},{lifecycle_ctes(as_of)}\n{select}"


def with_typed(select: str) -> str:
    return f"WITH {typed_ctes()}\n{select}"
