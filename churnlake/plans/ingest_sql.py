"""Reference SQL (DuckDB) of the arrival manifest."""

ARRIVAL_MANIFEST_SQL = """WITH e AS (
  SELECT DISTINCT ON (event_id) event_id, arrived_at, payload FROM eventos_llegada
),
j AS (
  SELECT event_id, arrived_at,
         CASE WHEN json_valid(payload) AND json_type(payload, '$.Records') = 'ARRAY'
              THEN json_extract(payload, '$.Records') END AS recs
  FROM e
),
n AS (SELECT *, CAST(coalesce(json_array_length(recs), 0) AS BIGINT) AS cnt FROM j),
records AS (
  SELECT event_id, arrived_at, CAST(i AS INTEGER) AS record_index, json_extract(recs, '$[' || i || ']') AS rec
  FROM (SELECT *, unnest(range(cnt)) AS i FROM n WHERE cnt > 0)
  UNION ALL
  SELECT event_id, arrived_at, NULL, NULL FROM n WHERE cnt = 0
),
f AS (
  SELECT event_id, arrived_at, record_index,
         json_extract_string(rec, '$.s3.bucket.name') AS bucket,
         json_extract_string(rec, '$.s3.object.key') AS object_key,
         coalesce(TRY_CAST(json_extract(rec, '$.s3.object.size') AS BIGINT), 0) AS size
  FROM records
),
d AS (
  SELECT *, regexp_extract(object_key, '([^/]*)$', 1) AS base,
         CASE WHEN bucket IS NULL OR object_key IS NULL THEN 'estructura'
              WHEN NOT ends_with(object_key, '.csv') THEN 'extension'
              WHEN regexp_extract(object_key, '([^/]*)$', 1) NOT IN ('clientes_transacciones.csv', 'maestra_clientes.csv')
                THEN 'nombre'
              ELSE 'aceptado' END AS decision
  FROM f
)
SELECT event_id, record_index, bucket, object_key, size, decision,
       CASE WHEN decision = 'aceptado' THEN regexp_replace(base, '\\.csv$', '') END AS dataset,
       CASE WHEN decision = 'aceptado' THEN 's3://' || bucket || '/' || object_key END AS input_uri,
       CASE WHEN decision = 'aceptado' THEN 'raw/' || regexp_replace(base, '\\.csv$', '') || '/' END AS output_path,
       CASE WHEN decision = 'aceptado' THEN strftime(arrived_at, '%Y-%m-%d') END AS fecha_rutina
FROM d"""

STREAM_ARRIVALS_SQL = ARRIVAL_MANIFEST_SQL
