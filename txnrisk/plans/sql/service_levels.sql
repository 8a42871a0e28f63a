-- Per day of arrival, waiting times until the first scored record; reads parsed_events.
WITH scored AS (
  SELECT transaction_id, written_at, TRY_CAST(body::JSON->>'latency_ms' AS DOUBLE) AS latency_ms FROM audit_records
  WHERE stage = 'scored' AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT'
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY written_at, body) = 1
), r AS (
  SELECT CAST(ingest_time AS DATE) AS day, (epoch_us(written_at) - epoch_us(ingest_time)) / 1000.0 AS wait,
    CASE WHEN NOT isnan(latency_ms) THEN latency_ms END AS latency_ms
  FROM parsed_events LEFT JOIN scored USING (transaction_id) WHERE accepted
)
SELECT day, count(*) AS accepted, count(wait) AS decided,
  quantile_disc(wait, 0.5) AS p50_ms, quantile_disc(wait, 0.95) AS p95_ms, quantile_disc(wait, 0.99) AS p99_ms,
  quantile_disc(latency_ms, 0.95) AS scoring_p95_ms, count(*) FILTER (WHERE wait < 500) / count(*) AS on_time_share
FROM r GROUP BY day
