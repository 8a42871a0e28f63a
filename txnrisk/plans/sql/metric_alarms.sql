-- Alarm state per period over the metric series.
WITH ms AS (
WITH lm AS (
WITH ok AS (
  SELECT * FROM audit_records WHERE json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT'
), w AS (
  SELECT * FROM ok
  QUALIFY row_number() OVER (PARTITION BY transaction_id, stage ORDER BY written_at DESC, body DESC) = 1
), r AS (
  SELECT stage, time_bucket(INTERVAL '1 minute', written_at) AS window_start,
    body::JSON->>'decision' AS decision,
    CASE WHEN isnan(TRY_CAST(body::JSON->>'fraud_probability' AS DOUBLE)) THEN NULL
         ELSE TRY_CAST(body::JSON->>'fraud_probability' AS DOUBLE) END AS p,
    CASE WHEN isnan(TRY_CAST(body::JSON->>'threshold_used' AS DOUBLE)) THEN NULL
         ELSE TRY_CAST(body::JSON->>'threshold_used' AS DOUBLE) END AS t,
    TRY_CAST(body::JSON->>'latency_ms' AS DOUBLE) AS latency
  FROM w
), g AS (
  SELECT window_start,
    count(*) FILTER (WHERE stage = 'scored') AS scored,
    avg(latency) FILTER (WHERE stage = 'scored') AS mean_latency_ms,
    count(*) FILTER (WHERE stage = 'scored' AND decision = 'APPROVE') AS approve,
    count(*) FILTER (WHERE stage = 'scored' AND decision = 'REVIEW') AS review,
    count(*) FILTER (WHERE stage = 'scored' AND decision = 'HOLD') AS hold,
    count(*) FILTER (WHERE stage = 'scored' AND p >= t) AS flagged,
    count(*) FILTER (WHERE stage = 'agent' AND decision = 'BLOCK') AS block,
    count(*) FILTER (WHERE stage = 'agent' AND decision = 'HOLD_AND_STEP_UP') AS step_up,
    count(*) FILTER (WHERE stage = 'agent' AND decision = 'MONITOR') AS monitor
  FROM r GROUP BY window_start
)
SELECT window_start, scored, scored / 60.0 AS throughput, mean_latency_ms, approve, review, hold,
  CASE WHEN scored > 0 THEN hold::DOUBLE / scored ELSE 0 END AS hold_share,
  CASE WHEN scored > 0 THEN review::DOUBLE / scored ELSE 0 END AS review_share,
  CASE WHEN scored > 0 THEN flagged::DOUBLE / scored ELSE 0 END AS flag_rate,
  block, step_up, monitor, hold * 125.0 AS saving, review * 25.0 AS review_cost,
  sum(scored) OVER (ORDER BY window_start)::BIGINT AS cumulative_scored
FROM g
)
SELECT window_start AS ts, m.metric, m.value, m.unit
FROM lm, LATERAL (VALUES
  ('TransactionsProcessed', CAST(coalesce(scored, 0) AS DOUBLE), 'Count'),
  ('FraudRate', coalesce(100.0 * hold_share, 0), 'Percent'),
  ('FalsePositiveRate', coalesce(100.0 * review_share, 0), 'Percent'),
  ('AvgLatencyMs', coalesce(mean_latency_ms, 0), 'Milliseconds'),
  ('DecisionsHold', CAST(coalesce(step_up, 0) AS DOUBLE), 'Count'),
  ('DecisionsBlock', CAST(coalesce(block, 0) AS DOUBLE), 'Count'),
  ('DailyFraudSavingGBP', coalesce(saving, 0), 'None')) AS m(metric, value, unit)
), per AS (
  SELECT 'HighFPR' AS alarm, time_bucket(INTERVAL '5 minutes', ts) AS period_start, avg(value) AS value,
         avg(value) > 5 AS breached, 300 AS secs, 1 AS earlier FROM ms WHERE metric = 'FalsePositiveRate' GROUP BY 2
  UNION ALL
  SELECT 'HighLatency', time_bucket(INTERVAL '5 minutes', ts), avg(value), avg(value) > 1000, 300, 0
  FROM ms WHERE metric = 'AvgLatencyMs' GROUP BY 2
  UNION ALL
  SELECT 'ZeroFraudRate', time_bucket(INTERVAL '5 minutes', ts), max(value), max(value) <= 0, 300, 11
  FROM ms WHERE metric = 'FraudRate' GROUP BY 2
  UNION ALL
  SELECT 'ExcessiveBlocks', time_bucket(INTERVAL '1 hour', ts), sum(value), sum(value) > 100, 3600, 0
  FROM ms WHERE metric = 'DecisionsBlock' GROUP BY 2
)
SELECT alarm, period_start, value, breached,
  (SELECT count(*) FROM per q WHERE q.alarm = p.alarm AND q.breached
     AND q.period_start BETWEEN p.period_start - to_seconds(p.secs * p.earlier) AND p.period_start)
    = p.earlier + 1 AS in_alarm
FROM per p
