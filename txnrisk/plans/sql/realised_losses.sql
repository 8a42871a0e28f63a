-- Per week, confirmed outcomes of live decisions and what they cost; reads parsed_events.
WITH d AS (
  SELECT transaction_id, audit_date, body::JSON->>'decision' AS decision FROM audit_records
  WHERE stage = 'scored' AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT'
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY written_at DESC, body DESC) = 1
), o AS (
  SELECT transaction_id, outcome FROM case_outcomes
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY reported_at DESC, outcome DESC NULLS LAST) = 1
), c AS (
  SELECT CAST(date_trunc('week', audit_date) AS DATE) AS week, amount, outcome = 1 AS fraud, decision = 'APPROVE' AS approved
  FROM d JOIN o USING (transaction_id) JOIN parsed_events USING (transaction_id)
  WHERE accepted AND decision IN ('APPROVE', 'REVIEW', 'HOLD') AND outcome IN (0, 1)
), w AS (
  SELECT week, count(*) AS confirmed, count(*) FILTER (WHERE fraud AND approved) AS missed,
    count(*) FILTER (WHERE fraud AND NOT approved) AS stopped, count(*) FILTER (WHERE NOT fraud AND NOT approved) AS false_alarms,
    coalesce(sum(amount) FILTER (WHERE fraud AND approved), 0) AS missed_amount,
    coalesce(sum(amount) FILTER (WHERE fraud AND NOT approved), 0) AS stopped_amount,
    coalesce(sum(amount) FILTER (WHERE NOT fraud AND NOT approved), 0) AS false_alarm_amount
  FROM c GROUP BY week
)
SELECT *, missed_amount / 2 AS liability, 125.0 * missed AS assumed_liability,
  CASE WHEN missed > 0 THEN missed_amount / 2 / missed END AS cost_per_missed
FROM w
