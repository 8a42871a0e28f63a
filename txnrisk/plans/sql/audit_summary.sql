-- Decision totals, each payment counted once on its earliest record per stage.
WITH ok AS (
  SELECT * FROM audit_records WHERE json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT'
), first AS (
  SELECT * FROM ok
  QUALIFY row_number() OVER (PARTITION BY transaction_id, stage ORDER BY written_at, body) = 1
), sc AS (
  SELECT body::JSON->>'decision' AS decision,
    TRY_CAST(body::JSON->>'fraud_probability' AS DOUBLE) AS p,
    TRY_CAST(body::JSON->>'threshold_used' AS DOUBLE) AS t
  FROM first WHERE stage = 'scored'
), ag AS (
  SELECT body::JSON->>'confidence' AS confidence FROM first WHERE stage = 'agent'
)
SELECT 'total' AS category, 'decisions' AS name, count(*)::DOUBLE AS value FROM sc
UNION ALL
SELECT 'rate', 'fraud_rate',
  CASE WHEN count(*) > 0 THEN round((count(*) FILTER (WHERE NOT isnan(p) AND NOT isnan(t) AND p >= t))::DOUBLE / count(*), 4) ELSE 0 END
FROM sc
UNION ALL
SELECT 'decision', coalesce(decision, 'UNKNOWN'), count(*)::DOUBLE FROM sc GROUP BY 2
UNION ALL
SELECT 'confidence', confidence, count(*)::DOUBLE FROM ag WHERE confidence <> '' GROUP BY 2
