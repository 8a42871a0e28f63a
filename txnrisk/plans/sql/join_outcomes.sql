-- Audited decisions with a usable confirmed outcome, score and threshold.
WITH ok AS (
  SELECT * FROM audit_records WHERE json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT'
), w AS (
  SELECT * FROM ok WHERE stage = 'scored'
  QUALIFY row_number() OVER (PARTITION BY audit_date, transaction_id, stage
                             ORDER BY written_at DESC, body DESC) = 1
), rec AS (
  SELECT audit_date, transaction_id,
    TRY_CAST(body::JSON->>'fraud_probability' AS DOUBLE) AS p,
    TRY_CAST(body::JSON->>'threshold_used' AS DOUBLE) AS t,
    TRY_CAST(body::JSON->>'outcome' AS INTEGER) AS body_outcome
  FROM w
), c AS (
  SELECT transaction_id, outcome FROM case_outcomes
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY reported_at DESC, outcome DESC NULLS LAST) = 1
), j AS (
  SELECT rec.*, c.transaction_id IS NOT NULL AS has_case,
    CASE WHEN c.transaction_id IS NOT NULL THEN c.outcome ELSE body_outcome END AS outcome
  FROM rec LEFT JOIN c ON rec.transaction_id = c.transaction_id
)
SELECT audit_date, transaction_id, p AS fraud_probability, t AS threshold_used,
  CAST(outcome AS INTEGER) AS outcome,
  CASE WHEN has_case THEN 'case_outcomes' ELSE 'record' END AS outcome_source
FROM j
WHERE outcome IN (0, 1) AND p IS NOT NULL AND NOT isnan(p) AND t IS NOT NULL AND NOT isnan(t)
