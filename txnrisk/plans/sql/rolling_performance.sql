-- Live performance per as-of date over the eight audit dates ending there, outcomes known by then.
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
), days AS (
  SELECT CAST(d AS DATE) AS as_of FROM (SELECT min(audit_date) AS lo, max(audit_date) AS hi FROM audit_records),
    generate_series(lo, hi, INTERVAL 1 DAY) g(d)
), e AS (
  SELECT days.as_of, rec.* FROM days JOIN rec ON rec.audit_date BETWEEN days.as_of - 7 AND days.as_of
), c AS (
  SELECT e.as_of, e.audit_date, e.transaction_id, co.outcome, co.reported_at
  FROM e JOIN case_outcomes co ON co.transaction_id = e.transaction_id
   AND co.reported_at < CAST(e.as_of + 1 AS TIMESTAMPTZ)
), latest AS (
  SELECT * FROM c
  QUALIFY row_number() OVER (PARTITION BY as_of, audit_date, transaction_id
                             ORDER BY reported_at DESC, outcome DESC NULLS LAST) = 1
), k AS (
  SELECT e.as_of, e.p, e.t,
    CASE WHEN l.transaction_id IS NOT NULL THEN l.outcome ELSE e.body_outcome END AS y
  FROM e LEFT JOIN latest l ON l.as_of = e.as_of AND l.audit_date = e.audit_date
   AND l.transaction_id = e.transaction_id
), kept AS (
  SELECT * FROM k WHERE y IN (0, 1) AND p IS NOT NULL AND NOT isnan(p) AND t IS NOT NULL AND NOT isnan(t)
), conf AS (
  SELECT as_of, count(*) AS n_labeled,
    count(*) FILTER (WHERE p >= t AND y = 1) AS tp, count(*) FILTER (WHERE p >= t AND y = 0) AS fp,
    count(*) FILTER (WHERE p < t AND y = 1) AS fn, count(*) FILTER (WHERE p < t AND y = 0) AS tn
  FROM kept GROUP BY as_of
), rk AS (
  SELECT as_of, y, rank() OVER (PARTITION BY as_of ORDER BY p)
    + (count(*) OVER (PARTITION BY as_of, p) - 1) / 2.0 AS mr FROM kept
), auc AS (
  SELECT as_of, count(*) FILTER (WHERE y = 1) AS np, count(*) FILTER (WHERE y = 0) AS nn,
    sum(mr) FILTER (WHERE y = 1) AS rs FROM rk GROUP BY as_of
)
SELECT days.as_of, coalesce(conf.n_labeled, 0) AS n_labeled, tp, fp, fn, tn,
  round(CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) ELSE 0 END, 4) AS recall,
  round(CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) ELSE 0 END, 4) AS precision,
  round(CASE WHEN fp + tn > 0 THEN fp::DOUBLE / (fp + tn) ELSE 0 END, 4) AS fpr,
  round(CASE WHEN fn + tp > 0 THEN fn::DOUBLE / (fn + tp) ELSE 0 END, 4) AS fnr,
  round(CASE WHEN np > 0 AND nn > 0 THEN (rs - np * (np + 1) / 2.0) / (np::DOUBLE * nn) END, 4) AS auc,
  (fn * 125 + fp * 25)::DOUBLE AS window_loss
FROM days LEFT JOIN conf ON days.as_of = conf.as_of LEFT JOIN auc ON days.as_of = auc.as_of
