-- Daily frauds caught, saving, false-alarm cost and net benefit per run and product segment.
WITH p AS (
  SELECT TransactionID, isFraud, ProductCD, TransactionAmt FROM payments
  QUALIFY row_number() OVER (PARTITION BY TransactionID ORDER BY TransactionID) = 1
), s AS (
  SELECT r.run_id, r.TransactionID, r.score, CAST(p.isFraud AS INTEGER) AS label, p.ProductCD,
         CASE WHEN isnan(p.TransactionAmt) THEN NULL ELSE p.TransactionAmt END AS amt
  FROM run_scores r JOIN p ON r.TransactionID = p.TransactionID
  WHERE r.score IS NOT NULL AND NOT isnan(r.score) AND p.isFraud IS NOT NULL
), j AS (
  SELECT s.*, m.threshold FROM s JOIN model_runs m ON s.run_id = m.run_id WHERE m.threshold IS NOT NULL
), g AS (
  SELECT run_id, CASE WHEN GROUPING(ProductCD) = 1 THEN 'ALL' ELSE ProductCD END AS segment,
    count(*) FILTER (WHERE score >= threshold AND label = 1) AS tp,
    count(*) FILTER (WHERE score >= threshold AND label = 0) AS fp,
    count(*) FILTER (WHERE label = 1) AS frauds, count(*) FILTER (WHERE label = 0) AS legit
  FROM j GROUP BY GROUPING SETS ((run_id, ProductCD), (run_id))
), m AS (
  SELECT run_id, segment,
    CASE WHEN frauds + legit > 0 THEN frauds::DOUBLE / (frauds + legit) ELSE 0 END AS fraud_rate,
    CASE WHEN frauds > 0 THEN tp::DOUBLE / frauds ELSE 0 END AS recall,
    CASE WHEN legit > 0 THEN fp::DOUBLE / legit ELSE 0 END AS fpr
  FROM g
), v AS (
  SELECT *, recall * 100000 * fraud_rate AS caught,
    recall * 100000 * fraud_rate * 125 AS saving,
    fpr * 100000 * (1 - fraud_rate) * 25 AS alarm FROM m
)
SELECT run_id, segment, fraud_rate, recall, fpr, round_even(caught, 0) AS caught,
  round_even(saving, 0) AS saving, round_even(alarm, 0) AS false_alarm_cost,
  round_even(saving - alarm, 0) AS net_benefit, saving / 12 AS return_per_cost
FROM v
