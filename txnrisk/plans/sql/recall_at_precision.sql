-- Best recall at precision >= 0.95 on the exact precision-recall curve, lowest such threshold.
WITH p AS (
  SELECT TransactionID, isFraud, ProductCD, TransactionAmt FROM payments
  QUALIFY row_number() OVER (PARTITION BY TransactionID ORDER BY TransactionID) = 1
), s AS (
  SELECT r.run_id, r.TransactionID, r.score, CAST(p.isFraud AS INTEGER) AS label, p.ProductCD,
         CASE WHEN isnan(p.TransactionAmt) THEN NULL ELSE p.TransactionAmt END AS amt
  FROM run_scores r JOIN p ON r.TransactionID = p.TransactionID
  WHERE r.score IS NOT NULL AND NOT isnan(r.score) AND p.isFraud IS NOT NULL
), c AS (
  SELECT run_id, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM s GROUP BY run_id, score
), w AS (
  SELECT run_id, score,
    sum(pos) OVER (PARTITION BY run_id ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
    sum(neg) OVER (PARTITION BY run_id ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp,
    sum(pos) OVER (PARTITION BY run_id) AS p
  FROM c
), pts AS (
  SELECT run_id, score AS threshold, tp::DOUBLE / (tp + fp) AS precision,
         CASE WHEN p > 0 THEN tp::DOUBLE / p ELSE 0 END AS recall FROM w
), best AS (
  SELECT run_id, recall, threshold, precision FROM pts WHERE precision >= 0.95
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY recall DESC, threshold) = 1
)
SELECT r.run_id, 0.95 AS target, coalesce(b.recall, 0.0) AS recall,
  coalesce(b.threshold, 1.0) AS threshold, coalesce(b.precision, r.maxp) AS precision,
  b.run_id IS NOT NULL AS reachable
FROM (SELECT run_id, max(precision) AS maxp FROM pts GROUP BY run_id) r
LEFT JOIN best b ON r.run_id = b.run_id
