-- Precision and recall of each run at every distinct score used as threshold.
WITH p AS (
  SELECT TransactionID, isFraud FROM payments
  QUALIFY row_number() OVER (PARTITION BY TransactionID ORDER BY TransactionID) = 1
), s AS (
  SELECT r.run_id, r.TransactionID, r.score, CAST(p.isFraud AS INTEGER) AS label
  FROM run_scores r JOIN p ON r.TransactionID = p.TransactionID
  WHERE r.score IS NOT NULL AND NOT isnan(r.score) AND p.isFraud IS NOT NULL
), c AS (
  SELECT run_id, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM s GROUP BY run_id, score
), w AS (
  SELECT run_id, score,
    sum(pos) OVER (PARTITION BY run_id ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
    sum(neg) OVER (PARTITION BY run_id ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp,
    sum(pos) OVER (PARTITION BY run_id) AS p, sum(pos + neg) OVER (PARTITION BY run_id) AS n
  FROM c
)
SELECT run_id, score AS threshold, tp::BIGINT AS tp, fp::BIGINT AS fp,
  CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) ELSE 0 END AS precision,
  CASE WHEN p > 0 THEN tp::DOUBLE / p ELSE 0 END AS recall,
  CASE WHEN n > 0 THEN p::DOUBLE / n ELSE 0 END AS prevalence
FROM w
