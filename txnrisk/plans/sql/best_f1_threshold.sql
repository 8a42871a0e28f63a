-- Highest-F1 point of each run's exact precision-recall curve, ties to the lowest threshold.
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
  SELECT run_id, score AS threshold, tp::DOUBLE / (tp + fp) AS pr,
         CASE WHEN p > 0 THEN tp::DOUBLE / p ELSE 0 END AS rc FROM w
), f AS (
  SELECT run_id, threshold, 2 * pr * rc / greatest(pr + rc, 1e-12) AS f1 FROM pts
)
SELECT r.run_id, coalesce(b.threshold, 0.5) AS threshold, coalesce(b.f1, 0.0) AS f1
FROM (SELECT DISTINCT run_id FROM run_scores) r
LEFT JOIN (SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY f1 DESC, threshold) = 1) b
  ON r.run_id = b.run_id
