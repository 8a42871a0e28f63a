-- Recall, precision, F1, errors and projected daily loss per run at thresholds 0.01 .. 0.99.
WITH p AS (
  SELECT TransactionID, isFraud FROM payments
  QUALIFY row_number() OVER (PARTITION BY TransactionID ORDER BY TransactionID) = 1
), s AS (
  SELECT r.run_id, r.TransactionID, r.score, CAST(p.isFraud AS INTEGER) AS label
  FROM run_scores r JOIN p ON r.TransactionID = p.TransactionID
  WHERE r.score IS NOT NULL AND NOT isnan(r.score) AND p.isFraud IS NOT NULL
), g AS (
  SELECT CAST(k AS DOUBLE) / 100 AS threshold FROM range(1, 100) t(k)
), runs AS (
  SELECT run_id, count(*) AS n, count(*) FILTER (WHERE label = 1) AS positives,
         count(*) FILTER (WHERE label = 0) AS negatives FROM s GROUP BY run_id
), c AS (
  SELECT runs.run_id, g.threshold, runs.n, runs.positives, runs.negatives,
    (SELECT count(*) FROM s WHERE s.run_id = runs.run_id AND s.score >= g.threshold AND s.label = 1) AS tp,
    (SELECT count(*) FROM s WHERE s.run_id = runs.run_id AND s.score >= g.threshold AND s.label = 0) AS fp
  FROM runs, g
), m AS (
  SELECT *, positives - tp AS fn,
    CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) ELSE 0 END AS precision,
    CASE WHEN positives > 0 THEN tp::DOUBLE / positives ELSE 0 END AS recall,
    CASE WHEN negatives > 0 THEN fp::DOUBLE / negatives ELSE 0 END AS fpr
  FROM c
)
SELECT run_id, threshold, recall, precision,
  CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1,
  (fn::DOUBLE / n * 125 + fp::DOUBLE / n * 25) * 100000 AS expected_loss,
  fn::BIGINT AS fn, fp::BIGINT AS fp, fpr, fpr <= 0.05 AS acceptable
FROM m
