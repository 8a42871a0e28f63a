-- Confusion counts and rates of each run at its recorded threshold.
WITH p AS (
  SELECT TransactionID, isFraud FROM payments
  QUALIFY row_number() OVER (PARTITION BY TransactionID ORDER BY TransactionID) = 1
), s AS (
  SELECT r.run_id, r.TransactionID, r.score, CAST(p.isFraud AS INTEGER) AS label
  FROM run_scores r JOIN p ON r.TransactionID = p.TransactionID
  WHERE r.score IS NOT NULL AND NOT isnan(r.score) AND p.isFraud IS NOT NULL
), c AS (
  SELECT s.run_id, m.threshold,
    count(*) FILTER (WHERE score >= m.threshold AND label = 1) AS tp,
    count(*) FILTER (WHERE score >= m.threshold AND label = 0) AS fp,
    count(*) FILTER (WHERE score < m.threshold AND label = 1) AS fn,
    count(*) FILTER (WHERE score < m.threshold AND label = 0) AS tn
  FROM s JOIN model_runs m ON s.run_id = m.run_id
  WHERE m.threshold IS NOT NULL
  GROUP BY s.run_id, m.threshold
), r AS (
  SELECT *, CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) ELSE 0 END AS precision,
            CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) ELSE 0 END AS recall
  FROM c
)
SELECT run_id, threshold, tp, fp, fn, tn, precision, recall,
  CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1,
  CASE WHEN fp + tn > 0 THEN fp::DOUBLE / (fp + tn) ELSE 0 END AS fpr,
  CASE WHEN fn + tp > 0 THEN fn::DOUBLE / (fn + tp) ELSE 0 END AS fnr
FROM r
