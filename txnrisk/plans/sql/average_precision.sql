-- Step-sum average precision per run over the exact precision-recall curve.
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
    sum(pos) OVER (PARTITION BY run_id) AS p
  FROM c
), pts AS (
  SELECT run_id, score, tp::DOUBLE / (tp + fp) AS precision, CASE WHEN p > 0 THEN tp::DOUBLE / p END AS recall, p
  FROM w
), steps AS (
  SELECT run_id, p, precision,
    recall - coalesce(lag(recall) OVER (PARTITION BY run_id ORDER BY score DESC), 0) AS gain
  FROM pts
)
SELECT run_id, CASE WHEN max(p) > 0 THEN sum(gain * precision) END AS average_precision
FROM steps GROUP BY run_id
