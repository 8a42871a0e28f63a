-- Exact ROC area per run from mid-ranks (Mann-Whitney U / (P * N)).
WITH p AS (
  SELECT TransactionID, isFraud FROM payments
  QUALIFY row_number() OVER (PARTITION BY TransactionID ORDER BY TransactionID) = 1
), s AS (
  SELECT r.run_id, r.TransactionID, r.score, CAST(p.isFraud AS INTEGER) AS label
  FROM run_scores r JOIN p ON r.TransactionID = p.TransactionID
  WHERE r.score IS NOT NULL AND NOT isnan(r.score) AND p.isFraud IS NOT NULL
), rk AS (
  SELECT run_id, label,
    rank() OVER (PARTITION BY run_id ORDER BY score)
      + (count(*) OVER (PARTITION BY run_id, score) - 1) / 2.0 AS midrank
  FROM s
), g AS (
  SELECT run_id, count(*) AS n, count(*) FILTER (WHERE label = 1) AS positives,
         count(*) FILTER (WHERE label = 0) AS negatives,
         sum(midrank) FILTER (WHERE label = 1) AS rank_sum
  FROM rk GROUP BY run_id
)
SELECT run_id, n, positives,
  CASE WHEN positives > 0 AND negatives > 0
       THEN (rank_sum - positives * (positives + 1) / 2.0) / (positives::DOUBLE * negatives) END AS auc
FROM g
