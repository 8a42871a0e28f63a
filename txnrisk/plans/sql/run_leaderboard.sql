-- All runs with recorded figures and ROC AUC recomputed from stored predictions, ranked.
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
  SELECT run_id, count(*) FILTER (WHERE label = 1) AS pn, count(*) FILTER (WHERE label = 0) AS nn,
         sum(midrank) FILTER (WHERE label = 1) AS rank_sum
  FROM rk GROUP BY run_id
), a AS (
  SELECT run_id, CASE WHEN pn > 0 AND nn > 0 THEN (rank_sum - pn * (pn + 1) / 2.0) / (pn::DOUBLE * nn) END AS auc FROM g
), j AS (
  SELECT m.run_id, m.model_name, m.status, m.params, m.metrics AS recorded_metrics, a.auc
  FROM model_runs m LEFT JOIN a ON m.run_id = a.run_id
)
SELECT *, CAST(row_number() OVER (ORDER BY auc DESC NULLS LAST, run_id) AS INTEGER) AS rank,
  row_number() OVER (ORDER BY auc DESC NULLS LAST, run_id) = 1 AND auc IS NOT NULL AS best
FROM j
