-- Least-loss, 95%-precision and above-50%-precision thresholds per run over the 0.01 grid.
WITH p AS (
  SELECT TransactionID, isFraud, ProductCD, TransactionAmt FROM payments
  QUALIFY row_number() OVER (PARTITION BY TransactionID ORDER BY TransactionID) = 1
), s AS (
  SELECT r.run_id, r.TransactionID, r.score, CAST(p.isFraud AS INTEGER) AS label, p.ProductCD,
         CASE WHEN isnan(p.TransactionAmt) THEN NULL ELSE p.TransactionAmt END AS amt
  FROM run_scores r JOIN p ON r.TransactionID = p.TransactionID
  WHERE r.score IS NOT NULL AND NOT isnan(r.score) AND p.isFraud IS NOT NULL
), g AS (
  SELECT CAST(k AS DOUBLE) / 100 AS threshold FROM range(1, 100) t(k)
), runs AS (
  SELECT run_id, count(*) AS n, count(*) FILTER (WHERE label = 1) AS positives,
         count(*) FILTER (WHERE label = 0) AS negatives FROM s GROUP BY run_id
), c AS (
  SELECT runs.*, g.threshold,
    (SELECT count(*) FROM s WHERE s.run_id = runs.run_id AND s.score >= g.threshold AND s.label = 1) AS tp,
    (SELECT count(*) FROM s WHERE s.run_id = runs.run_id AND s.score >= g.threshold AND s.label = 0) AS fp
  FROM runs, g
), m AS (
  SELECT run_id, threshold,
    CASE WHEN positives > 0 THEN tp::DOUBLE / positives ELSE 0 END AS recall,
    CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) ELSE 0 END AS precision,
    ((positives - tp)::DOUBLE / n * 125 + fp::DOUBLE / n * 25) * 100000 AS expected_loss,
    CASE WHEN negatives > 0 THEN fp::DOUBLE / negatives ELSE 0 END AS fpr
  FROM c
), r AS (
  SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1,
    fpr <= 0.05 AS acceptable FROM m
), cost AS (
  SELECT *, 'cost_optimal' AS option, false AS fallback FROM r
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY expected_loss, threshold) = 1
), q AS (
  SELECT *, max(CASE WHEN precision >= 0.95 THEN 1 ELSE 0 END) OVER (PARTITION BY run_id) AS any_hp,
            max(CASE WHEN precision > 0.5 THEN 1 ELSE 0 END) OVER (PARTITION BY run_id) AS any_mp
  FROM r
), hp AS (
  SELECT *, 'high_precision_95' AS option, any_hp = 0 AS fallback FROM q
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY (precision >= 0.95) DESC,
    CASE WHEN any_hp = 1 THEN recall ELSE precision END DESC, threshold) = 1
), mp AS (
  SELECT *, 'max_recall_p50' AS option, any_mp = 0 AS fallback FROM q
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY (precision > 0.5) DESC, recall DESC, threshold) = 1
)
SELECT run_id, option, threshold, recall, precision, f1, expected_loss, fpr, acceptable, fallback FROM cost
UNION ALL SELECT run_id, option, threshold, recall, precision, f1, expected_loss, fpr, acceptable, fallback FROM hp
UNION ALL SELECT run_id, option, threshold, recall, precision, f1, expected_loss, fpr, acceptable, fallback FROM mp
