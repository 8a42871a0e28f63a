-- Each run at its best-F1 threshold beside a majority-class predictor.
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
), thr AS (
  SELECT r.run_id, coalesce(b.threshold, 0.5) AS threshold
  FROM (SELECT DISTINCT run_id FROM s) r
  LEFT JOIN (SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY f1 DESC, threshold) = 1) b
    ON r.run_id = b.run_id
), rk AS (
  SELECT run_id, label, rank() OVER (PARTITION BY run_id ORDER BY score)
    + (count(*) OVER (PARTITION BY run_id, score) - 1) / 2.0 AS mr FROM s
), auc AS (
  SELECT run_id, count(*) FILTER (WHERE label = 1) AS np, count(*) FILTER (WHERE label = 0) AS nn,
    sum(mr) FILTER (WHERE label = 1) AS rs FROM rk GROUP BY run_id
), m AS (
  SELECT s.run_id, thr.threshold,
    count(*) FILTER (WHERE score >= thr.threshold AND label = 1) AS tp,
    count(*) FILTER (WHERE score >= thr.threshold AND label = 0) AS fp,
    count(*) FILTER (WHERE label = 1) AS pos
  FROM s JOIN thr ON s.run_id = thr.run_id GROUP BY s.run_id, thr.threshold
), ids AS (
  SELECT DISTINCT TransactionID, label FROM s
), maj AS (
  SELECT CASE WHEN count(*) FILTER (WHERE label = 1) > count(*) FILTER (WHERE label = 0) THEN 1.0 ELSE 0.0 END AS score,
    count(*) FILTER (WHERE label = 1) AS pos FROM ids
)
SELECT m.run_id, m.threshold,
  coalesce(CASE WHEN np > 0 AND nn > 0 THEN (rs - np * (np + 1) / 2.0) / (np::DOUBLE * nn) END, 0.5) AS auc,
  CASE WHEN pos > 0 THEN tp::DOUBLE / pos ELSE 0 END AS recall,
  CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) END AS precision
FROM m JOIN auc ON m.run_id = auc.run_id
UNION ALL
SELECT 'majority_class', 0.5, 0.5,
  CASE WHEN maj.pos > 0 AND maj.score >= 0.5 THEN 1.0 ELSE 0.0 END,
  CASE WHEN maj.score >= 0.5 THEN maj.pos::DOUBLE / (SELECT count(*) FROM ids) END
FROM maj
