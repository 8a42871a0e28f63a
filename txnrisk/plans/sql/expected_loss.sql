-- Projected daily and yearly loss per run at its threshold, and saving against the champion.
WITH p AS (
  SELECT TransactionID, isFraud, ProductCD, TransactionAmt FROM payments
  QUALIFY row_number() OVER (PARTITION BY TransactionID ORDER BY TransactionID) = 1
), s AS (
  SELECT r.run_id, r.TransactionID, r.score, CAST(p.isFraud AS INTEGER) AS label, p.ProductCD,
         CASE WHEN isnan(p.TransactionAmt) THEN NULL ELSE p.TransactionAmt END AS amt
  FROM run_scores r JOIN p ON r.TransactionID = p.TransactionID
  WHERE r.score IS NOT NULL AND NOT isnan(r.score) AND p.isFraud IS NOT NULL
), c AS (
  SELECT s.run_id, m.threshold, count(*) AS n,
    count(*) FILTER (WHERE score < m.threshold AND label = 1) AS fn,
    count(*) FILTER (WHERE score >= m.threshold AND label = 0) AS fp,
    count(*) FILTER (WHERE label = 0) AS neg
  FROM s JOIN model_runs m ON s.run_id = m.run_id
  WHERE m.threshold IS NOT NULL GROUP BY s.run_id, m.threshold
), l AS (
  SELECT *, CASE WHEN neg > 0 THEN fp::DOUBLE / neg ELSE 0 END AS fpr,
    round((fn::DOUBLE / n * 125 + fp::DOUBLE / n * 25) * 100000, 2) AS daily_loss FROM c
), champ AS (
  SELECT max(l.daily_loss) AS cl FROM l JOIN model_runs m ON l.run_id = m.run_id
  WHERE m.tags['champion'] = 'true'
)
SELECT run_id, threshold, n, fn, fp, fpr, daily_loss, fpr <= 0.05 AS acceptable,
  champ.cl - daily_loss AS daily_saving, 365 * (champ.cl - daily_loss) AS yearly_saving
FROM l, champ
