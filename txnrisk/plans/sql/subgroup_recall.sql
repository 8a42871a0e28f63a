-- Recall per device type and amount quartile band per run, groups of 50 rows or more.
WITH p AS (
  SELECT TransactionID, isFraud, ProductCD, TransactionAmt FROM payments
  QUALIFY row_number() OVER (PARTITION BY TransactionID ORDER BY TransactionID) = 1
), s AS (
  SELECT r.run_id, r.TransactionID, r.score, CAST(p.isFraud AS INTEGER) AS label, p.ProductCD,
         CASE WHEN isnan(p.TransactionAmt) THEN NULL ELSE p.TransactionAmt END AS amt
  FROM run_scores r JOIN p ON r.TransactionID = p.TransactionID
  WHERE r.score IS NOT NULL AND NOT isnan(r.score) AND p.isFraud IS NOT NULL
), j AS (
  SELECT s.*, m.threshold, i.DeviceType
  FROM s JOIN model_runs m ON s.run_id = m.run_id
  LEFT JOIN payment_identity i ON s.TransactionID = i.TransactionID
  WHERE m.threshold IS NOT NULL
), q AS (
  SELECT run_id, quantile_cont(amt, 0.25) AS q1, quantile_cont(amt, 0.5) AS q2,
         quantile_cont(amt, 0.75) AS q3 FROM j GROUP BY run_id
), b AS (
  SELECT j.*, CASE WHEN amt IS NULL THEN NULL WHEN amt <= q1 THEN 1 WHEN amt <= q2 THEN 2
                   WHEN amt <= q3 THEN 3 ELSE 4 END AS band
  FROM j JOIN q ON j.run_id = q.run_id
), overall AS (
  SELECT run_id, CASE WHEN count(*) FILTER (WHERE label = 1) > 0
    THEN (count(*) FILTER (WHERE label = 1 AND score >= threshold))::DOUBLE
         / count(*) FILTER (WHERE label = 1) ELSE 0 END AS overall_recall
  FROM b GROUP BY run_id
), grp AS (
  SELECT run_id, 'device=' || DeviceType AS group_name, label, score, threshold FROM b WHERE DeviceType IS NOT NULL
  UNION ALL
  SELECT run_id, 'amt_band_' || CAST(band AS VARCHAR), label, score, threshold FROM b WHERE band IS NOT NULL
), agg AS (
  SELECT run_id, group_name, count(*) AS rows, count(*) FILTER (WHERE label = 1) AS frauds,
    count(*) FILTER (WHERE label = 1 AND score >= threshold) AS caught
  FROM grp GROUP BY run_id, group_name HAVING count(*) >= 50
)
SELECT a.run_id, group_name, rows, frauds,
  CASE WHEN frauds > 0 THEN caught::DOUBLE / frauds END AS recall, o.overall_recall,
  CASE WHEN frauds > 0 THEN caught::DOUBLE / frauds >= o.overall_recall - 0.10 END AS passed
FROM agg a JOIN overall o ON a.run_id = o.run_id
