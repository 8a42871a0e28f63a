-- Grid threshold with the best recall while at most 10% of legitimate payments are flagged.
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
  SELECT run_id, count(*) FILTER (WHERE label = 1) AS positives,
         count(*) FILTER (WHERE label = 0) AS negatives FROM s GROUP BY run_id
), c AS (
  SELECT runs.run_id, g.threshold,
    CASE WHEN positives > 0 THEN (SELECT count(*) FROM s WHERE s.run_id = runs.run_id AND s.score >= g.threshold AND s.label = 1)::DOUBLE / positives ELSE 0 END AS recall,
    CASE WHEN negatives > 0 THEN (SELECT count(*) FROM s WHERE s.run_id = runs.run_id AND s.score >= g.threshold AND s.label = 0)::DOUBLE / negatives ELSE 0 END AS fpr
  FROM runs, g
), best AS (
  SELECT run_id, threshold, recall, fpr, true AS qualified FROM c WHERE fpr <= 0.10
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY recall DESC, threshold) = 1
)
SELECT * FROM best
UNION ALL
SELECT run_id, threshold, recall, fpr, false FROM c
WHERE threshold = 0.5 AND run_id NOT IN (SELECT run_id FROM best)
