-- Champion against each finished challenger at cost-optimal and 95%-precision thresholds.
WITH p AS (
  SELECT TransactionID, isFraud, ProductCD, TransactionAmt FROM payments
  QUALIFY row_number() OVER (PARTITION BY TransactionID ORDER BY TransactionID) = 1
), s AS (
  SELECT r.run_id, r.TransactionID, r.score, CAST(p.isFraud AS INTEGER) AS label, p.ProductCD,
         CASE WHEN isnan(p.TransactionAmt) THEN NULL ELSE p.TransactionAmt END AS amt
  FROM run_scores r JOIN p ON r.TransactionID = p.TransactionID
  WHERE r.score IS NOT NULL AND NOT isnan(r.score) AND p.isFraud IS NOT NULL
    AND r.run_id IN (SELECT run_id FROM model_runs
                     WHERE coalesce(tags['champion'] = 'true', false) OR status = 'FINISHED')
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
), cur AS (
  SELECT run_id, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM s GROUP BY run_id, score
), cw AS (
  SELECT run_id, score,
    sum(pos) OVER (PARTITION BY run_id ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
    sum(neg) OVER (PARTITION BY run_id ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp,
    sum(pos) OVER (PARTITION BY run_id) AS p
  FROM cur
), pts AS (
  SELECT run_id, score AS threshold, tp::DOUBLE / (tp + fp) AS precision,
         CASE WHEN p > 0 THEN tp::DOUBLE / p ELSE 0 END AS recall FROM cw
), p95 AS (
  SELECT r.run_id, coalesce(b.threshold, 1.0) AS threshold
  FROM (SELECT DISTINCT run_id FROM pts) r
  LEFT JOIN (SELECT * FROM pts WHERE precision >= 0.95
             QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY recall DESC, threshold) = 1) b
    ON r.run_id = b.run_id
), points AS (
  SELECT run_id, 'cost_optimal' AS point, threshold FROM cost
  UNION ALL SELECT run_id, 'p95', threshold FROM p95
), pm AS (
  SELECT points.run_id, point, points.threshold,
    count(*) FILTER (WHERE score >= points.threshold AND label = 1) AS tp,
    count(*) FILTER (WHERE score >= points.threshold AND label = 0) AS fp,
    count(*) FILTER (WHERE score < points.threshold AND label = 1) AS fn,
    count(*) FILTER (WHERE score < points.threshold AND label = 0) AS tn
  FROM points JOIN s ON s.run_id = points.run_id GROUP BY points.run_id, point, points.threshold
), rk AS (
  SELECT run_id, label, rank() OVER (PARTITION BY run_id ORDER BY score)
    + (count(*) OVER (PARTITION BY run_id, score) - 1) / 2.0 AS mr FROM s
), auc AS (
  SELECT run_id, CASE WHEN count(*) FILTER (WHERE label = 1) > 0 AND count(*) FILTER (WHERE label = 0) > 0
    THEN (sum(mr) FILTER (WHERE label = 1) - count(*) FILTER (WHERE label = 1) * (count(*) FILTER (WHERE label = 1) + 1) / 2.0)
         / ((count(*) FILTER (WHERE label = 1))::DOUBLE * count(*) FILTER (WHERE label = 0)) END AS auc
  FROM rk GROUP BY run_id
), mr AS (
  SELECT run_id, coalesce(tags['champion'] = 'true', false) AS is_champion, metrics['auc_roc'] AS recorded_auc
  FROM model_runs
), allp AS (
  SELECT pm.run_id, point, mr.is_champion, pm.threshold,
    CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) ELSE 0 END AS recall,
    CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) ELSE 0 END AS precision,
    CASE WHEN fp + tn > 0 THEN fp::DOUBLE / (fp + tn) ELSE 0 END AS fpr,
    round((fn::DOUBLE / (tp + fp + fn + tn) * 125 + fp::DOUBLE / (tp + fp + fn + tn) * 25) * 100000, 2) AS daily_loss,
    auc.auc, mr.recorded_auc
  FROM pm JOIN mr ON pm.run_id = mr.run_id JOIN auc ON pm.run_id = auc.run_id
), champ AS (
  SELECT max(recall) AS cr FROM allp WHERE is_champion AND point = 'p95'
)
SELECT f.run_id, point, is_champion, threshold, recall, precision, fpr, daily_loss, auc, recorded_auc,
  coalesce(abs(auc - recorded_auc) < 1e-6, false) AS auc_matches,
  NOT is_champion AND coalesce(
    (SELECT g.recall FROM allp g WHERE g.run_id = f.run_id AND g.point = 'p95') - champ.cr >= 0.01 - 1e-12, false) AS wins
FROM allp f, champ
