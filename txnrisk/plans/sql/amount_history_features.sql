-- Amount against the card's earlier non-null amounts (earlier = smaller time, then smaller id).
WITH p AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY TransactionID ORDER BY TransactionID) = 1
), b AS (
  SELECT TransactionID, TransactionDT AS dt,
         CASE WHEN isnan(TransactionAmt) THEN NULL ELSE TransactionAmt END AS amount,
         concat_ws('|', coalesce(CAST(card1 AS VARCHAR), 'NA'), coalesce(CAST(card2 AS VARCHAR), 'NA'),
                   coalesce(CAST(card3 AS VARCHAR), 'NA'), coalesce(CAST(card5 AS VARCHAR), 'NA'),
                   coalesce(CAST(card6 AS VARCHAR), 'NA'), coalesce(CAST(addr1 AS VARCHAR), 'NA')) AS card_uid
  FROM p
), h AS (
  SELECT *, coalesce(amount, 0) AS a0,
    avg(amount) OVER (PARTITION BY card_uid ORDER BY dt, TransactionID ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m,
    max(amount) OVER (PARTITION BY card_uid ORDER BY dt, TransactionID ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx,
    min(dt) OVER (PARTITION BY card_uid) AS first_dt
  FROM b
)
SELECT TransactionID, card_uid,
  CAST(amount IS NULL AS TINYINT) AS amt_was_missing,
  CAST(m IS NULL AS TINYINT) AS amt_no_history,
  CASE WHEN m IS NULL THEN 0.0 ELSE a0 - m END AS amt_dev_from_card_mean,
  CASE WHEN m IS NULL OR abs(m) <= 1e-9 THEN 1.0 ELSE a0 / m END AS amt_dev_ratio_card_mean,
  CAST(mx IS NULL OR a0 > mx AS TINYINT) AS is_largest_for_card,
  (dt - first_dt) / 86400.0 AS card_age_days
FROM h
