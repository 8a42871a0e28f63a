-- Velocity features of each payment from its card's earlier payments, frames [t - w, t).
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
)
SELECT TransactionID, card_uid,
  CAST(count(*) OVER (PARTITION BY card_uid ORDER BY dt RANGE BETWEEN 3600 PRECEDING AND 1 PRECEDING) AS INTEGER) AS txn_count_1h,
  CAST(count(*) OVER (PARTITION BY card_uid ORDER BY dt RANGE BETWEEN 86400 PRECEDING AND 1 PRECEDING) AS INTEGER) AS txn_count_24h,
  coalesce(sum(coalesce(amount, 0)) OVER (PARTITION BY card_uid ORDER BY dt RANGE BETWEEN 86400 PRECEDING AND 1 PRECEDING), 0) AS txn_value_24h,
  coalesce(avg(coalesce(amount, 0)) OVER (PARTITION BY card_uid ORDER BY dt RANGE BETWEEN 2592000 PRECEDING AND 1 PRECEDING), coalesce(amount, 0)) AS card_amt_avg_30d
FROM b
