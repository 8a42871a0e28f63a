-- Per card: lifetime totals and the entries of its last 30 days, ordered by time then id.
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
), t AS (
  SELECT *, max(dt) OVER (PARTITION BY card_uid) AS last_dt FROM b
)
SELECT card_uid, count(*) AS txn_count, count(amount) AS amount_count,
  sum(coalesce(amount, 0)) AS amount_sum, max(amount) AS amount_max,
  TIMESTAMP '2017-12-01 00:00:00' + to_seconds(min(dt)) AS first_seen,
  TIMESTAMP '2017-12-01 00:00:00' + to_seconds(max(dt)) AS last_seen,
  list({'t': TIMESTAMP '2017-12-01 00:00:00' + to_seconds(dt), 'amount': amount} ORDER BY dt, TransactionID)
    FILTER (WHERE dt >= last_dt - 2592000) AS recent
FROM t GROUP BY card_uid
