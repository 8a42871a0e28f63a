-- Mean, median and maximum amount per label.
WITH p AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY TransactionID ORDER BY TransactionID) = 1
)
SELECT isFraud, count(*) AS rows, avg(TransactionAmt) AS mean, median(TransactionAmt) AS median,
  max(TransactionAmt) AS max
FROM p
WHERE isFraud IS NOT NULL AND TransactionAmt IS NOT NULL AND NOT isnan(TransactionAmt)
GROUP BY isFraud
