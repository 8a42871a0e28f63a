-- Summary statistics of non-null payment amounts with exact interpolated quartiles.
WITH p AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY TransactionID ORDER BY TransactionID) = 1
), a AS (
  SELECT TransactionAmt AS x FROM p WHERE TransactionAmt IS NOT NULL AND NOT isnan(TransactionAmt)
)
SELECT count(x) AS count, avg(x) AS mean, CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS std,
  min(x) AS min, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50,
  quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM a
