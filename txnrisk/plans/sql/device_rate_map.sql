-- Laplace-smoothed fraud rate per device type (null is its own value) and overall.
WITH p AS (
  SELECT TransactionID, isFraud FROM payments
  QUALIFY row_number() OVER (PARTITION BY TransactionID ORDER BY TransactionID) = 1
), j AS (
  SELECT p.TransactionID, coalesce(p.isFraud, 0) AS y, i.DeviceType
  FROM p LEFT JOIN payment_identity i ON p.TransactionID = i.TransactionID
)
SELECT DeviceType, false AS is_overall, count(*) AS n, sum(y)::BIGINT AS positives,
       (sum(y) + 1.0) / (count(*) + 2.0) AS rate
FROM j GROUP BY DeviceType
UNION ALL
SELECT NULL, true, count(*), sum(y)::BIGINT, (sum(y) + 1.0) / (count(*) + 2.0) FROM j
