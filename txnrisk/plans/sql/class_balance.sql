-- Counts and shares of fraud and legitimate payments.
WITH p AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY TransactionID ORDER BY TransactionID) = 1
)
SELECT count(*) AS rows, count(*) FILTER (WHERE isFraud IS NULL) AS unlabelled,
  count(*) FILTER (WHERE isFraud = 1) AS fraud, count(*) FILTER (WHERE isFraud = 0) AS legitimate,
  (count(*) FILTER (WHERE isFraud = 1))::DOUBLE / nullif(count(isFraud) FILTER (WHERE isFraud IN (0, 1)), 0) AS fraud_share,
  (count(*) FILTER (WHERE isFraud = 0))::DOUBLE / nullif(count(isFraud) FILTER (WHERE isFraud IN (0, 1)), 0) AS legitimate_share,
  (count(*) FILTER (WHERE isFraud = 0))::DOUBLE / nullif(count(*) FILTER (WHERE isFraud = 1), 0) AS legit_per_fraud
FROM p
