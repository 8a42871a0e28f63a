-- Payments as inbound event messages with calendar, neutral history fields and raw payload.
WITH p AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY TransactionID ORDER BY TransactionID) = 1
), j AS (
  SELECT p.*, i.DeviceType,
    TIMESTAMP '2017-12-01 00:00:00' + to_seconds(p.TransactionDT) AS t,
    CASE WHEN isnan(p.TransactionAmt) THEN NULL ELSE p.TransactionAmt END AS amt
  FROM p LEFT JOIN payment_identity i ON p.TransactionID = i.TransactionID
)
SELECT TransactionID, 'TXN-' || CAST(TransactionID AS VARCHAR) AS transaction_id,
  concat_ws('|', coalesce(CAST(card1 AS VARCHAR), 'NA'), coalesce(CAST(card2 AS VARCHAR), 'NA'),
            coalesce(CAST(card3 AS VARCHAR), 'NA'), coalesce(CAST(card5 AS VARCHAR), 'NA'),
            coalesce(CAST(card6 AS VARCHAR), 'NA'), coalesce(CAST(addr1 AS VARCHAR), 'NA')) AS card_id,
  round(amt, 2) AS amount, DeviceType AS device_type,
  CAST(hour(t) AS INTEGER) AS hour_of_day, CAST(isodow(t) - 1 AS INTEGER) AS day_of_week,
  hour(t) <= 4 AS is_late_night, isodow(t) >= 6 AS is_weekend,
  0 AS destination_account_age_days, 0 AS tx_velocity_1h, 0 AS tx_velocity_24h,
  1.0::DOUBLE AS amt_deviation, 0 AS card_age_days,
  {'TransactionAmt': amt, 'TransactionDT': CAST(TransactionDT AS DOUBLE), 'DeviceType': DeviceType,
   'P_emaildomain': P_emaildomain, 'card1': card1, 'card2': card2, 'card3': card3, 'card5': card5,
   'card6': card6, 'addr1': addr1} AS raw,
  t AS event_time
FROM j
