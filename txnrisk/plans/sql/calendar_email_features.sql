-- Calendar and purchaser-mail flags per payment.
WITH p AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY TransactionID ORDER BY TransactionID) = 1
), b AS (
  SELECT TransactionID, P_emaildomain,
         TIMESTAMP '2017-12-01 00:00:00' + to_seconds(TransactionDT) AS event_time
  FROM p
)
SELECT TransactionID, event_time,
  CAST(hour(event_time) AS TINYINT) AS hour_of_day,
  CAST(isodow(event_time) - 1 AS TINYINT) AS day_of_week,
  CAST(isodow(event_time) >= 6 AS TINYINT) AS is_weekend,
  CAST(hour(event_time) <= 4 AS TINYINT) AS is_late_night,
  CAST(P_emaildomain IS NULL AS TINYINT) AS p_email_was_missing,
  CAST(coalesce(lower(P_emaildomain) IN ('gmail.com', 'googlemail.com', 'yahoo.com', 'yahoo.co.uk',
    'yahoo.fr', 'yahoo.de', 'yahoo.es', 'yahoo.co.jp', 'ymail.com', 'hotmail.com', 'hotmail.co.uk',
    'hotmail.fr', 'hotmail.de', 'hotmail.es', 'outlook.com', 'outlook.es', 'live.com', 'live.com.mx',
    'live.fr', 'msn.com', 'aol.com', 'aim.com', 'icloud.com', 'me.com', 'mac.com', 'mail.com',
    'gmx.de', 'web.de', 'protonmail.com', 'yandex.ru', 'zoho.com'), false) AS TINYINT) AS p_email_is_free
FROM b
