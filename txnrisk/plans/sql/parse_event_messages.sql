-- Inbound messages: first delivery per transaction, typed request fields and sorted error codes.
WITH m AS (
  SELECT msg_offset, ingest_time, payload,
    coalesce(json_type(CASE WHEN json_valid(payload) THEN payload END) = 'OBJECT', false) AS ok
  FROM event_messages
), j AS (
  SELECT msg_offset, ingest_time, ok, (CASE WHEN ok THEN payload END)::JSON AS j FROM m
), t AS (
  SELECT msg_offset, ingest_time, ok,
    j->>'transaction_id' AS transaction_id, j->>'card_id' AS card_id,
    j->>'device_type' AS device_type,
    j->>'amount' AS amount_t, j->>'hour_of_day' AS hour_t, j->>'day_of_week' AS day_t,
    j->>'destination_account_age_days' AS age_t,
    j->>'tx_velocity_1h' AS v1_t, j->>'tx_velocity_24h' AS v24_t, j->>'amt_deviation' AS dev_t,
    j->>'is_late_night' AS late_t, j->>'is_weekend' AS weekend_t, j->>'card_age_days' AS cage_t,
    j->'_raw'->>'TransactionDT' AS dt_t
  FROM j
), n AS (
  SELECT *,
    CASE WHEN isnan(TRY_CAST(amount_t AS DOUBLE)) THEN NULL ELSE TRY_CAST(amount_t AS DOUBLE) END AS amount,
    TRY_CAST(hour_t AS DOUBLE) AS hour_d, TRY_CAST(day_t AS DOUBLE) AS day_d,
    TRY_CAST(age_t AS DOUBLE) AS age_d, TRY_CAST(v1_t AS DOUBLE) AS v1_d,
    TRY_CAST(v24_t AS DOUBLE) AS v24_d, TRY_CAST(cage_t AS DOUBLE) AS cage_d,
    CASE WHEN isnan(TRY_CAST(dev_t AS DOUBLE)) THEN NULL ELSE TRY_CAST(dev_t AS DOUBLE) END AS dev,
    CASE WHEN isnan(TRY_CAST(dt_t AS DOUBLE)) THEN NULL ELSE TRY_CAST(dt_t AS DOUBLE) END AS event_dt
  FROM t
), v AS (
  SELECT *,
    CASE WHEN hour_d = floor(hour_d) THEN CAST(hour_d AS INTEGER) END AS hour_of_day,
    CASE WHEN day_d = floor(day_d) THEN CAST(day_d AS INTEGER) END AS day_of_week,
    CASE WHEN age_d = floor(age_d) THEN CAST(age_d AS INTEGER) END AS destination_account_age_days,
    CASE WHEN v1_d = floor(v1_d) THEN CAST(v1_d AS INTEGER) END AS v1,
    CASE WHEN v24_d = floor(v24_d) THEN CAST(v24_d AS INTEGER) END AS v24,
    CASE WHEN cage_d = floor(cage_d) THEN CAST(cage_d AS INTEGER) END AS cage
  FROM n
), e AS (
  SELECT *,
    CASE WHEN NOT ok THEN ['malformed'] ELSE list_sort(list_filter([
      CASE WHEN transaction_id IS NULL THEN 'missing:transaction_id' END,
      CASE WHEN card_id IS NULL THEN 'missing:card_id' END,
      CASE WHEN device_type IS NULL THEN 'missing:device_type' END,
      CASE WHEN amount_t IS NULL THEN 'missing:amount' END,
      CASE WHEN amount_t IS NOT NULL AND amount IS NULL THEN 'invalid:amount' END,
      CASE WHEN amount IS NOT NULL AND NOT amount > 0 THEN 'invalid:amount' END,
      CASE WHEN hour_t IS NULL THEN 'missing:hour_of_day' END,
      CASE WHEN hour_t IS NOT NULL AND hour_of_day IS NULL THEN 'invalid:hour_of_day' END,
      CASE WHEN hour_of_day IS NOT NULL AND NOT hour_of_day BETWEEN 0 AND 23 THEN 'invalid:hour_of_day' END,
      CASE WHEN day_t IS NULL THEN 'missing:day_of_week' END,
      CASE WHEN day_t IS NOT NULL AND day_of_week IS NULL THEN 'invalid:day_of_week' END,
      CASE WHEN day_of_week IS NOT NULL AND NOT day_of_week BETWEEN 0 AND 6 THEN 'invalid:day_of_week' END,
      CASE WHEN age_t IS NULL THEN 'missing:destination_account_age_days' END,
      CASE WHEN age_t IS NOT NULL AND destination_account_age_days IS NULL THEN 'invalid:destination_account_age_days' END,
      CASE WHEN destination_account_age_days IS NOT NULL AND destination_account_age_days < 0 THEN 'invalid:destination_account_age_days' END
    ], lambda x: x IS NOT NULL)) END AS errors
  FROM v
), first AS (
  SELECT * FROM e WHERE transaction_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY msg_offset) = 1
  UNION ALL
  SELECT * FROM e WHERE transaction_id IS NULL
)
SELECT msg_offset, ingest_time, transaction_id, len(errors) = 0 AS accepted, errors, card_id, amount,
  device_type, hour_of_day, day_of_week, destination_account_age_days,
  CASE WHEN ok THEN coalesce(v1, 0) END AS tx_velocity_1h,
  CASE WHEN ok THEN coalesce(v24, 0) END AS tx_velocity_24h,
  CASE WHEN ok THEN coalesce(dev, 1.0) END AS amt_deviation,
  CASE WHEN ok THEN coalesce(CASE lower(late_t) WHEN 'true' THEN true WHEN 'false' THEN false END, false) END AS is_late_night,
  CASE WHEN ok THEN coalesce(CASE lower(weekend_t) WHEN 'true' THEN true WHEN 'false' THEN false END, false) END AS is_weekend,
  CASE WHEN ok THEN coalesce(cage, 0) END AS card_age_days,
  event_dt
FROM first
