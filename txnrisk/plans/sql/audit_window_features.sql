-- Scored decisions of the eight audit dates ending at the latest date, with feature vectors.
WITH ok AS (
  SELECT * FROM audit_records WHERE json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT'
), d AS (SELECT max(audit_date) AS as_of FROM audit_records), w AS (
  SELECT ok.* FROM ok, d WHERE stage = 'scored' AND audit_date BETWEEN d.as_of - 7 AND d.as_of
  QUALIFY row_number() OVER (PARTITION BY audit_date, transaction_id, stage
                             ORDER BY written_at DESC, body DESC) = 1
), v AS (
  SELECT audit_date, transaction_id, body::JSON AS b FROM w
)
SELECT audit_date, transaction_id,
  CASE WHEN isnan(TRY_CAST(b->>'fraud_probability' AS DOUBLE)) THEN NULL ELSE TRY_CAST(b->>'fraud_probability' AS DOUBLE) END AS fraud_probability,
  CASE WHEN isnan(TRY_CAST(b->>'threshold_used' AS DOUBLE)) THEN NULL ELSE TRY_CAST(b->>'threshold_used' AS DOUBLE) END AS threshold_used,
  b->>'decision' AS decision,
  CASE WHEN isnan(TRY_CAST(b->'features'->>'txn_count_1h' AS DOUBLE)) THEN NULL ELSE TRY_CAST(b->'features'->>'txn_count_1h' AS DOUBLE) END AS txn_count_1h,
  CASE WHEN isnan(TRY_CAST(b->'features'->>'txn_count_24h' AS DOUBLE)) THEN NULL ELSE TRY_CAST(b->'features'->>'txn_count_24h' AS DOUBLE) END AS txn_count_24h,
  CASE WHEN isnan(TRY_CAST(b->'features'->>'txn_value_24h' AS DOUBLE)) THEN NULL ELSE TRY_CAST(b->'features'->>'txn_value_24h' AS DOUBLE) END AS txn_value_24h,
  CASE WHEN isnan(TRY_CAST(b->'features'->>'amt_was_missing' AS DOUBLE)) THEN NULL ELSE TRY_CAST(b->'features'->>'amt_was_missing' AS DOUBLE) END AS amt_was_missing,
  CASE WHEN isnan(TRY_CAST(b->'features'->>'amt_no_history' AS DOUBLE)) THEN NULL ELSE TRY_CAST(b->'features'->>'amt_no_history' AS DOUBLE) END AS amt_no_history,
  CASE WHEN isnan(TRY_CAST(b->'features'->>'amt_dev_from_card_mean' AS DOUBLE)) THEN NULL ELSE TRY_CAST(b->'features'->>'amt_dev_from_card_mean' AS DOUBLE) END AS amt_dev_from_card_mean,
  CASE WHEN isnan(TRY_CAST(b->'features'->>'amt_dev_ratio_card_mean' AS DOUBLE)) THEN NULL ELSE TRY_CAST(b->'features'->>'amt_dev_ratio_card_mean' AS DOUBLE) END AS amt_dev_ratio_card_mean,
  CASE WHEN isnan(TRY_CAST(b->'features'->>'is_largest_for_card' AS DOUBLE)) THEN NULL ELSE TRY_CAST(b->'features'->>'is_largest_for_card' AS DOUBLE) END AS is_largest_for_card,
  CASE WHEN isnan(TRY_CAST(b->'features'->>'hour_of_day' AS DOUBLE)) THEN NULL ELSE TRY_CAST(b->'features'->>'hour_of_day' AS DOUBLE) END AS hour_of_day,
  CASE WHEN isnan(TRY_CAST(b->'features'->>'day_of_week' AS DOUBLE)) THEN NULL ELSE TRY_CAST(b->'features'->>'day_of_week' AS DOUBLE) END AS day_of_week,
  CASE WHEN isnan(TRY_CAST(b->'features'->>'is_weekend' AS DOUBLE)) THEN NULL ELSE TRY_CAST(b->'features'->>'is_weekend' AS DOUBLE) END AS is_weekend,
  CASE WHEN isnan(TRY_CAST(b->'features'->>'is_late_night' AS DOUBLE)) THEN NULL ELSE TRY_CAST(b->'features'->>'is_late_night' AS DOUBLE) END AS is_late_night,
  CASE WHEN isnan(TRY_CAST(b->'features'->>'card_age_days' AS DOUBLE)) THEN NULL ELSE TRY_CAST(b->'features'->>'card_age_days' AS DOUBLE) END AS card_age_days,
  CASE WHEN isnan(TRY_CAST(b->'features'->>'p_email_was_missing' AS DOUBLE)) THEN NULL ELSE TRY_CAST(b->'features'->>'p_email_was_missing' AS DOUBLE) END AS p_email_was_missing,
  CASE WHEN isnan(TRY_CAST(b->'features'->>'p_email_is_free' AS DOUBLE)) THEN NULL ELSE TRY_CAST(b->'features'->>'p_email_is_free' AS DOUBLE) END AS p_email_is_free,
  CASE WHEN isnan(TRY_CAST(b->'features'->>'card_amt_avg_30d' AS DOUBLE)) THEN NULL ELSE TRY_CAST(b->'features'->>'card_amt_avg_30d' AS DOUBLE) END AS card_amt_avg_30d,
  CASE WHEN isnan(TRY_CAST(b->'features'->>'device_type_fraud_rate' AS DOUBLE)) THEN NULL ELSE TRY_CAST(b->'features'->>'device_type_fraud_rate' AS DOUBLE) END AS device_type_fraud_rate
FROM v
