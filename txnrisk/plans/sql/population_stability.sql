-- Population stability index per day and name, from the features of all payments and the audit trail.
WITH base_values AS (
  SELECT name, value FROM (SELECT txn_count_1h::DOUBLE AS txn_count_1h, txn_count_24h::DOUBLE AS txn_count_24h, txn_value_24h::DOUBLE AS txn_value_24h, card_amt_avg_30d::DOUBLE AS card_amt_avg_30d
    FROM card_velocity_features) UNPIVOT (value FOR name IN (txn_count_1h, txn_count_24h, txn_value_24h, card_amt_avg_30d))
  UNION ALL
  SELECT name, value FROM (SELECT amt_was_missing::DOUBLE AS amt_was_missing, amt_no_history::DOUBLE AS amt_no_history, amt_dev_from_card_mean::DOUBLE AS amt_dev_from_card_mean, amt_dev_ratio_card_mean::DOUBLE AS amt_dev_ratio_card_mean, is_largest_for_card::DOUBLE AS is_largest_for_card, card_age_days::DOUBLE AS card_age_days
    FROM amount_history_features) UNPIVOT (value FOR name IN (amt_was_missing, amt_no_history, amt_dev_from_card_mean, amt_dev_ratio_card_mean, is_largest_for_card, card_age_days))
  UNION ALL
  SELECT name, value FROM (SELECT hour_of_day::DOUBLE AS hour_of_day, day_of_week::DOUBLE AS day_of_week, is_weekend::DOUBLE AS is_weekend, is_late_night::DOUBLE AS is_late_night, p_email_was_missing::DOUBLE AS p_email_was_missing, p_email_is_free::DOUBLE AS p_email_is_free
    FROM calendar_email_features) UNPIVOT (value FOR name IN (hour_of_day, day_of_week, is_weekend, is_late_night, p_email_was_missing, p_email_is_free))
  UNION ALL
  SELECT 'device_type_fraud_rate', m.rate
  FROM (SELECT DISTINCT TransactionID FROM payments) p
  LEFT JOIN payment_identity i ON p.TransactionID = i.TransactionID
  JOIN device_rate_map m ON NOT m.is_overall AND m.DeviceType IS NOT DISTINCT FROM i.DeviceType
  UNION ALL
  SELECT 'fraud_probability', score FROM run_scores
  WHERE run_id IN (SELECT run_id FROM model_runs WHERE tags['champion'] = 'true')
), base AS (
  SELECT name, round(value, 4) AS value FROM base_values WHERE value IS NOT NULL AND NOT isnan(value)
), edges AS (
  SELECT DISTINCT name, min(value) AS edge
  FROM (SELECT name, value, rank() OVER up + count(*) OVER (PARTITION BY name, value) - 1 AS upto,
               count(*) OVER (PARTITION BY name) AS n
        FROM base WINDOW up AS (PARTITION BY name ORDER BY value)), range(1, 10) t(k)
  WHERE upto * 10 >= n * k GROUP BY name, k
), latest AS (
  SELECT audit_date, body::JSON AS b FROM audit_records
  WHERE json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT'
  QUALIFY row_number() OVER (PARTITION BY audit_date, transaction_id, stage
                             ORDER BY written_at DESC, body DESC) = 1 AND stage = 'scored'
), names AS (
  SELECT unnest(['fraud_probability', 'txn_count_1h', 'txn_count_24h', 'txn_value_24h', 'amt_was_missing', 'amt_no_history', 'amt_dev_from_card_mean', 'amt_dev_ratio_card_mean', 'is_largest_for_card', 'hour_of_day', 'day_of_week', 'is_weekend', 'is_late_night', 'card_age_days', 'p_email_was_missing', 'p_email_is_free', 'card_amt_avg_30d', 'device_type_fraud_rate']) AS name
), live AS (
  SELECT audit_date, name, round(value, 4) AS value
  FROM (SELECT audit_date, name, TRY_CAST(CASE WHEN name = 'fraud_probability' THEN b->>name
                                               ELSE b->'features'->>name END AS DOUBLE) AS value
        FROM latest, names)
  WHERE value IS NOT NULL AND NOT isnan(value)
), base_bins AS (
  SELECT name, bin, count(*) AS n
  FROM (SELECT b.name, (SELECT count(*) FROM edges e WHERE e.name = b.name AND e.edge < b.value) AS bin FROM base b)
  GROUP BY ALL
), live_bins AS (
  SELECT audit_date, name, bin, count(*) AS n
  FROM (SELECT audit_date, l.name,
               (SELECT count(*) FROM edges e WHERE e.name = l.name AND e.edge < l.value) AS bin FROM live l)
  GROUP BY ALL
), cells AS (
  SELECT d.as_of::DATE AS as_of, names.name, bins.bin,
         coalesce((SELECT sum(n) FROM live_bins l WHERE l.name = names.name AND l.bin = bins.bin
                   AND l.audit_date BETWEEN d.as_of::DATE - 7 AND d.as_of::DATE), 0) AS l,
         coalesce((SELECT sum(n) FROM base_bins b WHERE b.name = names.name AND b.bin = bins.bin), 0) AS b
  FROM (SELECT unnest(generate_series(min(audit_date), max(audit_date), INTERVAL 1 DAY)) AS as_of FROM audit_records) d,
       names, range(0, 10) bins(bin)
), shares AS (
  SELECT as_of, name, l, greatest(l / nullif(sum(l) OVER w, 0), 0.0001) AS ls,
         greatest(coalesce(b / nullif(sum(b) OVER w, 0), 0), 0.0001) AS bs
  FROM cells WINDOW w AS (PARTITION BY as_of, name)
)
SELECT as_of, name, sum(l)::BIGINT AS live_values,
       CASE WHEN sum(l) > 0 THEN sum((ls - bs) * ln(ls / bs)) END AS psi,
       CASE WHEN sum(l) > 0 THEN sum((ls - bs) * ln(ls / bs)) > 0.1 END AS drifted
FROM shares GROUP BY as_of, name
