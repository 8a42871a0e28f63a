-- Reasons worth showing per scored payment, and a headline.
WITH ok AS (
  SELECT * FROM audit_records WHERE json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT'
), w AS (
  SELECT * FROM ok WHERE stage = 'scored'
  QUALIFY row_number() OVER (PARTITION BY transaction_id, stage ORDER BY written_at DESC, body DESC) = 1
), r AS (
  SELECT transaction_id,
    from_json(body::JSON->'fca_explanation'->'top_reasons', '[{"value":"VARCHAR","reason":"VARCHAR"}]') AS top,
    coalesce(from_json(body::JSON->'reasons', '["VARCHAR"]'), []::VARCHAR[]) AS reasons
  FROM w
), k AS (
  SELECT transaction_id, reasons,
    list_transform(list_filter(top, lambda x: x.value IS NOT NULL), lambda x: x.reason) AS with_value,
    list_filter(reasons, lambda t: NOT regexp_matches(t, '(?i)=\s*None\s*$')) AS informative
  FROM r
), kept AS (
  SELECT transaction_id,
    CASE WHEN len(with_value) > 0 THEN with_value
         WHEN len(informative) > 0 THEN informative ELSE reasons END AS kept
  FROM k
)
SELECT transaction_id, kept, coalesce(kept[1], 'No dominant signal in the supplied features') AS headline
FROM kept
