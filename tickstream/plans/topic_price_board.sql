-- Price board straight from the trade topic.
WITH msgs AS (
  SELECT partition, "offset", timestamp, value IS NULL AS is_null,
         CASE WHEN value IS NOT NULL THEN decode(value) END AS raw
  FROM topic_messages WHERE topic = 'tradecap.bourse.fills'
),
parsed AS (
  SELECT *,
         CASE WHEN json_valid(raw) THEN json_type(raw) END AS t1,
         CASE WHEN json_valid(raw) AND json_type(raw) = 'VARCHAR' THEN json_extract_string(raw, '$') END AS inner_text
  FROM msgs
),
classified AS (
  SELECT *,
         CASE WHEN t1 = 'OBJECT' THEN 'plain'
              WHEN inner_text IS NOT NULL AND json_valid(inner_text) AND json_type(inner_text) = 'OBJECT' THEN 'double' END AS encoding
  FROM parsed
),
docs AS (
  SELECT *, CASE encoding WHEN 'plain' THEN raw WHEN 'double' THEN inner_text END AS doc FROM classified
),
outcomes AS (
  SELECT *,
         CASE WHEN doc IS NOT NULL THEN CASE WHEN json_type(json_extract(doc, '$."stock"')) = 'VARCHAR' THEN json_extract_string(doc, '$."stock"') WHEN json_type(json_extract(doc, '$."stock"')) IN ('NULL') THEN NULL ELSE CAST(json_extract(doc, '$."stock"') AS VARCHAR) END END AS stock,
         CASE WHEN is_null THEN 'null_value'
              WHEN doc IS NOT NULL AND (CASE WHEN json_type(json_extract(doc, '$."stock"')) = 'VARCHAR' THEN json_extract_string(doc, '$."stock"') WHEN json_type(json_extract(doc, '$."stock"')) IN ('NULL') THEN NULL ELSE CAST(json_extract(doc, '$."stock"') AS VARCHAR) END) IS NOT NULL THEN 'accepted'
              WHEN doc IS NOT NULL THEN 'no_stock'
              WHEN t1 IS NULL THEN 'not_json'
              ELSE 'not_object' END AS outcome
  FROM docs
),
trades AS (
  SELECT partition, "offset",
         CASE WHEN json_type(json_extract(doc, '$._id."$oid"')) = 'VARCHAR' THEN json_extract_string(doc, '$._id."$oid"') END AS trade_id,
         stock,
         CASE WHEN json_type(json_extract(doc, '$."type"')) = 'VARCHAR' THEN json_extract_string(doc, '$."type"') END AS type,
         CASE WHEN regexp_matches(CASE WHEN json_type(json_extract(doc, '$."price"')) = 'VARCHAR' THEN json_extract_string(doc, '$."price"') WHEN json_type(json_extract(doc, '$."price"')) IN ('NULL') THEN NULL ELSE CAST(json_extract(doc, '$."price"') AS VARCHAR) END, '^\s*(?:[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|Infinity)|NaN)\s*$') THEN TRY_CAST(regexp_replace(CASE WHEN json_type(json_extract(doc, '$."price"')) = 'VARCHAR' THEN json_extract_string(doc, '$."price"') WHEN json_type(json_extract(doc, '$."price"')) IN ('NULL') THEN NULL ELSE CAST(json_extract(doc, '$."price"') AS VARCHAR) END, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS price,
         CASE WHEN regexp_matches(CASE WHEN json_type(json_extract(doc, '$."previousPrice"')) = 'VARCHAR' THEN json_extract_string(doc, '$."previousPrice"') WHEN json_type(json_extract(doc, '$."previousPrice"')) IN ('NULL') THEN NULL ELSE CAST(json_extract(doc, '$."previousPrice"') AS VARCHAR) END, '^\s*(?:[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|Infinity)|NaN)\s*$') THEN TRY_CAST(regexp_replace(CASE WHEN json_type(json_extract(doc, '$."previousPrice"')) = 'VARCHAR' THEN json_extract_string(doc, '$."previousPrice"') WHEN json_type(json_extract(doc, '$."previousPrice"')) IN ('NULL') THEN NULL ELSE CAST(json_extract(doc, '$."previousPrice"') AS VARCHAR) END, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS previous_price,
         timestamp AS received_ts
  FROM outcomes WHERE outcome = 'accepted'
),
summary AS (
  SELECT stock, count(*) AS total_transactions,
         min(price) AS min_price,
         max(price) AS max_price,
         max(previous_price) AS last_day_price,
         first(price ORDER BY received_ts DESC, partition DESC, "offset" DESC) FILTER (WHERE received_ts IS NOT NULL) AS most_recent_price,
         max(received_ts) AS last_updated_time
  FROM trades GROUP BY stock
)
SELECT stock,
       coalesce(printf('%.2f', last_day_price), '0') AS last_day_price,
       coalesce(printf('%.2f', most_recent_price), 'N/A') AS most_recent_price,
       coalesce(printf('%.2f', min_price), 'N/A') AS min_price,
       coalesce(printf('%.2f', max_price), 'N/A') AS max_price,
       coalesce(printf('%.2f', CASE WHEN most_recent_price IS NOT NULL AND last_day_price > 0 AND NOT isnan(last_day_price) THEN ((most_recent_price - last_day_price) / last_day_price) * 100 END) || '%', 'N/A') AS change_percent,
       total_transactions,
       coalesce(strftime(last_updated_time AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f'), 'N/A') AS last_updated_time
FROM summary ORDER BY stock
