-- Price board of the trade collection's change documents.
WITH cdocs AS (
  SELECT token, operationType, wallTime, fullDocument,
         CASE WHEN json_valid(fullDocument) AND json_type(fullDocument) = 'OBJECT' THEN fullDocument END AS doc
  FROM change_events WHERE ns.db = 'bourse' AND ns.coll = 'fills' AND fullDocument IS NOT NULL
),
cstock AS (
  SELECT *, CASE WHEN doc IS NOT NULL THEN CASE WHEN json_type(json_extract(doc, '$."stock"')) = 'VARCHAR' THEN json_extract_string(doc, '$."stock"') WHEN json_type(json_extract(doc, '$."stock"')) IN ('NULL') THEN NULL ELSE CAST(json_extract(doc, '$."stock"') AS VARCHAR) END END AS stock FROM cdocs
),
ctrades AS (
  SELECT token, stock,
         CASE WHEN regexp_matches(CASE WHEN json_type(json_extract(doc, '$."price"')) = 'VARCHAR' THEN json_extract_string(doc, '$."price"') WHEN json_type(json_extract(doc, '$."price"')) IN ('NULL') THEN NULL ELSE CAST(json_extract(doc, '$."price"') AS VARCHAR) END, '^\s*(?:[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|Infinity)|NaN)\s*$') THEN TRY_CAST(regexp_replace(CASE WHEN json_type(json_extract(doc, '$."price"')) = 'VARCHAR' THEN json_extract_string(doc, '$."price"') WHEN json_type(json_extract(doc, '$."price"')) IN ('NULL') THEN NULL ELSE CAST(json_extract(doc, '$."price"') AS VARCHAR) END, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS price,
         CASE WHEN regexp_matches(CASE WHEN json_type(json_extract(doc, '$."previousPrice"')) = 'VARCHAR' THEN json_extract_string(doc, '$."previousPrice"') WHEN json_type(json_extract(doc, '$."previousPrice"')) IN ('NULL') THEN NULL ELSE CAST(json_extract(doc, '$."previousPrice"') AS VARCHAR) END, '^\s*(?:[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|Infinity)|NaN)\s*$') THEN TRY_CAST(regexp_replace(CASE WHEN json_type(json_extract(doc, '$."previousPrice"')) = 'VARCHAR' THEN json_extract_string(doc, '$."previousPrice"') WHEN json_type(json_extract(doc, '$."previousPrice"')) IN ('NULL') THEN NULL ELSE CAST(json_extract(doc, '$."previousPrice"') AS VARCHAR) END, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS previous_price,
         wallTime AS received_ts
  FROM cstock WHERE stock IS NOT NULL
),
csummary AS (
  SELECT stock, count(*) AS total_transactions,
         min(price) AS min_price,
         max(price) AS max_price,
         max(previous_price) AS last_day_price,
         first(price ORDER BY received_ts DESC, token DESC) FILTER (WHERE received_ts IS NOT NULL) AS most_recent_price,
         max(received_ts) AS last_updated_time
  FROM ctrades GROUP BY stock
)
SELECT stock,
       coalesce(printf('%.2f', last_day_price), '0') AS last_day_price,
       coalesce(printf('%.2f', most_recent_price), 'N/A') AS most_recent_price,
       coalesce(printf('%.2f', min_price), 'N/A') AS min_price,
       coalesce(printf('%.2f', max_price), 'N/A') AS max_price,
       coalesce(printf('%.2f', CASE WHEN most_recent_price IS NOT NULL AND last_day_price > 0 AND NOT isnan(last_day_price) THEN ((most_recent_price - last_day_price) / last_day_price) * 100 END) || '%', 'N/A') AS change_percent,
       total_transactions,
       coalesce(strftime(last_updated_time AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f'), 'N/A') AS last_updated_time
FROM csummary ORDER BY stock
