-- Sorted per-stock price board of all landed records.
WITH typed_all AS (
  SELECT _id."$oid" AS trade_id, stock, type,
         CASE WHEN regexp_matches(price, '^\s*(?:[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|Infinity)|NaN)\s*$') THEN TRY_CAST(regexp_replace(price, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS price,
         CASE WHEN regexp_matches(previousPrice, '^\s*(?:[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|Infinity)|NaN)\s*$') THEN TRY_CAST(regexp_replace(previousPrice, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS previous_price,
         CASE WHEN regexp_matches(received_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?$') THEN TRY_CAST(received_time AS TIMESTAMP) END AS received_ts,
         landed_file
  FROM trade_records
),
typed AS (SELECT * FROM typed_all WHERE stock IS NOT NULL),
summary AS (
  SELECT stock,
         count(*) AS total_transactions,
         min(price) AS min_price,
         max(price) AS max_price,
         max(previous_price) AS last_day_price,
         first(price ORDER BY received_ts DESC, trade_id DESC NULLS LAST, price DESC NULLS LAST)
           FILTER (WHERE received_ts IS NOT NULL) AS most_recent_price,
         max(received_ts) AS last_updated_time
  FROM typed GROUP BY stock
)
SELECT stock,
       coalesce(printf('%.2f', last_day_price), '0') AS last_day_price,
       coalesce(printf('%.2f', most_recent_price), 'N/A') AS most_recent_price,
       coalesce(printf('%.2f', min_price), 'N/A') AS min_price,
       coalesce(printf('%.2f', max_price), 'N/A') AS max_price,
       coalesce(printf('%.2f', CASE WHEN most_recent_price IS NOT NULL AND last_day_price > 0 AND NOT isnan(last_day_price) THEN ((most_recent_price - last_day_price) / last_day_price) * 100 END) || '%', 'N/A') AS change_percent,
       total_transactions,
       coalesce(strftime(last_updated_time, '%Y-%m-%dT%H:%M:%S.%f'), 'N/A') AS last_updated_time
FROM summary ORDER BY stock
