-- Each day's five greatest gains and five greatest losses against the base price.
WITH typed_all AS (
  SELECT _id."$oid" AS trade_id, stock, type,
         CASE WHEN regexp_matches(price, '^\s*(?:[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|Infinity)|NaN)\s*$') THEN TRY_CAST(regexp_replace(price, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS price,
         CASE WHEN regexp_matches(previousPrice, '^\s*(?:[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|Infinity)|NaN)\s*$') THEN TRY_CAST(regexp_replace(previousPrice, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS previous_price,
         CASE WHEN regexp_matches(received_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?$') THEN TRY_CAST(received_time AS TIMESTAMP) END AS received_ts,
         landed_file
  FROM trade_records
),
typed AS (SELECT * FROM typed_all WHERE stock IS NOT NULL),
daily AS (
  SELECT CAST(received_ts AS DATE) AS day, stock,
         count(*) AS total_transactions,
         min(price) AS min_price,
         max(price) AS max_price,
         max(previous_price) AS last_day_price,
         first(price ORDER BY received_ts DESC, trade_id DESC NULLS LAST, price DESC NULLS LAST)
           FILTER (WHERE received_ts IS NOT NULL) AS most_recent_price,
         max(received_ts) AS last_updated_time
  FROM typed WHERE received_ts IS NOT NULL GROUP BY 1, 2
),
changes AS (
  SELECT *, ((most_recent_price - last_day_price) / last_day_price) * 100 AS change_percent
  FROM daily WHERE most_recent_price IS NOT NULL AND last_day_price > 0 AND NOT isnan(last_day_price)
),
ranked AS (
  SELECT *, CASE WHEN change_percent > 0 THEN 'gainer' ELSE 'loser' END AS direction,
         row_number() OVER (PARTITION BY day, change_percent > 0 ORDER BY abs(change_percent) DESC, stock) AS position
  FROM changes WHERE change_percent <> 0 AND NOT isnan(change_percent)
)
SELECT day, direction, CAST(position AS INTEGER) AS position, stock, most_recent_price, last_day_price, change_percent
FROM ranked WHERE position <= 5
