-- The first trade of each day, stock and direction that is five percent or more from its previous day's price.
WITH typed_all AS (
  SELECT _id."$oid" AS trade_id, stock, type,
         CASE WHEN regexp_matches(price, '^\s*(?:[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|Infinity)|NaN)\s*$') THEN TRY_CAST(regexp_replace(price, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS price,
         CASE WHEN regexp_matches(previousPrice, '^\s*(?:[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|Infinity)|NaN)\s*$') THEN TRY_CAST(regexp_replace(previousPrice, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS previous_price,
         CASE WHEN regexp_matches(received_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?$') THEN TRY_CAST(received_time AS TIMESTAMP) END AS received_ts,
         landed_file
  FROM trade_records
),
typed AS (SELECT * FROM typed_all WHERE stock IS NOT NULL),
moves AS (
  SELECT *, ((price - previous_price) / previous_price) * 100 AS change_percent
  FROM typed WHERE price IS NOT NULL AND received_ts IS NOT NULL AND previous_price > 0
),
far AS (
  SELECT *, CAST(received_ts AS DATE) AS day, CASE WHEN change_percent > 0 THEN 'up' ELSE 'down' END AS direction
  FROM moves WHERE NOT isnan(change_percent) AND abs(change_percent) >= 5
)
SELECT day, stock, direction, received_ts AS alert_time, price, previous_price, change_percent,
       count(*) OVER (PARTITION BY day, stock, direction) AS moves
FROM far
QUALIFY row_number() OVER (PARTITION BY day, stock, direction ORDER BY received_ts, trade_id NULLS FIRST, price, previous_price) = 1
