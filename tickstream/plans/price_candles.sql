-- Opening, highest, lowest and closing price per stock and five minutes of trading.
WITH typed_all AS (
  SELECT _id."$oid" AS trade_id, stock, type,
         CASE WHEN regexp_matches(price, '^\s*(?:[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|Infinity)|NaN)\s*$') THEN TRY_CAST(regexp_replace(price, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS price,
         CASE WHEN regexp_matches(previousPrice, '^\s*(?:[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|Infinity)|NaN)\s*$') THEN TRY_CAST(regexp_replace(previousPrice, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS previous_price,
         CASE WHEN regexp_matches(received_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?$') THEN TRY_CAST(received_time AS TIMESTAMP) END AS received_ts,
         landed_file
  FROM trade_records
),
typed AS (SELECT * FROM typed_all WHERE stock IS NOT NULL),
priced AS (SELECT * FROM typed WHERE price IS NOT NULL AND received_ts IS NOT NULL)
SELECT stock, time_bucket(INTERVAL 5 MINUTE, received_ts) AS interval_start,
       first(price ORDER BY received_ts ASC, trade_id ASC NULLS FIRST, price ASC) AS open_price,
       max(price) AS high_price,
       min(price) AS low_price,
       first(price ORDER BY received_ts DESC, trade_id DESC NULLS LAST, price DESC) AS close_price,
       count(*) AS trades
FROM priced GROUP BY 1, 2
