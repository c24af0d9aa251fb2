-- Each stock's last trade of the day before the end of each interval, by the side of its previous day's price.
WITH typed_all AS (
  SELECT _id."$oid" AS trade_id, stock, type,
         CASE WHEN regexp_matches(price, '^\s*(?:[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|Infinity)|NaN)\s*$') THEN TRY_CAST(regexp_replace(price, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS price,
         CASE WHEN regexp_matches(previousPrice, '^\s*(?:[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|Infinity)|NaN)\s*$') THEN TRY_CAST(regexp_replace(previousPrice, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS previous_price,
         CASE WHEN regexp_matches(received_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?$') THEN TRY_CAST(received_time AS TIMESTAMP) END AS received_ts,
         landed_file
  FROM trade_records
),
typed AS (SELECT * FROM typed_all WHERE stock IS NOT NULL),
counted AS (
  SELECT *, time_bucket(INTERVAL 5 MINUTE, received_ts) AS interval_start FROM typed
  WHERE price IS NOT NULL AND received_ts IS NOT NULL AND previous_price > 0 AND NOT isnan(price) AND NOT isnan(previous_price)
),
lasts AS (
  SELECT * FROM counted QUALIFY row_number() OVER (
    PARTITION BY stock, interval_start
    ORDER BY received_ts DESC, trade_id DESC NULLS LAST, price DESC, previous_price DESC) = 1
),
standing AS (
  SELECT i.interval_start, l.price, l.previous_price
  FROM (SELECT DISTINCT interval_start FROM counted) i
  JOIN lasts l ON l.interval_start <= i.interval_start AND CAST(l.interval_start AS DATE) = CAST(i.interval_start AS DATE)
  QUALIFY row_number() OVER (PARTITION BY i.interval_start, l.stock ORDER BY l.interval_start DESC) = 1
)
SELECT interval_start,
       count(*) FILTER (WHERE price > previous_price) AS advances,
       count(*) FILTER (WHERE price < previous_price) AS declines,
       count(*) FILTER (WHERE price = previous_price) AS unchanged
FROM standing GROUP BY 1
