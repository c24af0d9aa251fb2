-- Closing price per stock and day, its change since the stock's last trading day, and its average.
WITH typed_all AS (
  SELECT _id."$oid" AS trade_id, stock, type,
         CASE WHEN regexp_matches(price, '^\s*(?:[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|Infinity)|NaN)\s*$') THEN TRY_CAST(regexp_replace(price, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS price,
         CASE WHEN regexp_matches(previousPrice, '^\s*(?:[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|Infinity)|NaN)\s*$') THEN TRY_CAST(regexp_replace(previousPrice, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS previous_price,
         CASE WHEN regexp_matches(received_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?$') THEN TRY_CAST(received_time AS TIMESTAMP) END AS received_ts,
         landed_file
  FROM trade_records
),
typed AS (SELECT * FROM typed_all WHERE stock IS NOT NULL),
closes AS (
  SELECT stock, CAST(received_ts AS DATE) AS day, first(price ORDER BY received_ts DESC, trade_id DESC NULLS LAST, price DESC) AS close_price
  FROM typed WHERE price IS NOT NULL AND received_ts IS NOT NULL GROUP BY 1, 2
),
trend AS (
  SELECT *, lag(close_price) OVER (PARTITION BY stock ORDER BY day) AS previous_close,
         list(close_price) OVER (PARTITION BY stock ORDER BY day ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS latest
  FROM closes
)
SELECT stock, day, close_price, previous_close,
       CASE WHEN previous_close > 0 AND NOT isnan(previous_close)
            THEN ((close_price - previous_close) / previous_close) * 100 END AS change_percent,
       list_sum(latest) / len(latest) AS average_close
FROM trend
