-- Trades at less than half or more than twice the stock's median price of the day, or without a usable price.
WITH typed_all AS (
  SELECT _id."$oid" AS trade_id, stock, type,
         CASE WHEN regexp_matches(price, '^\s*(?:[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|Infinity)|NaN)\s*$') THEN TRY_CAST(regexp_replace(price, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS price,
         CASE WHEN regexp_matches(previousPrice, '^\s*(?:[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|Infinity)|NaN)\s*$') THEN TRY_CAST(regexp_replace(previousPrice, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS previous_price,
         CASE WHEN regexp_matches(received_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?$') THEN TRY_CAST(received_time AS TIMESTAMP) END AS received_ts,
         landed_file
  FROM trade_records
),
typed AS (SELECT * FROM typed_all WHERE stock IS NOT NULL),
priced AS (SELECT *, CAST(received_ts AS DATE) AS day FROM typed WHERE price IS NOT NULL AND received_ts IS NOT NULL),
sorted AS (
  SELECT stock, day, list(price ORDER BY price) AS prices
  FROM priced WHERE price > 0 AND NOT isnan(price) AND NOT isinf(price) GROUP BY 1, 2
),
usual AS (SELECT stock, day, (prices[(len(prices) + 1) // 2] + prices[len(prices) // 2 + 1]) / 2 AS typical_price FROM sorted)
SELECT trade_id, stock, received_ts, price, typical_price, landed_file
FROM priced LEFT JOIN usual USING (stock, day)
WHERE isnan(price) OR isinf(price) OR price <= 0 OR price < typical_price / 2 OR price > typical_price * 2
