-- Newest arrival time over all stocks, and the number of stocks.
WITH typed_all AS (
  SELECT _id."$oid" AS trade_id, stock, type,
         CASE WHEN regexp_matches(price, '^\s*(?:[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|Infinity)|NaN)\s*$') THEN TRY_CAST(regexp_replace(price, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS price,
         CASE WHEN regexp_matches(previousPrice, '^\s*(?:[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|Infinity)|NaN)\s*$') THEN TRY_CAST(regexp_replace(previousPrice, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS previous_price,
         CASE WHEN regexp_matches(received_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?$') THEN TRY_CAST(received_time AS TIMESTAMP) END AS received_ts,
         landed_file
  FROM trade_records
),
typed AS (SELECT * FROM typed_all WHERE stock IS NOT NULL)
SELECT coalesce(strftime(max(received_ts), '%Y-%m-%dT%H:%M:%S.%f'), 'N/A') AS last_updated,
       count(DISTINCT stock) AS stocks
FROM typed
