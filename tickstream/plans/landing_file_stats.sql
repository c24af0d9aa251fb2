-- Per landing file: records, records without a stock, span of arrival times, label time.
WITH typed_all AS (
  SELECT _id."$oid" AS trade_id, stock, type,
         CASE WHEN regexp_matches(price, '^\s*(?:[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|Infinity)|NaN)\s*$') THEN TRY_CAST(regexp_replace(price, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS price,
         CASE WHEN regexp_matches(previousPrice, '^\s*(?:[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|Infinity)|NaN)\s*$') THEN TRY_CAST(regexp_replace(previousPrice, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS previous_price,
         CASE WHEN regexp_matches(received_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?$') THEN TRY_CAST(received_time AS TIMESTAMP) END AS received_ts,
         landed_file
  FROM trade_records
)
SELECT landed_file, count(*) AS records, count(*) FILTER (WHERE stock IS NULL) AS no_stock,
       min(received_ts) AS first_received, max(received_ts) AS last_received,
       CASE WHEN regexp_matches(landed_file, 'trades_[0-9]{14}')
            THEN TRY_CAST(strptime(regexp_extract(landed_file, 'trades_([0-9]{14})', 1), '%Y%m%d%H%M%S') AS TIMESTAMP) END AS label_time
FROM typed_all GROUP BY landed_file
