-- Per landing day: records, timed records, late records and the worst delay.
WITH typed_all AS (
  SELECT _id."$oid" AS trade_id, stock, type,
         CASE WHEN regexp_matches(price, '^\s*(?:[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|Infinity)|NaN)\s*$') THEN TRY_CAST(regexp_replace(price, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS price,
         CASE WHEN regexp_matches(previousPrice, '^\s*(?:[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|Infinity)|NaN)\s*$') THEN TRY_CAST(regexp_replace(previousPrice, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS previous_price,
         CASE WHEN regexp_matches(received_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?$') THEN TRY_CAST(received_time AS TIMESTAMP) END AS received_ts,
         landed_file
  FROM trade_records
),
labelled AS (
  SELECT received_ts,
         CASE WHEN regexp_matches(regexp_extract(landed_file, '[^/]*$'), 'trades_[0-9]{14}')
              THEN TRY_CAST(strptime(regexp_extract(regexp_extract(landed_file, '[^/]*$'), 'trades_([0-9]{14})', 1), '%Y%m%d%H%M%S') AS TIMESTAMP) END AS label
  FROM typed_all
),
lags AS (SELECT CAST(label AS DATE) AS landing_day, (epoch_us(label) - epoch_us(received_ts)) / 1e6 AS lag FROM labelled)
SELECT landing_day, count(*) AS records, count(lag) AS timed,
       count(*) FILTER (WHERE lag > 60) AS late, max(lag) AS max_lag_seconds
FROM lags GROUP BY landing_day
