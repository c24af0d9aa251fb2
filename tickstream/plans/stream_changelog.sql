-- Per landing-day batch, the cumulative summary of the stocks it touched.
WITH typed_all AS (
  SELECT _id."$oid" AS trade_id, stock, type,
         CASE WHEN regexp_matches(price, '^\s*(?:[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|Infinity)|NaN)\s*$') THEN TRY_CAST(regexp_replace(price, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS price,
         CASE WHEN regexp_matches(previousPrice, '^\s*(?:[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|Infinity)|NaN)\s*$') THEN TRY_CAST(regexp_replace(previousPrice, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS previous_price,
         CASE WHEN regexp_matches(received_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?$') THEN TRY_CAST(received_time AS TIMESTAMP) END AS received_ts,
         landed_file
  FROM trade_records
),
typed AS (SELECT * FROM typed_all WHERE stock IS NOT NULL),
days AS (SELECT DISTINCT regexp_extract(landed_file, 'trades_([0-9]{8})', 1) AS d FROM typed_all),
batch_ids AS (SELECT d, CAST(row_number() OVER (ORDER BY d) - 1 AS BIGINT) AS batch_id FROM days),
b AS (
  SELECT typed.*, batch_ids.batch_id FROM typed
  JOIN batch_ids ON batch_ids.d = regexp_extract(typed.landed_file, 'trades_([0-9]{8})', 1)
),
touched AS (SELECT DISTINCT batch_id, stock FROM b),
changelog AS (
  SELECT t.batch_id, t.stock,
         count(*) AS total_transactions,
         min(b.price) AS min_price,
         max(b.price) AS max_price,
         max(b.previous_price) AS last_day_price,
         first(b.price ORDER BY b.received_ts DESC, b.trade_id DESC NULLS LAST, b.price DESC NULLS LAST)
           FILTER (WHERE b.received_ts IS NOT NULL) AS most_recent_price,
         max(b.received_ts) AS last_updated_time
  FROM touched t JOIN b ON b.stock = t.stock AND b.batch_id <= t.batch_id
  GROUP BY t.batch_id, t.stock
)
SELECT * FROM changelog
