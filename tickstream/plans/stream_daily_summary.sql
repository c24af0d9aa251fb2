-- Per-day, per-stock summary of a stream fed one landing day per batch, with a watermark
-- two hours behind the greatest time of the earlier batches; rows of closed days are dropped.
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
timed AS (SELECT * FROM b WHERE received_ts IS NOT NULL),
batch_max AS (SELECT batch_ids.batch_id, max(timed.received_ts) AS mx
              FROM batch_ids LEFT JOIN timed ON timed.batch_id = batch_ids.batch_id GROUP BY batch_ids.batch_id),
marks AS (SELECT batch_id,
                 max(mx) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 2 HOUR AS watermark
          FROM batch_max),
counted AS (
  SELECT timed.*, CAST(timed.received_ts AS DATE) AS day FROM timed JOIN marks USING (batch_id)
  WHERE marks.watermark IS NULL OR CAST(CAST(timed.received_ts AS DATE) AS TIMESTAMP) + INTERVAL 1 DAY > marks.watermark
)
SELECT b.day, b.stock,
       count(*) AS total_transactions,
         min(b.price) AS min_price,
         max(b.price) AS max_price,
         max(b.previous_price) AS last_day_price,
         first(b.price ORDER BY b.received_ts DESC, b.trade_id DESC NULLS LAST, b.price DESC NULLS LAST)
           FILTER (WHERE b.received_ts IS NOT NULL) AS most_recent_price,
         max(b.received_ts) AS last_updated_time
FROM counted b GROUP BY b.day, b.stock
