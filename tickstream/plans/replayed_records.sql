-- Per landing day: records, records replaying a document first landed in an earlier file
-- (ordered by the file's label time, then its name), and the documents they repeat.
WITH r AS (
  SELECT _id."$oid" AS trade_id, stock, type, price, previousPrice, landed_file,
         TRY_CAST(strptime(regexp_extract(landed_file, 'trades_([0-9]{14})', 1), '%Y%m%d%H%M%S') AS TIMESTAMP) AS label,
         TRY_CAST(strptime(regexp_extract(landed_file, 'trades_([0-9]{8})', 1), '%Y%m%d') AS DATE) AS landing_day
  FROM trade_records
),
per AS (
  SELECT trade_id, stock, type, price, previousPrice, landed_file, label, landing_day, count(*) AS n
  FROM r WHERE trade_id IS NOT NULL
  GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY trade_id, stock, type, price, previousPrice
                               ORDER BY label NULLS FIRST, landed_file) AS k
  FROM per
),
rep AS (
  SELECT landing_day, sum(n) AS replays, count(*) AS replayed_documents
  FROM ranked WHERE k > 1 GROUP BY landing_day
),
tot AS (SELECT landing_day, count(*) AS records FROM r GROUP BY landing_day)
SELECT tot.landing_day, CAST(tot.records AS BIGINT) AS records,
       CAST(coalesce(rep.replays, 0) AS BIGINT) AS replays,
       CAST(coalesce(rep.replayed_documents, 0) AS BIGINT) AS replayed_documents
FROM tot LEFT JOIN rep ON tot.landing_day IS NOT DISTINCT FROM rep.landing_day
