-- Landed records kept by end-of-day retention with cutoff 2024-03-25.
SELECT * FROM trade_records
WHERE NOT regexp_matches(landed_file, 'trades_[0-9]{8}')
   OR TRY_CAST(strptime(regexp_extract(landed_file, 'trades_([0-9]{8})', 1), '%Y%m%d') AS DATE) IS NULL
   OR TRY_CAST(strptime(regexp_extract(landed_file, 'trades_([0-9]{8})', 1), '%Y%m%d') AS DATE) >= DATE '2024-03-25'
