-- Landed records without a stock, with the reason.
SELECT _id."$oid" AS trade_id, price, received_time, landed_file, 'no_stock' AS reason
FROM trade_records WHERE stock IS NULL
