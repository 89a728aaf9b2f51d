-- How far the successful syncs of the named table reached.
SELECT max(ledger.current_sync_time)
FROM sync_watermark AS ledger
WHERE ledger.status = 'SUCCESS' AND ledger.table_name = {{it}}
