SELECT 'bronze' AS layer, * FROM {{table_description bronze_videos}}
UNION ALL SELECT 'bronze', * FROM {{table_description bronze_categories}}
UNION ALL SELECT 'bronze', * FROM {{table_description ingestion_audit}}
UNION ALL SELECT 'bronze', * FROM {{table_description sync_watermark}}
UNION ALL SELECT 'silver', * FROM {{table_description silver_videos}}
UNION ALL SELECT 'silver', * FROM {{table_description silver_categories}}
UNION ALL SELECT 'silver', * FROM {{table_description process_log}}
