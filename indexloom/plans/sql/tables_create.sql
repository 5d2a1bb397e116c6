-- Row counts of the stored tables before any job has run.
SELECT 'stocks' AS table_name, count(*) AS row_count FROM stocks
UNION ALL SELECT 'market_data', count(*) FROM market_data
UNION ALL SELECT unnest(['index_values', 'daily_composition', 'composition_changes']), 0
