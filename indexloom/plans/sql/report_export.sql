-- All sheets with row numbers.
-- uses: index_job, daily_composition, composition_changes, summary_metrics
SELECT 'index_performance' AS sheet, row_number() OVER (ORDER BY trade_date) AS row_no, * FROM index_job
UNION ALL BY NAME
SELECT 'daily_composition' AS sheet, row_number() OVER (ORDER BY trade_date, ticker) AS row_no, * FROM daily_composition
UNION ALL BY NAME
SELECT 'composition_changes' AS sheet, row_number() OVER (ORDER BY trade_date) AS row_no, * FROM composition_changes
UNION ALL BY NAME
SELECT 'summary_metrics' AS sheet, row_number() OVER (ORDER BY ordinal) AS row_no, metric, value FROM summary_metrics
