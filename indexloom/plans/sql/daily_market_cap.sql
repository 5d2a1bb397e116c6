-- The panel rows of the last run.
-- uses: run_rows
SELECT * EXCLUDE (run_date) FROM run_rows WHERE run_date = DATE '2024-07-17'
