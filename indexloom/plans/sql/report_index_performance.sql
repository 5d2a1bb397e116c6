-- The sheet of levels.
-- uses: index_job
SELECT * FROM index_job ORDER BY trade_date
