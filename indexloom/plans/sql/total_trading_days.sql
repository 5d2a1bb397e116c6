-- Dates in a run's series.
-- uses: index_job
SELECT count(*) AS trading_days FROM index_job
