-- The mean daily return, summed in whole hundredths.
-- uses: index_job
SELECT sum(round(daily_return * 100)) / (100 * nullif(count(daily_return), 0)) AS average_return FROM index_job
