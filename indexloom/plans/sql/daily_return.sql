-- The daily move in percent.
-- uses: index_series
SELECT trade_date, index_value, daily_return FROM index_series
