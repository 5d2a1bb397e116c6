-- The daily move in points.
-- uses: index_series
SELECT trade_date, index_value, daily_change FROM index_series
