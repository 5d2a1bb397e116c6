-- The move since the first date.
-- uses: index_series
SELECT trade_date, index_value, cumulative_return FROM index_series
