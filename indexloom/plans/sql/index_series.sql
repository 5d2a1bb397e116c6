-- Levels and returns over the whole history.
-- uses: index_level
SELECT trade_date, index_value,
       {{index_returns}}
FROM index_level
WINDOW w AS (ORDER BY trade_date)
