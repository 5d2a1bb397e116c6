-- Levels and returns over one run's window.
-- uses: index_level
SELECT trade_date, index_value,
       {{index_returns}}
FROM index_level
WHERE trade_date BETWEEN DATE '2024-06-28' - 30 AND DATE '2024-06-28'
WINDOW w AS (ORDER BY trade_date)
