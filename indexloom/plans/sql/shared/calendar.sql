-- The panel's dates with their neighbours.
SELECT trade_date, row_number() OVER w AS day_no, lag(trade_date) OVER w AS prev_date,
       lead(trade_date) OVER w AS next_date
FROM (SELECT DISTINCT trade_date FROM market_data)
WINDOW w AS (ORDER BY trade_date)
