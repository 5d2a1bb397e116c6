-- Large moves between positive closes.
-- uses: closes
SELECT ticker, trade_date, close_price, lag(trade_date) OVER w AS previous_date,
       lag(close_price) OVER w AS previous_close,
       close_price / previous_close - 1 AS price_move
FROM closes
WHERE close_price > 0
WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
QUALIFY abs(price_move) > 0.1
