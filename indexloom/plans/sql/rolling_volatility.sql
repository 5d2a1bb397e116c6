-- Trailing moments of every stock's returns.
-- uses: stock_returns
SELECT ticker, trade_date, count(*) OVER w AS return_count, avg(price_return) OVER w AS mean_return,
       stddev_pop(price_return) OVER w AS volatility
FROM stock_returns
WINDOW w AS (PARTITION BY ticker ORDER BY trade_date RANGE INTERVAL 30 DAYS PRECEDING)
