-- Metrics of every stock.
-- uses: stock_returns
WITH prices AS (
    SELECT ticker, count(*) AS priced_days, arg_max(price, trade_date) / arg_min(price, trade_date) - 1 AS total_return,
           max(1 - price / peak) AS max_drawdown
    FROM (SELECT *, max(price) OVER (PARTITION BY ticker ORDER BY trade_date) AS peak FROM market_data WHERE price > 0)
    GROUP BY ticker
),
moves AS (
    SELECT ticker, avg(price_return) AS average_return, stddev_pop(price_return) AS volatility,
           first(trade_date ORDER BY price_return DESC, trade_date) AS best_day,
           first(trade_date ORDER BY price_return, trade_date) AS worst_day
    FROM stock_returns
    GROUP BY ticker
)
SELECT ticker, priced_days, total_return, average_return, volatility, best_day, worst_day, max_drawdown
FROM prices LEFT JOIN moves USING (ticker)
