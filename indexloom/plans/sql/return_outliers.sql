-- Returns far from their date's median.
-- uses: stock_returns
WITH centred AS (SELECT *, median(price_return) OVER (PARTITION BY trade_date) AS median_return FROM stock_returns)
SELECT ticker, trade_date, price_return, median_return,
       (price_return - median_return)
           / nullif(median(abs(price_return - median_return)) OVER (PARTITION BY trade_date), 0) AS score
FROM centred
QUALIFY abs(score) > 10
