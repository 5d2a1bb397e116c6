-- Dates between two prices of a ticker.
-- uses: calendar
WITH steps AS (
    SELECT ticker, trade_date, price, lag(trade_date) OVER w AS earlier_date, lag(price) OVER w AS earlier_price
    FROM market_data
    WHERE price IS NOT NULL
    WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
)
SELECT ticker, min(c.trade_date) AS gap_start, max(c.trade_date) AS gap_end, count(*) AS missing_days,
       earlier_price AS price_before, price AS price_after
FROM steps s JOIN calendar c ON c.trade_date > s.earlier_date AND c.trade_date < s.trade_date
GROUP BY ticker, s.trade_date, earlier_price, price
