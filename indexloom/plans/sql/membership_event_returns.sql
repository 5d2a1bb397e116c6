-- Excess returns around entries and exits.
-- uses: member_changes, stock_returns
SELECT change_type, (r.day_no - c.day_no)::INT AS day_offset, count(*) AS observations, avg(excess) AS mean_excess
FROM member_changes e
JOIN calendar c USING (trade_date)
JOIN (SELECT *, price_return - avg(price_return) OVER (PARTITION BY trade_date) AS excess FROM stock_returns) r
    ON r.ticker = e.ticker AND abs(r.day_no - c.day_no) <= 5
GROUP BY 1, 2
