-- The median traded value of each ticker and month.
-- uses: closes, members
WITH traded AS (
    SELECT ticker, date_trunc('month', trade_date)::DATE AS month_start, count(*) AS quoted_days,
           median(close_price * volume) AS median_value
    FROM closes JOIN (SELECT DISTINCT quote_id, volume FROM daily_quotes) USING (quote_id)
    WHERE close_price > 0 AND volume >= 0
    GROUP BY ALL
)
SELECT *, 10000000 / nullif(median_value, 0) AS position_ratio,
       (SELECT count(*) FROM members m WHERE m.ticker = t.ticker AND date_trunc('month', trade_date) = month_start)
           AS member_days
FROM traded t
