-- Moves between deciles.
-- uses: calendar
WITH ends AS (
    SELECT max(trade_date) AS month_end, lag(max(trade_date)) OVER (ORDER BY max(trade_date)) AS previous_end
    FROM calendar GROUP BY date_trunc('month', trade_date)
),
deciles AS (
    SELECT trade_date, ticker,
           1 + 10 * (row_number() OVER (d ORDER BY market_cap DESC, ticker) - 1) // count(*) OVER d AS decile
    FROM market_data
    WHERE market_cap > 0
    WINDOW d AS (PARTITION BY trade_date)
)
SELECT month_end, coalesce(b.decile, 0)::INT AS from_decile, coalesce(a.decile, 0)::INT AS to_decile,
       count(*) AS ticker_count
FROM (FROM ends JOIN deciles ON trade_date = month_end WHERE previous_end IS NOT NULL) a
FULL JOIN (FROM ends JOIN deciles ON trade_date = previous_end) b USING (month_end, ticker)
GROUP BY 1, 2, 3
