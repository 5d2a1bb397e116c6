-- Daily counts of risers, fallers, highs and lows.
-- uses: calendar
WITH priced AS (
    SELECT *, max(price) OVER w AS high, min(price) OVER w AS low
    FROM market_data
    WHERE price > 0
    WINDOW w AS (PARTITION BY ticker ORDER BY trade_date
                 RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
),
counts AS (
    SELECT c.trade_date, count(*) FILTER (p.price > b.price) AS advancers,
           count(*) FILTER (p.price < b.price) AS decliners,
           count(*) FILTER (p.price = b.price) AS unchanged, count(*) FILTER (p.price > p.high) AS new_highs,
           count(*) FILTER (p.price < p.low) AS new_lows
    FROM calendar c
    LEFT JOIN priced p USING (trade_date)
    LEFT JOIN priced b ON b.ticker = p.ticker AND b.trade_date = c.prev_date
    GROUP BY c.trade_date
)
SELECT *, (sum(advancers - decliners) OVER (ORDER BY trade_date))::BIGINT AS advance_decline_line FROM counts
