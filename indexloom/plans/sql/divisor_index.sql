-- The chained return of one share of each member.
-- uses: members, calendar
WITH held AS (
    SELECT c.trade_date, sum(p.price) / sum(m.price) AS growth
    FROM calendar c
    JOIN members m ON m.trade_date = c.prev_date AND m.price > 0
    JOIN market_data p ON p.trade_date = c.trade_date AND p.ticker = m.ticker AND p.price > 0
    GROUP BY c.trade_date
)
SELECT trade_date, price_sum, if(day_no = 1, NULL, coalesce(growth - 1, 0)) AS index_return,
       100 * product(coalesce(growth, 1)) OVER (ORDER BY trade_date) AS index_level,
       price_sum / index_level AS divisor
FROM (SELECT trade_date, sum(price) FILTER (price > 0) AS price_sum FROM members GROUP BY trade_date)
JOIN calendar USING (trade_date)
LEFT JOIN held USING (trade_date)
