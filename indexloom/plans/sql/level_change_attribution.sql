-- Price and membership effects.
-- uses: members, calendar
WITH means AS (
    SELECT trade_date, avg(price) - lag(avg(price)) OVER (ORDER BY trade_date) AS total_change
    FROM members GROUP BY trade_date
),
stayed AS (
    SELECT a.trade_date, count(a.price - b.price) AS stayers, avg(a.price - b.price) AS move
    FROM members a JOIN calendar c USING (trade_date)
    JOIN members b ON b.ticker = a.ticker AND b.trade_date = c.prev_date
    GROUP BY a.trade_date
)
SELECT trade_date, coalesce(stayers, 0) AS stayers, total_change, coalesce(move, 0) AS price_effect,
       total_change - price_effect AS membership_effect
FROM means LEFT JOIN stayed USING (trade_date)
WHERE trade_date > (SELECT min(trade_date) FROM calendar)
