-- Baskets held for a month each.
-- uses: calendar, members
WITH resets AS (SELECT min(trade_date) AS reset_date FROM calendar GROUP BY date_trunc('month', trade_date)),
schedule AS (
    SELECT trade_date,
           coalesce((SELECT max(reset_date) FROM resets WHERE reset_date < trade_date), trade_date) AS basket_date
    FROM calendar
),
holdings AS (
    SELECT s.trade_date, m.ticker, m.price FROM schedule s
    JOIN members m ON m.trade_date = s.basket_date AND m.price > 0
),
valued AS (
    SELECT h.trade_date, p.price / h.price AS growth
    FROM holdings h
    ASOF JOIN (FROM market_data WHERE price > 0) p ON p.ticker = h.ticker AND h.trade_date >= p.trade_date
),
daily AS (
    SELECT trade_date, basket_date, count(growth) AS held_count, coalesce(avg(growth), 1) AS growth
    FROM schedule LEFT JOIN valued USING (trade_date)
    GROUP BY trade_date, basket_date
)
SELECT trade_date, basket_date, held_count,
       100 * growth * (SELECT product(r.growth) FROM daily r
                       WHERE r.trade_date <= d.basket_date AND r.trade_date IN (FROM resets)) AS index_level
FROM daily d
