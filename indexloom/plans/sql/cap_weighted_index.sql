-- Compounded cap-weighted returns.
-- uses: held_returns
WITH held AS (
    SELECT trade_date, sum(price_return * previous_cap) / sum(previous_cap) AS mean
    FROM held_returns WHERE previous_cap > 0 GROUP BY trade_date
),
market AS (
    SELECT trade_date, sum(price_return * previous_cap) / sum(previous_cap) AS mean
    FROM stock_returns WHERE previous_cap > 0 GROUP BY trade_date
)
SELECT trade_date,
       if(day_no = 1, NULL, coalesce(held.mean, 0)) AS index_return,
       100 * product(1 + coalesce(held.mean, 0)) OVER (ORDER BY trade_date) AS index_level,
       if(day_no = 1, NULL, coalesce(market.mean, 0)) AS market_return,
       100 * product(1 + coalesce(market.mean, 0)) OVER (ORDER BY trade_date) AS market_level
FROM calendar LEFT JOIN held USING (trade_date) LEFT JOIN market USING (trade_date)
