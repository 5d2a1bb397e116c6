-- The panel without misprinted and unconfirmed values, divided by all later splits.
-- uses: price_jumps
WITH later AS (
    SELECT m.ticker, m.trade_date, product(split_ratio) AS splits
    FROM market_data m JOIN price_jumps j ON j.ticker = m.ticker AND j.trade_date > m.trade_date
    GROUP BY m.ticker, m.trade_date
)
SELECT ticker, trade_date, if(kind IN ('misprint', 'unconfirmed'), NULL, price / coalesce(splits, 1)) AS price,
       if(kind IN ('misprint', 'unconfirmed'), NULL, market_cap) AS market_cap
FROM market_data LEFT JOIN price_jumps USING (ticker, trade_date) LEFT JOIN later USING (ticker, trade_date)
