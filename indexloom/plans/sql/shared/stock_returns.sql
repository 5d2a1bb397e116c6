-- Returns between positive prices on consecutive dates.
-- uses: calendar
SELECT today.ticker, today.trade_date, c.day_no, c.prev_date,
       today.price / earlier.price - 1 AS price_return, earlier.market_cap AS previous_cap
FROM market_data today
JOIN calendar c USING (trade_date)
JOIN market_data earlier ON earlier.ticker = today.ticker AND earlier.trade_date = c.prev_date
WHERE today.price > 0 AND earlier.price > 0
