-- The panel rows that each run derives.
-- uses: run_companies, deliveries
WITH seen AS (
    SELECT run_date, ticker, trade_date, close_price, market_cap AS snapshot_cap
    FROM run_companies JOIN deliveries USING (ticker)
    WHERE received_date <= run_date AND trade_date >= run_date - 30 AND trade_date < run_date
    QUALIFY row_number() OVER (PARTITION BY run_date, ticker, trade_date ORDER BY received_at DESC, quote_id DESC) = 1
),
priced AS (
    SELECT *, printf('%.2f', close_price)::DOUBLE AS price,
           arg_max(close_price, trade_date) OVER (PARTITION BY run_date, ticker) AS last_close
    FROM seen
)
SELECT run_date, ticker, trade_date, price,
       trunc(price * if(last_close = 0, 0, snapshot_cap / last_close)) AS market_cap
FROM priced
