-- Latest close times latest share count.
-- uses: last_close, lookups
WITH counts AS (
    SELECT ticker, arg_max(reported_shares, fetch_id) AS shares FROM lookups WHERE reported_shares > 0 GROUP BY ticker
)
SELECT ticker, last_date AS trade_date, l.last_close AS close_price, shares, l.last_close * shares AS market_cap,
       row_number() OVER (ORDER BY l.last_close * shares DESC, ticker) <= 100 AS is_member
FROM last_close l JOIN counts USING (ticker)
