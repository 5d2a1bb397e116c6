-- The index over all landed quotes.
-- uses: quotes_with_shares
WITH panel AS (
    SELECT ticker, trade_date, printf('%.2f', close_price)::DOUBLE AS price, trunc(price * shares) AS market_cap
    FROM quotes_with_shares
),
largest AS (
    SELECT *, (price::VARCHAR::DECIMAL(30, 6) * 1000000)::HUGEINT AS micros,
           count(*) OVER (PARTITION BY trade_date) AS ticker_count
    FROM panel
    QUALIFY row_number() OVER (PARTITION BY trade_date ORDER BY market_cap DESC NULLS LAST, ticker) <= 100
),
levels AS (
    SELECT trade_date, ticker_count,
           {{exact_level}} AS index_value
    FROM largest
    GROUP BY trade_date, ticker_count
)
SELECT *,
       {{index_returns}}
FROM levels
WINDOW w AS (ORDER BY trade_date)
