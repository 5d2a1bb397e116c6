-- Each held ticker's part of the index return on every date, 0 where it is not held, and what that adds up to.
-- uses: held_returns, equal_weight_return_index
WITH days AS (
    SELECT *, lag(index_level) OVER (ORDER BY trade_date) AS previous_level FROM equal_weight_return_index
    QUALIFY previous_level IS NOT NULL
),
parts AS (
    SELECT *, coalesce(price_return / held_count, 0) AS part
    FROM (SELECT *, unnest((SELECT list(DISTINCT ticker) FROM held_returns)) AS ticker FROM days)
    LEFT JOIN (SELECT ticker, trade_date, price_return FROM held_returns) USING (ticker, trade_date)
)
SELECT ticker, count(price_return) AS held_days, sum(part * previous_level) AS return_points,
       if(min(index_return) < max(index_return), covar_pop(part, index_return) / var_pop(index_return), NULL)
           AS risk_share
FROM parts
GROUP BY ticker
