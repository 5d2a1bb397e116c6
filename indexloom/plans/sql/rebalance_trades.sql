-- Trades back to equal weights.
-- uses: previous_members, stock_returns
WITH drifted AS (
    SELECT trade_date, ticker,
           0.01 * (1 + coalesce(price_return, 0))
               / (1 + 0.01 * sum(coalesce(price_return, 0)) OVER (PARTITION BY trade_date)) AS weight
    FROM previous_members LEFT JOIN stock_returns USING (trade_date, ticker)
)
SELECT trade_date, ticker, coalesce(weight, 0) AS drifted_weight,
       if(cap_rank IS NULL, 0, 0.01)::DOUBLE AS target_weight,
       target_weight - drifted_weight AS trade_weight
FROM drifted FULL JOIN members USING (trade_date, ticker)
WHERE trade_date > (SELECT min(trade_date) FROM calendar)
