-- Every panel row with its rank, and its price in millionths for exact means.
SELECT *, (price::VARCHAR::DECIMAL(30, 6) * 1000000)::HUGEINT AS micros,
       row_number() OVER (PARTITION BY trade_date ORDER BY market_cap DESC NULLS LAST, ticker) AS cap_rank
FROM market_data
