-- The members once the updates are merged.
-- uses: upsert_market_data
SELECT *, (price::VARCHAR::DECIMAL(30, 6) * 1000000)::HUGEINT AS micros,
       row_number() OVER (PARTITION BY trade_date ORDER BY market_cap DESC NULLS LAST, ticker) AS cap_rank
FROM upsert_market_data
QUALIFY cap_rank <= 100
