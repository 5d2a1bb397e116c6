-- The largest of each issuer's largest listings.
-- uses: ranked, issuer_groups
WITH largest AS (
    SELECT trade_date, ticker, coalesce(group_symbol, ticker) AS issuer, cap_rank AS market_rank, price, market_cap
    FROM ranked LEFT JOIN issuer_groups ON symbol = ticker
    QUALIFY cap_rank = min(cap_rank) OVER (PARTITION BY trade_date, issuer)
)
SELECT trade_date, ticker, issuer, (row_number() OVER (PARTITION BY trade_date ORDER BY market_rank))::INT AS cap_rank,
       price, market_cap
FROM largest
QUALIFY cap_rank <= 100
