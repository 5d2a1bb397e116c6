-- Sector weights in the index and in the market.
-- uses: sector_rows
WITH totals AS (
    SELECT trade_date, sector, count(*) FILTER (cap_rank <= 100) AS member_count,
           coalesce(sum(market_cap) FILTER (market_cap > 0), 0) AS cap
    FROM sector_rows
    GROUP BY trade_date, sector
)
SELECT trade_date, sector, member_count, 0.01::DOUBLE * member_count AS index_weight,
       cap / nullif(sum(cap) OVER (PARTITION BY trade_date), 0) AS market_weight,
       index_weight - market_weight AS active_weight
FROM totals
