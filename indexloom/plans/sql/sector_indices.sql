-- One index per sector.
-- uses: sector_rows
WITH levels AS (
    SELECT sector, trade_date, count(*) AS member_count,
           {{exact_level}} AS index_value
    FROM (FROM sector_rows QUALIFY row_number() OVER (PARTITION BY sector, trade_date ORDER BY cap_rank) <= 100)
    GROUP BY sector, trade_date
)
SELECT *,
       {{index_returns}}
FROM levels
WINDOW w AS (PARTITION BY sector ORDER BY trade_date)
