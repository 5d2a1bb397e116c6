-- The stored tables after one run, by date.
-- uses: ingested_members, ingested_changes
WITH levels AS (
    SELECT trade_date, count(*) AS member_count,
           {{exact_level}} AS index_value
    FROM ingested_members
    GROUP BY trade_date
),
series AS (
    SELECT trade_date, index_value,
       {{index_returns}}
    FROM levels
    WHERE trade_date BETWEEN DATE '2024-06-17' AND DATE '2024-07-17'
    WINDOW w AS (ORDER BY trade_date)
)
SELECT trade_date, member_count, added, removed, series.* EXCLUDE (trade_date)
FROM levels LEFT JOIN ingested_changes USING (trade_date) LEFT JOIN series USING (trade_date)
