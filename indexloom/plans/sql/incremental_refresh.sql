-- The stored tables after three weekly runs, by date.
-- uses: weekly_members, weekly_changes
WITH levels AS (
    SELECT as_of, trade_date,
           {{exact_level}} AS index_value
    FROM weekly_members
    WHERE trade_date BETWEEN as_of - 30 AND as_of
    GROUP BY as_of, trade_date
),
series AS (
    SELECT trade_date, index_value,
       {{index_returns}}
    FROM levels
    WINDOW w AS (PARTITION BY as_of ORDER BY trade_date)
    QUALIFY as_of = max(as_of) OVER (PARTITION BY trade_date)
)
SELECT *
FROM (SELECT trade_date, count(DISTINCT ticker) AS member_count FROM weekly_members GROUP BY trade_date)
LEFT JOIN weekly_changes USING (trade_date)
LEFT JOIN series USING (trade_date)
