-- The index over the restated panel.
-- uses: restated_members
WITH levels AS (
    SELECT trade_date,
           {{exact_level}} AS index_value
    FROM restated_members
    GROUP BY trade_date
)
SELECT *,
       {{index_returns}}
FROM levels
WINDOW w AS (ORDER BY trade_date)
