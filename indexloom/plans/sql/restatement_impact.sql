-- The effect of the updates on each date.
-- uses: latest_updates, index_level, restated_members
WITH touched AS (
    SELECT trade_date, count(*) FILTER (m.ticker IS NULL) AS inserted_rows,
           count(m.ticker)
               FILTER (m.price IS DISTINCT FROM u.price OR m.market_cap IS DISTINCT FROM u.market_cap) AS changed_rows
    FROM latest_updates u LEFT JOIN market_data m USING (ticker, trade_date)
    GROUP BY trade_date
),
later AS (
    SELECT trade_date,
           {{exact_level}} AS level_after
    FROM restated_members
    GROUP BY trade_date
),
moves AS (
    SELECT trade_date, count(*) - count(b.ticker) AS members_in, count(*) - count(a.ticker) AS members_out
    FROM members b FULL JOIN restated_members a USING (trade_date, ticker)
    GROUP BY trade_date
)
SELECT trade_date, inserted_rows, changed_rows, index_value AS level_before, level_after, members_in, members_out
FROM touched LEFT JOIN index_level USING (trade_date) JOIN later USING (trade_date) JOIN moves USING (trade_date)
