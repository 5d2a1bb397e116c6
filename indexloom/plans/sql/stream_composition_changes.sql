-- Member counts and changes.
-- uses: composition_changes
SELECT *
FROM (SELECT trade_date, count(*) AS member_count FROM members GROUP BY trade_date)
JOIN composition_changes USING (trade_date)
