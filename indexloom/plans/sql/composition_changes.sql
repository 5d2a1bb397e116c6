-- Entries and exits as lists.
-- uses: members
WITH lists AS (SELECT trade_date, list(DISTINCT ticker ORDER BY ticker) AS today FROM members GROUP BY trade_date),
paired AS (SELECT *, lag(today) OVER (ORDER BY trade_date) AS earlier FROM lists)
SELECT trade_date,
       coalesce(array_to_string([t FOR t IN today IF NOT list_contains(earlier, t)], ','), '') AS added,
       coalesce(array_to_string([t FOR t IN earlier IF NOT list_contains(today, t)], ','), '') AS removed
FROM paired
WHERE earlier IS NOT NULL
