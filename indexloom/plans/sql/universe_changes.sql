-- Symbols that joined or left the list.
WITH runs AS (
    SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS previous_run
    FROM (SELECT DISTINCT run_date FROM constituents)
    QUALIFY previous_run IS NOT NULL
),
later AS (SELECT r.*, symbol FROM runs r JOIN constituents c ON c.run_date = r.run_date WHERE symbol <> ''),
earlier AS (SELECT r.*, symbol FROM runs r JOIN constituents c ON c.run_date = r.previous_run WHERE symbol <> '')
SELECT run_date, symbol, 'added' AS change_type, previous_run FROM (FROM later EXCEPT FROM earlier)
UNION ALL
SELECT run_date, symbol, 'removed', previous_run FROM (FROM earlier EXCEPT FROM later)
