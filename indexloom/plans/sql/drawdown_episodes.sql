-- Runs of dates below an earlier level.
-- uses: index_level
WITH marked AS (
    SELECT *, index_value < max(index_value) OVER w AS under, lag(trade_date) OVER w AS date_before,
           lag(index_value) OVER w AS level_before, lead(trade_date) OVER w AS date_after
    FROM index_level
    WHERE index_value > 0
    WINDOW w AS (ORDER BY trade_date)
)
SELECT min(date_before) AS peak_date, first(level_before ORDER BY trade_date) AS peak_level,
       first(trade_date ORDER BY index_value, trade_date) AS trough_date, min(index_value) AS trough_level,
       1 - trough_level / peak_level AS depth, count(*) AS days_under,
       last(date_after ORDER BY trade_date) AS recovery_date
FROM (SELECT *, count(*) FILTER (NOT under) OVER (ORDER BY trade_date) AS episode FROM marked)
WHERE under
GROUP BY episode
