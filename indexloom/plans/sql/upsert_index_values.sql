-- Each date's figures from the last run that covers it.
-- uses: index_level
SELECT trade_date, index_value,
       {{index_returns}}
FROM (VALUES (DATE '2024-06-14'), (DATE '2024-06-21'), (DATE '2024-06-28')) runs(as_of)
JOIN index_level ON trade_date BETWEEN as_of - 30 AND as_of
WINDOW w AS (PARTITION BY as_of ORDER BY trade_date)
QUALIFY as_of = max(as_of) OVER (PARTITION BY trade_date)
