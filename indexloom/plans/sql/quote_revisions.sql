-- Closes that changed between deliveries.
-- uses: deliveries
SELECT ticker, trade_date, count(*) AS deliveries, count(*) FILTER (close_price <> earlier) AS revisions,
       first(close_price ORDER BY received_at, quote_id) AS first_close,
       last(close_price ORDER BY received_at, quote_id) AS final_close,
       max(abs(close_price - earlier)) AS largest_step
FROM (SELECT *, lag(close_price) OVER (PARTITION BY ticker, trade_date ORDER BY received_at, quote_id) AS earlier
      FROM deliveries)
GROUP BY ticker, trade_date
HAVING min(close_price) < max(close_price)
