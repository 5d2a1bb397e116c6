-- Runs of one price.
-- uses: ranked, calendar
SELECT ticker, min(trade_date) AS start_date, max(trade_date) AS end_date, count(*) AS run_days, price,
       count(*) FILTER (cap_rank <= 100) AS member_days
FROM (SELECT *, day_no - row_number() OVER (PARTITION BY ticker, price ORDER BY trade_date) AS stretch
      FROM ranked JOIN calendar USING (trade_date)
      WHERE price IS NOT NULL)
GROUP BY ticker, price, stretch
HAVING count(*) >= 5
