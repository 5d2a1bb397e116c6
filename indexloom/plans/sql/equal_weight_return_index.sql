-- Compounded mean returns of the members.
-- uses: held_returns
SELECT *, 100 * product(1 + coalesce(index_return, 0)) OVER (ORDER BY trade_date) AS index_level
FROM (SELECT trade_date, count(price_return) AS held_count,
             if(c.day_no = 1, NULL, coalesce(avg(price_return), 0)) AS index_return
      FROM calendar c LEFT JOIN held_returns USING (trade_date)
      GROUP BY trade_date, c.day_no)
