-- Unbroken stays.
-- uses: members, calendar
WITH spells AS (
    SELECT ticker, min(trade_date) AS start_date, max(trade_date) AS end_date, count(*) AS member_days,
           first(price ORDER BY trade_date) AS entry_price, last(price ORDER BY trade_date) AS exit_price
    FROM (SELECT *, day_no - row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS spell
          FROM members JOIN calendar USING (trade_date))
    GROUP BY ticker, spell
)
SELECT ticker, start_date, end_date, member_days, end_date = (SELECT max(trade_date) FROM calendar) AS ongoing,
       if(entry_price > 0 AND exit_price > 0, exit_price / entry_price - 1, NULL) AS price_return
FROM spells
