-- Members chosen date by date, incumbents first.
-- uses: ranked, calendar
WITH RECURSIVE shortlist AS (SELECT * FROM ranked JOIN calendar USING (trade_date) WHERE cap_rank <= 110),
chosen AS (
    SELECT day_no, trade_date, ticker, cap_rank, false AS retained FROM shortlist WHERE day_no = 1 AND cap_rank <= 100
    UNION ALL
    SELECT s.day_no, s.trade_date, s.ticker, s.cap_rank, c.ticker IS NOT NULL
    FROM shortlist s LEFT JOIN chosen c USING (ticker)
    WHERE s.day_no = (SELECT max(day_no) + 1 FROM chosen)
    QUALIFY row_number() OVER (ORDER BY c.ticker IS NULL, s.cap_rank) <= 100
)
SELECT trade_date, ticker, cap_rank::INT AS cap_rank, retained FROM chosen
