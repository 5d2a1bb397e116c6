-- The numbered dates.
-- uses: calendar
SELECT trade_date, day_no::INT AS day_no FROM calendar
