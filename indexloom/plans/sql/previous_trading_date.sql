-- Each date's predecessor.
-- uses: calendar
SELECT trade_date, prev_date FROM calendar WHERE prev_date IS NOT NULL
