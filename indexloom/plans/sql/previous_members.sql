-- Each date with the previous date's members.
-- uses: calendar, members
SELECT c.trade_date, c.prev_date, m.ticker FROM calendar c JOIN members m ON m.trade_date = c.prev_date
