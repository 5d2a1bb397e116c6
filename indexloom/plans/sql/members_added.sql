-- Entries.
-- uses: previous_members
SELECT trade_date, ticker FROM members WHERE trade_date > (SELECT min(trade_date) FROM members)
EXCEPT
SELECT trade_date, ticker FROM previous_members
