-- Exits.
-- uses: previous_members
SELECT trade_date, ticker FROM previous_members
EXCEPT
SELECT trade_date, ticker FROM members
