-- Members and weights.
-- uses: members
SELECT trade_date, ticker, 0.01::DOUBLE AS weight FROM members
