-- Members after the restatement.
-- uses: restated_members
SELECT trade_date, ticker, 0.01::DOUBLE AS weight, trade_date IN (SELECT trade_date FROM market_updates) AS restated
FROM restated_members
