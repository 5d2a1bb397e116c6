-- The members of an uninterrupted run.
-- uses: ingested_members, ingested_changes
SELECT trade_date, ticker, 0.01::DOUBLE AS weight, price, market_cap,
       coalesce(list_contains(string_split(nullif(added, ''), ','), ticker), false) AS entered
FROM ingested_members LEFT JOIN ingested_changes USING (trade_date)
