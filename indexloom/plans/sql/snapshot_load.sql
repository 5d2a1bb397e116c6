-- Parsed lookups.
-- uses: lookups
SELECT fetch_id, ticker, run_date, company_name, sector, market_cap, coalesce(market_cap <> 0, false) AS usable
FROM lookups
