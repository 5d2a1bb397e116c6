-- The companies that the last run prices.
-- uses: run_companies
SELECT ticker, company_name, sector, market_cap FROM run_companies WHERE run_date = DATE '2024-07-17'
