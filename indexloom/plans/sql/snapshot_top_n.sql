-- The last run's largest companies.
-- uses: universe_restrict
SELECT ticker, company_name, sector FROM universe_restrict ORDER BY market_cap DESC, ticker LIMIT 100
