-- The listed companies that each run can price.
-- uses: run_caps
SELECT * FROM run_caps r
WHERE ticker NOT LIKE '%,%' AND EXISTS (FROM constituents c WHERE c.symbol = r.ticker AND c.run_date = r.run_date)
