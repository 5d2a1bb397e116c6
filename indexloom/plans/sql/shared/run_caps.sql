-- Each ticker's latest lookup with a market cap in each run.
-- uses: lookups
SELECT * FROM lookups WHERE market_cap <> 0
QUALIFY row_number() OVER (PARTITION BY ticker, run_date ORDER BY fetch_id DESC) = 1
