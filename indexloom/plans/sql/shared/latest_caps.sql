-- Each ticker's latest lookup with a market cap.
-- uses: lookups
SELECT * FROM lookups WHERE market_cap <> 0
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY fetch_id DESC) = 1
