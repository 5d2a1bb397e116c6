-- Versions of names and sectors.
-- uses: lookups
WITH kept AS (
    SELECT * FROM lookups WHERE company_name <> '' AND sector <> ''
    QUALIFY row_number() OVER (PARTITION BY ticker, run_date ORDER BY fetch_id DESC) = 1
),
starts AS (
    SELECT * FROM kept
    WINDOW w AS (PARTITION BY ticker ORDER BY run_date)
    QUALIFY company_name IS DISTINCT FROM lag(company_name) OVER w OR sector IS DISTINCT FROM lag(sector) OVER w
)
SELECT ticker, run_date AS valid_from, lead(run_date) OVER (PARTITION BY ticker ORDER BY run_date) AS valid_to,
       company_name, sector
FROM starts
