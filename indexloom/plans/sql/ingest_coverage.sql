-- Why each listed symbol is priced or not.
-- uses: lookups, deliveries
WITH listed AS (SELECT DISTINCT run_date, symbol FROM constituents WHERE symbol <> ''),
quoted AS (
    SELECT run_date, symbol, count(DISTINCT trade_date) AS quoted_days
    FROM listed
    LEFT JOIN deliveries
        ON ticker = symbol AND received_date <= run_date AND trade_date >= run_date - 30 AND trade_date < run_date
    GROUP BY run_date, symbol
)
SELECT run_date, symbol,
       CASE WHEN symbol LIKE '%,%' THEN 'rejected'
            WHEN NOT EXISTS (FROM company_snapshots WHERE ticker = symbol AND run_date = q.run_date) THEN 'no_snapshot'
            WHEN NOT EXISTS (FROM lookups WHERE ticker = symbol AND run_date = q.run_date) THEN 'failed_lookup'
            WHEN NOT EXISTS (FROM lookups WHERE ticker = symbol AND run_date = q.run_date AND market_cap <> 0)
                THEN 'no_cap'
            WHEN quoted_days = 0 THEN 'no_quotes'
            ELSE 'ok' END AS status,
       quoted_days
FROM quoted q
