-- Ranked panel rows with each ticker's latest sector.
-- uses: ranked, lookups
SELECT ranked.*, coalesce(sector, 'Unknown') AS sector
FROM ranked
LEFT JOIN (SELECT ticker, arg_max(sector, fetch_id) AS sector FROM lookups WHERE sector <> '' GROUP BY ticker)
    USING (ticker)
