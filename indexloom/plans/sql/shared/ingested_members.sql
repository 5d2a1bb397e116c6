-- The members once the last run is ingested.
-- uses: ingest_job
SELECT *, (price::VARCHAR::DECIMAL(30, 6) * 1000000)::HUGEINT AS micros,
       row_number() OVER (PARTITION BY trade_date ORDER BY market_cap DESC NULLS LAST, ticker) AS cap_rank
FROM ingest_job
QUALIFY cap_rank <= 100
