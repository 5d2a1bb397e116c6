-- Each date's 100 largest rows.
-- uses: ranked
SELECT * FROM ranked WHERE cap_rank <= 100
