-- The sheet of changes.
-- uses: composition_changes
SELECT * FROM composition_changes ORDER BY trade_date
