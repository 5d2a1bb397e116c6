-- The stored changes.
-- uses: composition_changes
SELECT * FROM composition_changes
