-- Dates with a change.
-- uses: composition_changes
SELECT count(*) AS change_days FROM composition_changes WHERE added <> '' OR removed <> ''
