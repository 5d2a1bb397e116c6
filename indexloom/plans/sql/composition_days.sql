-- Dates with members.
-- uses: members
SELECT count(DISTINCT trade_date) AS composition_days FROM members
