-- Members from before and after the restatement.
-- uses: members, restated_members
SELECT trade_date, ticker, 0.01::DOUBLE AS weight, later.cap_rank IS NOT NULL AS still_member
FROM members FULL JOIN restated_members later USING (trade_date, ticker)
