-- Presence, entries and removals per ticker.
-- uses: members_added, removal_frequency
SELECT ticker, appearances, appearances = (SELECT count(*) FROM calendar) AS always_member,
       (SELECT count(*) FROM members_added a WHERE a.ticker = m.ticker) AS additions,
       coalesce(removals, 0) AS removals, first_removed
FROM (SELECT ticker, count(*) AS appearances FROM members GROUP BY ticker) m
LEFT JOIN removal_frequency USING (ticker)
