-- Entries and exits together.
-- uses: members_added, members_removed
SELECT *, 'added' AS change_type FROM members_added
UNION ALL
SELECT *, 'removed' FROM members_removed
