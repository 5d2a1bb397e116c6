-- Changes per date.
-- uses: member_changes, composition_changes
SELECT printf('%.2f', coalesce((SELECT count(*) FROM member_changes) / nullif(count(*), 0), 0))::DOUBLE
    AS average_changes
FROM composition_changes
