-- Stored companies with the largest merged in.
-- uses: snapshot_top_n
SELECT * FROM snapshot_top_n
UNION ALL BY NAME
SELECT * FROM stocks ANTI JOIN snapshot_top_n USING (ticker)
