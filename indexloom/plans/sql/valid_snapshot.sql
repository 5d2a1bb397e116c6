-- Parsed lookups with a market cap.
-- uses: snapshot_load
SELECT * EXCLUDE (usable) FROM snapshot_load WHERE usable
