-- Everything that each symbol can reach through shared registry ids.
WITH RECURSIVE listed AS (SELECT DISTINCT symbol, registry_id FROM constituents WHERE symbol <> ''),
reach(symbol, other) AS (
    SELECT symbol, symbol FROM listed
    UNION
    SELECT r.symbol, b.symbol FROM reach r JOIN listed a ON a.symbol = r.other JOIN listed b USING (registry_id)
)
SELECT symbol, min(other) AS group_symbol, count(*) AS group_size FROM reach GROUP BY symbol
