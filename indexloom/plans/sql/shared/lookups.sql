-- The fields of every lookup whose payload is a JSON object.
WITH parsed AS (
    SELECT DISTINCT fetch_id, ticker, run_date, CASE WHEN json_valid(payload) THEN payload END AS body
    FROM company_snapshots
)
SELECT fetch_id, ticker, run_date,
       CASE coalesce(json_type(body, '$.shortName'), 'absent')
           WHEN 'absent' THEN '' WHEN 'VARCHAR' THEN body ->> '$.shortName' END AS company_name,
       CASE coalesce(json_type(body, '$.sector'), 'absent')
           WHEN 'absent' THEN '' WHEN 'VARCHAR' THEN body ->> '$.sector' END AS sector,
       CASE WHEN json_type(body, '$.marketCap') IS NULL THEN 0
            WHEN json_type(body, '$.marketCap') LIKE '%BIGINT' THEN try_cast(body ->> '$.marketCap' AS BIGINT)
       END AS market_cap,
       CASE WHEN json_type(body, '$.sharesOutstanding') = 'UBIGINT'
            THEN nullif(try_cast(body ->> '$.sharesOutstanding' AS BIGINT), 0) END AS reported_shares,
       CASE WHEN json_type(body, '$.longBusinessSummary') = 'VARCHAR'
            THEN body ->> '$.longBusinessSummary' END AS description
FROM parsed
WHERE json_type(body) = 'OBJECT'
