-- The status and fields of each archived line.
WITH fields AS (SELECT line_id, string_split(raw_line, ',') AS f FROM quote_lines),
sound AS (
    SELECT line_id, f[2] AS ticker, try_cast(f[1] AS DATE) AS trade_date,
           try_cast(nullif(f[6], 'NaN') AS DOUBLE) AS close_price
    FROM fields
    WHERE len(f) = 8 AND f[2] <> ''
      AND regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(f[1] AS DATE) >= DATE '0001-01-01'
      AND (f[6] IN ('', 'NaN') OR regexp_full_match(f[6], '-?[0-9]+(\.[0-9]+)?'))
)
SELECT line_id,
       CASE WHEN f[1] = 'Date' THEN 'header'
            WHEN ticker IS NULL THEN 'malformed'
            WHEN trade_date < DATE '2023-11-29' OR trade_date >= DATE '2023-12-29'
                 OR NOT EXISTS (FROM constituents WHERE symbol = ticker) THEN 'out_of_scope'
            WHEN close_price IS NULL THEN 'no_close'
            ELSE 'ok' END AS status,
       ticker, trade_date, close_price
FROM fields LEFT JOIN sound USING (line_id)
