-- Closes from the wide downloads.
SELECT header.ticker AS ticker, trade_date, cell AS close_price, download_id
FROM (SELECT download_id, trade_date, unnest(headers) AS header, unnest(cells) AS cell,
             generate_subscripts(headers, 1) AS place
      FROM wide_quotes)
WHERE header.field = 'Close' AND header.ticker IS NOT NULL AND isfinite(cell)
QUALIFY row_number() OVER (PARTITION BY header.ticker, trade_date ORDER BY download_id DESC, place DESC) = 1
