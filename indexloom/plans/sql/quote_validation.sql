-- Quotes that break a rule.
WITH finite AS (
    SELECT DISTINCT quote_id, ticker, trade_date, volume, if(isfinite(close_price), close_price, NULL) AS c,
           if(isfinite(high_price), high_price, NULL) AS h, if(isfinite(low_price), low_price, NULL) AS l
    FROM daily_quotes
)
SELECT quote_id, ticker, trade_date,
       concat_ws(',',
           if(coalesce(ticker, '') = '' OR trade_date IS NULL, 'no_key', NULL),
           if(c IS NULL, 'no_close', NULL),
           if(c <= 0, 'non_positive_close', NULL),
           if(h < l, 'inverted_range', NULL),
           if(c > h OR c < l, 'close_outside_range', NULL),
           if(volume < 0, 'negative_volume', NULL),
           if(isodow(trade_date) > 5, 'weekend', NULL)) AS reasons
FROM finite
WHERE reasons <> ''
