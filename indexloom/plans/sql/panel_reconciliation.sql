-- Stored prices against delivered closes.
-- uses: closes
SELECT ticker, trade_date,
       CASE WHEN c.ticker IS NULL THEN 'only_stored'
            WHEN m.ticker IS NULL THEN 'only_quoted'
            ELSE 'price_differs' END AS finding,
       m.price AS stored_price, c.price AS quoted_price
FROM market_data m FULL JOIN closes c USING (ticker, trade_date)
WHERE (m.price = c.price) IS NOT TRUE
  AND trade_date IN (SELECT trade_date FROM market_data INTERSECT SELECT trade_date FROM closes)
