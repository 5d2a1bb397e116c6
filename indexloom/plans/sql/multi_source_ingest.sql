-- The stored panel merged with the closes of three sources, and each date's level.
-- uses: closes, quotes_load, quotes_unpivot, latest_caps
WITH offers AS (
    SELECT ticker, trade_date, close_price, 'feed' AS source, 1 AS choice, 0 AS line_id FROM closes
    UNION ALL
    SELECT ticker, trade_date, close_price, 'archive', 2, line_id FROM quotes_load WHERE close_price IS NOT NULL
    UNION ALL
    SELECT ticker, trade_date, close_price, 'wide', 3, 0 FROM quotes_unpivot
),
winners AS (
    SELECT o.*, c.market_cap AS snapshot_cap FROM offers o JOIN latest_caps c USING (ticker)
    WHERE ticker NOT LIKE '%,%' AND ticker IN (SELECT symbol FROM constituents)
    QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY choice, line_id DESC) = 1
),
valued AS (
    SELECT ticker, trade_date, source, printf('%.2f', close_price)::DOUBLE AS price,
           trunc(price * if(last_close = 0, 0, snapshot_cap / last_close)) AS market_cap
    FROM (SELECT *, arg_max(close_price, trade_date) OVER (PARTITION BY ticker) AS last_close FROM winners)
),
panel AS (
    SELECT * FROM valued
    UNION ALL
    SELECT ticker, trade_date, 'stored', price, market_cap FROM market_data ANTI JOIN valued USING (ticker, trade_date)
),
levels AS (
    SELECT trade_date,
           {{exact_level}} AS index_value
    FROM (SELECT trade_date, (price::VARCHAR::DECIMAL(30, 6) * 1000000)::HUGEINT AS micros FROM panel
          QUALIFY row_number() OVER (PARTITION BY trade_date ORDER BY market_cap DESC NULLS LAST, ticker) <= 100)
    GROUP BY trade_date
)
SELECT panel.*, index_value FROM panel JOIN levels USING (trade_date)
