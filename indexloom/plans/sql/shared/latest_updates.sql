-- The highest update of each ticker and date.
SELECT ticker, trade_date, price, market_cap FROM market_updates
QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY update_id DESC) = 1
