-- Distinct quotes with a key and a finite close.
SELECT DISTINCT ticker, trade_date, received_at, quote_id, close_price,
       make_timestamp(epoch_us(received_at))::DATE AS received_date
FROM daily_quotes
WHERE ticker IS NOT NULL AND trade_date IS NOT NULL AND isfinite(close_price)
