-- The latest delivery of each bar.
-- uses: deliveries
SELECT *, printf('%.2f', close_price)::DOUBLE AS price, count(*) OVER (PARTITION BY ticker, trade_date) AS versions
FROM deliveries
QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY received_at DESC, quote_id DESC) = 1
