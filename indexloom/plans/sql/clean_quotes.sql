-- One close per bar.
-- uses: closes
SELECT ticker, trade_date, quote_id, close_price, price, versions FROM closes
