-- Caps from the snapshot in force.
-- uses: closes, run_caps
WITH counts AS (
    SELECT s.ticker, s.run_date, if(c.close_price = 0, 0, s.market_cap / c.close_price) AS shares
    FROM run_caps s ASOF JOIN closes c ON c.ticker = s.ticker AND s.run_date > c.trade_date
)
SELECT c.ticker, c.trade_date, s.run_date AS snapshot_date, s.shares, c.close_price * s.shares AS market_cap
FROM closes c ASOF LEFT JOIN counts s ON s.ticker = c.ticker AND c.trade_date >= s.run_date
