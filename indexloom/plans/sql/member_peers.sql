-- The best correlated peers, from all pairs.
-- uses: members, stock_returns
WITH pairs AS (
    SELECT a.ticker, b.ticker AS peer, count(*) AS paired_days, corr(a.price_return, b.price_return) AS correlation
    FROM stock_returns a JOIN stock_returns b ON a.trade_date = b.trade_date AND a.ticker <> b.ticker
    WHERE a.ticker IN (SELECT ticker FROM members WHERE trade_date = (SELECT max(trade_date) FROM members))
    GROUP BY a.ticker, b.ticker
    HAVING count(*) >= 60 AND min(a.price_return) < max(a.price_return) AND min(b.price_return) < max(b.price_return)
)
SELECT ticker, (row_number() OVER (PARTITION BY ticker ORDER BY round(correlation, 12) DESC, peer))::INT AS peer_rank,
       peer, paired_days, correlation
FROM pairs
QUALIFY peer_rank <= 5
