-- Estimated and reported share counts.
-- uses: latest_caps, last_close
SELECT ticker, market_cap AS snapshot_cap, last_date, l.last_close,
       if(l.last_close = 0, 0, market_cap / l.last_close) AS shares, reported_shares,
       shares / reported_shares AS share_ratio
FROM latest_caps JOIN last_close l USING (ticker)
