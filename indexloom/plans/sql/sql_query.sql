-- Large caps by month and sector.
SELECT date_trunc('month', trade_date)::DATE AS month_start, if(s.sector <> '', s.sector, 'Unknown') AS sector,
       count(*) AS row_count, count(DISTINCT ticker) AS ticker_count, avg(price) AS mean_price,
       max(market_cap) AS largest_cap
FROM market_data LEFT JOIN stocks s USING (ticker)
WHERE market_cap >= 1000000000
GROUP BY 1, 2
