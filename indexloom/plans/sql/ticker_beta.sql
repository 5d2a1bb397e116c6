-- Each stock's regression on the index.
-- uses: held_returns
SELECT ticker, count(*) AS paired_days,
       if(min(x) < max(x), regr_slope(price_return, x), NULL) AS beta,
       if(min(x) < max(x), regr_intercept(price_return, x), NULL) AS alpha,
       if(min(x) < max(x) AND min(price_return) < max(price_return), corr(price_return, x), NULL) AS correlation
FROM stock_returns
JOIN (SELECT trade_date, avg(price_return) AS x FROM held_returns GROUP BY trade_date) USING (trade_date)
GROUP BY ticker
HAVING count(*) >= 20
