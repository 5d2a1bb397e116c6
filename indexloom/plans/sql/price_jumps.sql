-- Misprints among the positive prices, then splits and other jumps among the rest.
WITH priced AS (
    SELECT ticker, trade_date, price, if(market_cap > 0, market_cap, NULL) AS cap, row_number() OVER w AS n,
           price / lag(price) OVER w AS price_ratio
    FROM market_data
    WHERE price > 0
    WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
),
neighbours AS (
    SELECT a.ticker, a.n, a.price AS own, b.n - a.n AS step, {'price': b.price, 'cap': b.cap} AS quote,
           abs(ln(b.price / a.price)) >= ln(1.4) AS far
    FROM priced a JOIN priced b ON a.ticker = b.ticker AND abs(b.n - a.n) <= 3
),
brackets AS (
    SELECT ticker, n, own, arg_max(quote, step) FILTER (far AND step < 0) AS p,
           arg_min(quote, step) FILTER (far AND step > 0) AS q
    FROM neighbours
    GROUP BY ticker, n, own
    HAVING 2 * count_if(far) >= count(*)
),
misprints AS (
    SELECT ticker, n FROM brackets
    WHERE (own > p.price) = (own > q.price)
      AND least(abs(ln(p.price / q.price)), abs(ln(p.cap / q.cap)))
          < least(abs(ln(own / p.price)) / 2, abs(ln(own / q.price)) / 2, ln(1.4))
),
sound AS (
    SELECT *, lag(price) OVER w AS previous, lead(price) OVER w AS following, row_number() OVER w AS place,
           n - lag(n) OVER w > 1 AS follows_misprint,
           list(cap / price) FILTER (cap > 0) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS past,
           list(cap / price) FILTER (cap > 0) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS future
    FROM priced ANTI JOIN misprints USING (ticker, n)
    WINDOW w AS (PARTITION BY ticker ORDER BY n)
),
classified AS (
    SELECT *, future[1] / past[-1] AS ratio, abs(ln(price / previous)) >= ln(1.4) AS jumped,
           abs(ln(ratio)) >= ln(1.08) AND 2 * abs(ln(price / previous * ratio)) < abs(ln(ratio))
               AND 2 * greatest(0, abs(ln(future[2] / future[1])), abs(ln(past[-2] / past[-1]))) < abs(ln(ratio))
               AS split,
           CASE WHEN place = 1 AND abs(ln(following / price)) >= ln(1.4) THEN 'unconfirmed'
                WHEN following IS NULL AND (split OR jumped) THEN 'unconfirmed'
                WHEN place = 2 AND jumped THEN 'rebound'
                WHEN split THEN 'split'
                WHEN jumped THEN 'move'
                WHEN follows_misprint THEN 'rebound' END AS kind
    FROM sound
)
SELECT ticker, trade_date, kind, price_ratio, if(kind = 'split', ratio, NULL) AS split_ratio
FROM classified
WHERE kind IS NOT NULL
UNION ALL
SELECT ticker, trade_date, 'misprint', price_ratio, NULL FROM priced SEMI JOIN misprints USING (ticker, n)
