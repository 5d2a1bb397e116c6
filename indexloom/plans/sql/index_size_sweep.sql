-- Indices of five sizes.
-- uses: ranked, calendar
WITH sized AS (
    SELECT index_size, r.trade_date, r.micros, c.day_no, coalesce(earlier.cap_rank > index_size, true) AS is_new
    FROM (SELECT unnest([10, 50, 100, 500, 3000]) AS index_size)
    JOIN ranked r ON r.cap_rank <= index_size
    JOIN calendar c USING (trade_date)
    LEFT JOIN ranked earlier ON earlier.ticker = r.ticker AND earlier.trade_date = c.prev_date
),
levels AS (
    SELECT index_size, trade_date, count(*) AS member_count,
           if(day_no = 1, NULL, count(*) FILTER (is_new)) AS additions,
           {{exact_level}} AS index_value
    FROM sized
    GROUP BY index_size, trade_date, day_no
)
SELECT *,
       {{index_returns}}
FROM levels
WINDOW w AS (PARTITION BY index_size ORDER BY trade_date)
