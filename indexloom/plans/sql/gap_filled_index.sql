-- The level over own and carried rows.
-- uses: calendar
WITH filled AS (
    SELECT target.trade_date, ticker, market_cap, (price::VARCHAR::DECIMAL(30, 6) * 1000000)::HUGEINT AS micros,
           target.day_no > own.day_no AS carried
    FROM market_data
    JOIN calendar own USING (trade_date)
    JOIN calendar target ON target.day_no BETWEEN own.day_no AND own.day_no + 5
    WHERE price IS NOT NULL AND market_cap IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker, target.day_no ORDER BY own.day_no DESC) = 1
),
largest AS (
    FROM filled QUALIFY row_number() OVER (PARTITION BY trade_date ORDER BY market_cap DESC NULLS LAST, ticker) <= 100
)
SELECT trade_date, (SELECT count(*) FROM filled f WHERE f.trade_date = c.trade_date AND f.carried) AS carried_rows,
       count(*) FILTER (carried) AS carried_members, count(ticker) AS member_count,
       {{exact_level}} AS index_value
FROM calendar c LEFT JOIN largest USING (trade_date)
GROUP BY c.trade_date
