-- Metrics of every 30-day window.
-- uses: index_level
WITH windows AS (
    SELECT runs.trade_date AS as_of, l.trade_date,
           round(((l.index_value / nullif(lag(l.index_value) OVER w, 0) - 1) * 100)
                 ::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS daily,
           round(((runs.index_value / nullif(first(l.index_value) OVER w, 0) - 1) * 100)
                 ::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS total
    FROM index_level runs JOIN index_level l ON l.trade_date BETWEEN runs.trade_date - 30 AND runs.trade_date
    WINDOW w AS (PARTITION BY runs.trade_date ORDER BY l.trade_date)
)
SELECT as_of, count(*) AS trading_days, max(total) AS total_return, avg(daily) AS average_return,
       stddev_pop(daily) AS volatility,
       first(trade_date ORDER BY daily DESC, trade_date) FILTER (daily IS NOT NULL) AS best_day,
       first(trade_date ORDER BY daily, trade_date) FILTER (daily IS NOT NULL) AS worst_day
FROM windows
GROUP BY as_of
