-- Cap weights, scaled by the factor at which the first member stays under the ceiling.
-- uses: members
WITH raw AS (
    SELECT trade_date, ticker, cap_rank, market_cap / sum(market_cap) OVER d AS raw_weight, count(*) OVER d AS held
    FROM members
    WHERE market_cap > 0
    WINDOW d AS (PARTITION BY trade_date)
),
trials AS (
    SELECT *, (1 - 0.05 * (cap_rank - 1)) / sum(raw_weight) OVER (PARTITION BY trade_date ORDER BY cap_rank DESC)
        AS factor
    FROM raw
),
factors AS (
    SELECT trade_date, arg_min(factor, cap_rank) AS factor FROM trials WHERE factor * raw_weight <= 0.05
    GROUP BY trade_date
)
SELECT trade_date, ticker, raw_weight, if(held <= 20, 1 / held, least(0.05, factor * raw_weight)) AS capped_weight
FROM raw LEFT JOIN factors USING (trade_date)
