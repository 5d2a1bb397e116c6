-- Three columns: the returns of index_value along the window w, rounded as decimal text.
round(((index_value / nullif(lag(index_value) OVER w, 0) - 1) * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE
    AS daily_return,
round((index_value - lag(index_value) OVER w)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS daily_change,
round(((index_value / nullif(first(index_value) OVER w, 0) - 1) * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE
    AS cumulative_return
