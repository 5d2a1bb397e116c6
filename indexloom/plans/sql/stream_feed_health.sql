-- Hourly counts of the feed.
SELECT date_trunc('hour', arrival) AS hour_start, count(*) AS row_count, count(DISTINCT quote_id) AS quote_count,
       count(DISTINCT quote_id)
           FILTER (ticker IS NULL OR trade_date IS NULL OR isfinite(close_price) IS NOT TRUE) AS unusable_count,
       count(DISTINCT quote_id) FILTER (arrival::DATE > trade_date) AS late_count,
       max(arrival::DATE - trade_date)::INT AS max_lag_days
FROM (SELECT *, make_timestamp(epoch_us(received_at)) AS arrival FROM daily_quotes)
GROUP BY 1
