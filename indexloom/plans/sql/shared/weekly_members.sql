-- The members that each of three weekly runs finds in the panel as it then stands.
-- uses: run_rows
WITH runs(as_of) AS (VALUES (DATE '2024-07-03'), (DATE '2024-07-10'), (DATE '2024-07-17')),
versions AS (
    SELECT DATE '0001-01-01' AS run_date, ticker, trade_date, price, market_cap FROM market_data
    UNION ALL
    SELECT * FROM run_rows WHERE run_date IN (FROM runs)
),
panels AS (
    SELECT * FROM runs JOIN versions ON run_date <= as_of
    QUALIFY row_number() OVER (PARTITION BY as_of, ticker, trade_date ORDER BY run_date DESC) = 1
)
SELECT *, (price::VARCHAR::DECIMAL(30, 6) * 1000000)::HUGEINT AS micros
FROM panels
QUALIFY row_number() OVER (PARTITION BY as_of, trade_date ORDER BY market_cap DESC NULLS LAST, ticker) <= 100
