-- The panel rows of one run's window.
SELECT * FROM market_data WHERE trade_date BETWEEN DATE '2024-06-28' - 30 AND DATE '2024-06-28'
