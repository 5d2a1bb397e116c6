-- The exact mean price, rounded half away from zero in integer arithmetic.
-- uses: members
SELECT trade_date,
       {{exact_level}} AS index_value
FROM members
GROUP BY trade_date
