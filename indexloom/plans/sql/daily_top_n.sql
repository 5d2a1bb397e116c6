-- Ranked members.
-- uses: members
SELECT trade_date, ticker, cap_rank::INT AS cap_rank, price, market_cap, 0.01::DOUBLE AS weight FROM members
