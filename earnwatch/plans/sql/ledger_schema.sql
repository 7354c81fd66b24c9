SELECT * FROM earnings_core
