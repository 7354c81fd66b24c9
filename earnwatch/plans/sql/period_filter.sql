SELECT * FROM earnings_core WHERE period = '2026-03'
