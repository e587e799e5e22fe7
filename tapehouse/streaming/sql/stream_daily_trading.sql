SELECT * FROM $mart_daily_trading
