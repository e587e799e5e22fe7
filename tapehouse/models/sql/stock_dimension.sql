SELECT symbol, company_name, sector, exchange, created_at FROM raw_stocks
