SELECT * FROM $mart_account_summary
