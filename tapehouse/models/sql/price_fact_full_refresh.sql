FROM $staged_prices
