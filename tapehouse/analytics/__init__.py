"""Analyses on top of the star schema: prices, trading, holdings, risk and surveillance."""
