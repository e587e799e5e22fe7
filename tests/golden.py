"""Golden market dataset as of ``AS_OF``, small enough to verify results by hand."""

from datetime import date

from tapehouse.sources import schemas

AS_OF = date(2024, 3, 31)

STOCKS = [
    ("AAA", "Alpha Co", "Technology", "NASDAQ"),
    ("BBB", "Beta Co", "Technology", "NASDAQ"),
    ("CCC", "Gamma Co", "Technology", "NYSE"),
    ("DDD", "Delta Co", "Energy", "NYSE"),
]
ACCOUNTS = [
    ("ACC1", "User One", None, "individual", "1000.00"),
    ("ACC2", "User Two", None, "institutional", "50000.00"),
    ("ACC3", "User Three", None, "individual", "0.00"),
]
ORDERS = [
    ("ORD1", "ACC1", "AAA", "buy", 90, "1.00", "filled", "2024-03-29 09:30:00"),
    ("ORD2", "ACC1", "AAA", "sell", 100, "1.01", "partial", "2024-03-29 23:59:59"),
    ("ORD3", "ACC2", "BBB", "buy", 5, "20.00", "filled", "2024-03-30 00:00:00"),
    ("ORD4", "ACC3", "DDD", "sell", 7, "50.00", "cancelled", "2024-03-30 10:00:00"),
]
TRADES = [
    ("TRD1", "ORD1", "ACC1", "AAA", "buy", 90, "1.00", "90.00", "2024-03-29 09:30:00"),
    ("TRD2", "ORD2", "ACC1", "AAA", "sell", 10, "1.01", "10.10", "2024-03-29 23:59:59"),
    ("TRD3", "ORD3", "ACC2", "BBB", "buy", 5, "20.00", "100.00", "2024-03-30 00:00:00"),
]
# Edge cases, in order: just outside the window, on the window boundary with a rounding tie,
# a negative rounding tie, a symbol's only bar with high < close, a zero open price, and a bar
# after AS_OF with high < open.
BARS = [
    (1, "AAA", "2024-02-29", "10.00", "11.00", "9.00", "10.50", 100),
    (2, "AAA", "2024-03-01", "32.00", "33.00", "31.00", "32.01", 200),
    (3, "AAA", "2024-03-28", "32.00", "32.50", "31.50", "31.99", 300),
    (4, "BBB", "2024-03-28", "20.00", "21.00", "19.00", "22.00", 400),
    (5, "DDD", "2024-03-27", "0.00", "5.00", "0.00", "4.00", 500),
    (6, "DDD", "2024-04-01", "50.00", "49.00", "44.00", "45.00", 600),
]

TABLES = list(
    zip(schemas.RAW_TABLES.values(), (STOCKS, ACCOUNTS, ORDERS, TRADES, BARS))
)

# The first rows of each table, which pass all data quality checks.
CLEAN_TABLES = [
    (spec, rows[:count]) for (spec, rows), count in zip(TABLES, (2, 2, 3, 3, 4))
]
