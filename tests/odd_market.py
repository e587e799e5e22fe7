"""A small market dataset in which nearly every row is an edge case.

All names, emails, vendor messages and malformed values are synthetic test data.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from tapehouse.sources import schemas

DAYS = [
    day for n in range(160) if (day := date(2023, 12, 27) + timedelta(n)).weekday() < 5
]

STOCKS = [
    ("HOT", "Hot, Inc.", "Technology", "NASDAQ", "2024-06-28 21:00:00"),
    ("0700", 'The "Zero" Co', "Technology", "NYSE"),
    ("A/B", "Schrägstrich AG", "Technology", "NASDAQ"),
    ("ÉZ", "Late Starter", "Technology", None),
    ("FLAT", "Never Moves", "Technology", "nyse"),
    ("hot", "Other Case", "Energy", "NYSE"),
    ("ONE", "", None, "NYSE"),
    ("NONE", "No Bars", "", None),
]
SYMBOLS = [stock[0] for stock in STOCKS] + ["GHOST", "HOT ", None]
ACCOUNT_IDS = [f"ACC{n}" for n in range(1, 13)] + ["acc1", "NOBODY", "", None]


def _maybe_inject_edge_case(
    rng: random.Random, value: object, *edge_cases: object, rate: float = 0.1
) -> object:
    return rng.choice(edge_cases) if rng.random() < rate else value


def _generate_accounts(rng: random.Random) -> list[tuple]:
    rows = []
    for n in range(1, 181):
        if n <= 100:
            # Chain these accounts into one connected component, alternating name and email matches.
            name = f"Link {n // 2}"
            email = f"link{(n + 1) // 2}@example.com"
        elif n <= 160:
            name = f"Crowd {n}"
            email = rng.choice(["desk@example.com", " DESK@example.com "])
        else:
            name = rng.choice(
                ["", " ", "Émile", "émile", "link3@example.com", f"Solo {n}"]
            )
            email = rng.choice([None, "", "  "])
        account_type = _maybe_inject_edge_case(
            rng, rng.choice(schemas.ACCOUNT_TYPES), None, "Individual", ""
        )
        balance = _maybe_inject_edge_case(
            rng, rng.randint(1, 10**6), None, 0, "-0.01", "9999999999999.99"
        )
        opened_at = rng.choice(
            ["2023-12-31 23:59:59.999999", "2024-01-01 00:00:00", None]
        )
        rows.append((f"ACC{n}", name, email, account_type, balance, opened_at))
    return rows


def _generate_bars(rng: random.Random) -> list[tuple]:
    market_returns = {day: rng.gauss(0, 0.02) for day in DAYS}
    days_by_symbol = {
        "HOT": DAYS,
        "0700": DAYS[:20] + DAYS[50:],
        "A/B": DAYS[:-30],
        "ÉZ": DAYS[40:],
        "FLAT": DAYS,
        "hot": DAYS[::2],
        "ONE": DAYS[70:71],
        "GHOST": DAYS[5:45],
    }
    rows = []
    for symbol, days in days_by_symbol.items():
        for day in days:
            open_price = rng.choice([32, 40, 50])
            close_price = round(
                open_price * (1 + market_returns[day] + rng.gauss(0, 0.005)), 2
            )
            prices = [
                open_price,
                max(open_price, close_price),
                min(open_price, close_price),
                close_price,
            ]
            if symbol == "FLAT":
                prices = [5] * 4
            prices = [
                _maybe_inject_edge_case(rng, price, None, 0, -1, rate=0.02)
                for price in prices
            ]
            volume = _maybe_inject_edge_case(rng, rng.randint(1, 999), None, 0, 2**40)
            loaded_at = _maybe_inject_edge_case(
                rng, f"{day} 22:00:00", None, "2024-06-27 21:00:00"
            )
            rows.append((3 * len(rows) + 1, symbol, day, *prices, volume, loaded_at))
    return rows


def _generate_orders(rng: random.Random) -> list[tuple]:
    # Cover a year end, a month end, the daylight saving gap, and a time after the last bar.
    base_times = [
        datetime(2023, 12, 31, 23, 30),
        datetime(2024, 1, 31, 23, 55),
        datetime(2024, 3, 10, 1, 55),
        datetime(2024, 5, 2, 10),
        datetime(2024, 6, 20, 10),
    ]
    offsets_seconds = [0, 0, 300, 300.000001, 1800, 3600, 5400.000001, 9000]
    rows = []
    for n in range(400):
        is_hot_key = n % 3 == 0
        placed_at = rng.choice(base_times) + timedelta(
            seconds=rng.choice(offsets_seconds)
        )
        rows.append(
            (
                _maybe_inject_edge_case(rng, f"ORD{n}", f"XORD{n}"),
                "ACC1" if is_hot_key else rng.choice(ACCOUNT_IDS),
                "HOT" if is_hot_key else rng.choice(SYMBOLS),
                _maybe_inject_edge_case(rng, rng.choice(schemas.SIDES), None, "BUY"),
                _maybe_inject_edge_case(
                    rng, rng.choice([1, 3, 10, 25]), None, 0, -3, 2**31 - 1
                ),
                _maybe_inject_edge_case(
                    rng,
                    Decimal(rng.randint(3000, 5200)) / 100,
                    None,
                    0,
                    Decimal("-1.01"),
                ),
                _maybe_inject_edge_case(
                    rng, rng.choice(schemas.ORDER_STATUSES), None, "filled "
                ),
                _maybe_inject_edge_case(rng, placed_at, None, rate=0.03),
            )
        )
    return rows


def _generate_trades(rng: random.Random, orders: list[tuple]) -> list[tuple]:
    rows = []
    for n in range(700):
        order = _maybe_inject_edge_case(rng, rng.choice(orders), orders[0], rate=0.15)
        order_id, account_id, symbol, side, quantity, price, _, placed_at = order
        quantity = _maybe_inject_edge_case(rng, quantity, 1, 2, 7, rate=0.3)
        price = _maybe_inject_edge_case(
            rng, price, Decimal(rng.randint(3000, 5200)) / 100, rate=0.5
        )
        amount = None if None in (quantity, price) else quantity * price
        execution_delay = timedelta(
            seconds=rng.choice([0, 0, 0.25, -1, 300, 3600, 3600.000001])
        )
        rows.append(
            (
                f"TRD{n}",
                _maybe_inject_edge_case(rng, order_id, None, "ORD-LOST"),
                _maybe_inject_edge_case(rng, account_id, *ACCOUNT_IDS),
                _maybe_inject_edge_case(rng, symbol, *SYMBOLS),
                _maybe_inject_edge_case(rng, side, *schemas.SIDES, rate=0.5),
                quantity,
                price,
                _maybe_inject_edge_case(rng, amount, None, 0, "-7.50"),
                placed_at and placed_at + execution_delay,
            )
        )
    return rows


def _generate_archived_bars(rng: random.Random, bars: list[tuple]) -> list[tuple]:
    ohlcv_by_key = {(symbol, day): values for _, symbol, day, *values, _ in bars}
    edge_case_prices = (
        None,
        "nan",
        "inf",
        99999999.995,
        99999999.994,
        1.005,
        -2.675,
        -0.0,
    )
    rows = []
    for symbol in ("HOT", "0700", "A/B", "hot", "ONE", "GHOST"):
        for fetch_index in (60, 65, 70, len(DAYS) - 1):
            for day in DAYS[fetch_index - 12 : fetch_index]:
                *prices, volume = ohlcv_by_key.get(
                    (symbol, day), (1.005, 2, 1, 1.995, 5)
                )
                prices = [
                    _maybe_inject_edge_case(
                        rng, price or 0, *edge_case_prices, rate=0.02
                    )
                    for price in prices
                ]
                if rng.random() < 0.95:
                    rows.append(
                        (
                            symbol,
                            DAYS[fetch_index],
                            day,
                            *prices,
                            _maybe_inject_edge_case(rng, volume or 0, 1),
                        )
                    )
    return rows


def _generate_feeds(rng: random.Random) -> list[tuple]:
    def make_text(max_length: int, *choices: object) -> object:
        return _maybe_inject_edge_case(
            rng, rng.choice(choices), None, "", "𝄞" * max_length, "x" * (max_length + 1)
        )

    def make_integer() -> object:
        edge_cases = (
            None,
            "",
            " +007 ",
            "1.0",
            "2147483648",
            "-2147483648",
            "٣",
            "5\n",
        )
        return _maybe_inject_edge_case(rng, rng.randint(1, 99), *edge_cases, rate=0.2)

    def make_decimal() -> object:
        edge_cases = (
            None,
            "1,5",
            " -0.005 ",
            "5.",
            ".5",
            "1e2",
            "99999999.995",
            "NaN",
            "1" * 45,
        )
        return _maybe_inject_edge_case(
            rng, f"{rng.uniform(1, 99):.3f}", *edge_cases, rate=0.2
        )

    def make_timestamp() -> object:
        timestamp = rng.choice(
            ["2024-01-31 23:55:00", "2024-03-10 02:30:00.5", "2024-07-01 09:30:00"]
        )
        edge_cases = (
            None,
            "2024-06-31 10:00:00",
            "2024-06-01",
            "2024-06-01T10:00:00",
            f" {timestamp} ",
        )
        return _maybe_inject_edge_case(
            rng, timestamp, *edge_cases, "2024-06-01 10:00:00.1234567", rate=0.2
        )

    def make_symbol() -> object:
        return make_text(10, "HOT", "HOT", "HOT", "NEW1", "NEW2", "NEW3", "0700")

    def make_account_id() -> object:
        return make_text(20, "ACC1", "ACC1", f"ACC{rng.randint(170, 200)}")

    def make_order_id() -> object:
        return make_text(
            20, "ORD500", f"ORD{rng.randint(380, 460)}", f"ORD{rng.randint(380, 460)}"
        )

    def make_trade_id() -> object:
        return make_text(20, "TRD900", f"TRD{rng.randint(680, 760)}")

    def make_side() -> object:
        return make_text(10, *schemas.SIDES)

    def make_rows(count: int, *field_factories) -> list[tuple]:
        rows = [
            (line_no, *(factory() for factory in field_factories))
            for line_no in range(count)
        ]
        return rows + rows[::7]

    def make_name() -> object:
        return make_text(100, "Some Name", "Other Name")

    return [
        (
            schemas.STOCK_FEED,
            make_rows(20, make_symbol, make_name, make_side, make_side, make_timestamp),
        ),
        (
            schemas.ACCOUNT_FEED,
            make_rows(
                90,
                make_account_id,
                make_name,
                make_name,
                make_side,
                make_decimal,
                make_timestamp,
            ),
        ),
        (
            schemas.ORDER_FEED,
            make_rows(
                200,
                make_order_id,
                make_account_id,
                make_symbol,
                make_side,
                make_integer,
                make_decimal,
                make_side,
                make_timestamp,
            ),
        ),
        (
            schemas.TRADE_FEED,
            make_rows(
                200,
                make_trade_id,
                make_order_id,
                make_account_id,
                make_symbol,
                make_side,
                make_integer,
                make_decimal,
                make_decimal,
                make_timestamp,
            ),
        ),
    ]
