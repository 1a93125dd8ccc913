"""Small synthetic test datasets covering every edge case the table schemas allow."""

from __future__ import annotations

import csv
import io
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support import HEADER, make_daily_rates, deliveries

# One case per symbol, small enough to verify by hand.
EDGE_RATES = [
    *make_daily_rates("AAA", [1.0, 1.1, 1.2, 1.2, 1.3]),  # a flat day splits a streak
    *make_daily_rates("BBB", [3, 2, 1]),  # never rises
    *make_daily_rates("CCC", [5]),  # single observation, so no daily return
    *make_daily_rates("DDD", [2.0, 2.2, 2.4, 2.4, 2.6]),  # ties with AAA
    *make_daily_rates("EEE", [1, None, None, None, 2]),  # rises across a date gap
    *make_daily_rates(
        "FFF", [100, 100.5, 100]
    ),  # exactly half of its returns are positive
    *make_daily_rates("GGG", [100, 101, 102, 101, 100, 99]),
]

KNOWN_SYMBOLS = [
    "QVD",
    "qvd",
    "Ä😀x",
    'a,"',
    " A ",
    "",
    "NA",
    *(f"S{n:02d}" for n in range(12)),
]
UNKNOWN_SYMBOLS = ["NEW", "NE2", "QVD ", "LONGER", None]
NAMES = ["Crown", "Crown ", 'The "new", crown', "Ø" * 255, "x" * 256, "N/A", "", None]
RATE_TEXTS = [
    *(
        "1.5",
        "2",
        "-3.25",
        "+4.",
        ".5",
        "0",
        "1.2345675",
        "-1.2345675",
        "0.0000004",
        "25e-1",
    ),
    *("1.50E+2", "4.4e-7", "999999999999.9999994", "999999999999.9999995", "1e12"),
    *(" 1", "1,5", "1.2.3", "Infinity", "١", "NaN", "", None),
]
DATE_TEXTS = [
    *("2025-06-29", "2025-06-30", "2025-07-01", "2025-07-30", "2025-07-31 23:59:59"),
    *("2052-07-01", "0001-01-01", "1582-10-10", "9999-12-31", "2024-02-29"),
    *(
        "2025-02-29",
        "2025-07-01 24:00:00",
        "2025-7-1",
        "01/07/2025",
        "0000-01-01",
        "null",
        None,
    ),
]


def _generate_rates(rng: random.Random) -> list[tuple]:
    rows = []
    for symbol in KNOWN_SYMBOLS:
        start = date(2025, 7, 3) - timedelta(days=rng.randrange(1, 150))
        rate, values = rng.uniform(1, 100), []
        for _ in range((date(2025, 7, 3) - start).days - rng.choice([0, 0, 3, 40])):
            rate *= rng.choice([1, 1.01, 1.02, 1.03, 1.04, 0.93])
            values.append(
                rng.choices([round(rate, 3), None, 0, -1, 5000], [60, 15, 1, 1, 1])[0]
            )
        rows += make_daily_rates(symbol, values, start)
    late_june = date(2025, 6, 26)
    base_rates = [rng.randrange(90, 110) for _ in range(36)]
    return [
        *rows,
        *make_daily_rates("PEG", base_rates, date(2025, 3, 30)),
        *make_daily_rates(
            "Pé😀", [-3 * value for value in base_rates], date(2025, 3, 30)
        ),
        *make_daily_rates(
            "Pé\uffee", [base_rates[1], *[None] * 30, *base_rates[2:]], date(2025, 3, 1)
        ),
        *make_daily_rates("P30", [0, *base_rates[4:35]], date(2025, 4, 2)),
        *make_daily_rates("P29", base_rates[4:34], date(2025, 4, 3)),
        *EDGE_RATES,
        *make_daily_rates("ZER", [0] * 7, late_june),
        *make_daily_rates("NEG", [-3, -2, -1, -4, 0, 1, 2, 0], late_june),
        *make_daily_rates("LAT", [1, 2, 90], date(2025, 6, 29)),
        *make_daily_rates("OLD", [1, 2, 3], date(1582, 10, 3)),
        *make_daily_rates(
            "BIG",
            ["999999999999.999999", "-999999999999.999999", 4e11, 8e11],
            late_june,
        ),
    ]


def _generate_record(rng: random.Random) -> tuple:
    symbols = KNOWN_SYMBOLS[:9] + UNKNOWN_SYMBOLS
    return tuple(
        rng.choice(values) for values in (symbols, NAMES, RATE_TEXTS, DATE_TEXTS)
    )


def _generate_feed(rng: random.Random) -> list[tuple]:
    rows = []
    for row_id in rng.sample(range(-500, 5000), 900):
        delivery_id = rng.randrange(rng.choice([4, 300]))
        delivered_at = datetime(2025, 7, 1) + timedelta(hours=delivery_id)
        rows.append((row_id, delivery_id, delivered_at, *_generate_record(rng)))
    return rows


def _generate_csv_text(rng: random.Random) -> str:
    columns, buffer = HEADER.split(","), io.StringIO()
    writer = csv.DictWriter(
        buffer,
        rng.sample([*columns, "desk"], 5),
        lineterminator=rng.choice(["\n", "\r\n"]),
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    )
    writer.writeheader()
    for _ in range(40):
        writer.writerow(dict(zip(columns, _generate_record(rng))))
        buffer.write(rng.choices(["", "\n", "a,b\n", 'a,b,c,d,"e\n'], [20, 1, 1, 1])[0])
    return rng.choice(["", "\ufeff"]) + buffer.getvalue()


def _files(rng: random.Random) -> list[tuple]:
    file_names = [
        "a.csv",
        "A.csv",
        "a.csv",
        "b c%20.csv",
        "_d.csv",
        ".e.csv",
        "../f.csv",
        "g.CSV",
    ]
    return deliveries(
        *(
            (name, _generate_csv_text(rng))
            for name in [*file_names, "é[*]:?#.csv", "n" * 300 + ".csv", "h.csv"]
        ),
        ("h.csv", ""),
        ("", "no name"),
        ("header.csv", HEADER),
        ("renamed.csv", "currency,currency_name,value,date\nNEW,,1,2025-07-01\n"),
        ("note.txt.gz", "A note that is not compressed.\r\n"),
    )


def _generate_quotes(rng: random.Random) -> list[tuple]:
    rows = []
    for quote_id in range(-20, 600):
        received_at = datetime(2025, 7, 2) + timedelta(minutes=10 * quote_id)
        delay = timedelta(
            hours=rng.choice([0, 0, 0, 1, -2, 48, 49, 24 * rng.randrange(60)])
        )
        quoted_at = rng.choice([received_at, received_at.replace(minute=0)]) - delay
        symbol = rng.choice(
            ["QVD", rng.choice([*KNOWN_SYMBOLS, *UNKNOWN_SYMBOLS, "NIL", "NEG"])]
        )
        rate = Decimal(rng.choice(["1", "1.1", "1.25", "3", "40", "9000", "0", "-1"]))
        fields = [
            value if rng.random() > 0.04 else None
            for value in (symbol, quoted_at, rate)
        ]
        rows += [(quote_id, *fields, received_at)] * rng.choice([1, 1, 1, 1, 3])
    return rows


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate all five tables in random row order. Some rate symbols are not in ``currency``."""
    rng = random.Random(7)
    symbols = [*KNOWN_SYMBOLS, "NIL", "NEG", "AAA"]
    tables = {
        "currency": [
            (symbol, rng.choice([None, *NAMES[:4], "NA"])) for symbol in symbols
        ],
        "exchange_rates": _generate_rates(rng),
        "rate_feed": _generate_feed(rng),
        "raw_files": _files(rng),
        "incoming_rates": _generate_quotes(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables
