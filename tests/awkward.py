"""Generate a small synthetic shop dataset with a high rate of edge cases.

Timestamps cluster at the boundaries of every window in use, and some have fractional seconds. The
data includes corrupted labels, nulls and duplicate rows. Keys are skewed: one user, one session
and one order each account for a third of their tables.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from storefront import schema
from storefront.functions.stages import STAGES

BASE_TIMESTAMPS = (
    datetime(2020, 12, 31, 23, 30),
    datetime(2021, 1, 3, 23, 59, 59),
    datetime(2021, 2, 27, 11, 55),
    datetime(2021, 3, 14, 0, 15),
    datetime(2021, 11, 7, 0, 30),
    datetime(2022, 1, 1, 0, 0),
)
BOUNDARY_OFFSET_SECONDS = (
    0,
    0,
    300,
    300,
    900,
    1800,
    1800,
    3600,
    3600,
    86400,
    3 * 86400,
    7 * 86400,
    30 * 86400,
)
JITTER_SECONDS = (0, 0, 0, 0, 1, -1, 0.000001, -0.000001, 0.5)

CHANNELS = ("email", "email", "organic", "display", "paid_search")
DEVICES = ("mobile", "desktop", "tablet")
CATEGORIES = ("Home, Garden", 'Tablets 10"', "Décor", "Toys")
AMOUNTS = (
    "0.00",
    "0.05",
    "-12.35",
    "10.00",
    "10.00",
    "19.99",
    "20.00",
    "0.50",
    "1200.50",
)


def generate_edge_case_shop(seed: int) -> dict:
    rng = Random(seed)
    choice = rng.choice

    def random_label(choices) -> str:
        text = choice(choices)
        with_carriage_returns = (
            f"{text}\r",
            f" {text} \r\r",
            f"{text[:2]}\r{text[2:]}",
            f"{text}\t\r",
        )
        misspelled = (f" {text}", "\r", "", text.upper(), text.replace("e", "é"))
        corrupted = (*with_carriage_returns, *misspelled, "\U0001f600" * 30, "j" * 31)
        return choice(corrupted) if rng.random() < 0.2 else text

    def random_skewed_id(prefix: str, cardinality: int) -> str:
        return f"{prefix}{0 if rng.random() < 1 / 3 else rng.randrange(cardinality)}"

    def random_timestamp(user_id: str) -> datetime:
        base_ts = (
            choice(BASE_TIMESTAMPS)
            if user_id == "U0"
            else BASE_TIMESTAMPS[int(user_id[1:]) % len(BASE_TIMESTAMPS)]
        )
        offset_seconds = (
            choice(BOUNDARY_OFFSET_SECONDS)
            + choice(BOUNDARY_OFFSET_SECONDS)
            + choice(JITTER_SECONDS)
        )
        return base_ts + timedelta(
            weeks=choice((0, 0, 0, rng.randrange(14))), seconds=offset_seconds
        )

    def inject_nulls(row: dict, *required_columns: str) -> dict:
        return {
            k: v if k in required_columns or rng.random() > 0.04 else None
            for k, v in row.items()
        }

    def inject_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.choices(rows, k=len(rows) // 8)
        rng.shuffle(rows)
        return rows

    def make_base_record(user_id: str) -> dict:
        return {
            "user_id": user_id,
            "channel": random_label(CHANNELS),
            "device_type": random_label(DEVICES),
        }

    def make_order(order_id: str) -> dict:
        user_id = random_skewed_id("U", 70)
        return inject_nulls(
            make_base_record(user_id)
            | {
                "order_id": order_id,
                "order_ts": random_timestamp(user_id),
                "total_amount": Decimal(choice(AMOUNTS)),
                "coupon_used": choice((0, 1, 1)),
                "coupon_code": random_label(("TEN", "A,B")),
            },
            "order_id",
        )

    users = [
        inject_nulls(
            make_base_record(f"U{rng.randrange(66)}")
            | {
                "signup_date": choice(BASE_TIMESTAMPS[:2]).date(),
                "country": random_label(("India", "Peru")),
            },
            "user_id",
        )
        for _ in range(160)
    ]
    sessions = [
        inject_nulls(
            make_base_record(random_skewed_id("U", 70))
            | {
                "session_id": random_skewed_id("S", 700),
                "duration_sec": choice((-1, 0, 7, 300000)),
            },
            "session_id",
        )
        for _ in range(500)
    ]

    events = []
    for i in range(1500):
        user_id = random_skewed_id("U", 70)
        event = make_base_record(user_id) | {
            "event_id": f"E{i}",
            "session_id": choice((f"S{user_id[1:]}", random_skewed_id("S", 700))),
            "event_type": random_label(
                (*STAGES, "visit", "visit", "add_to_cart", "search")
            ),
            "event_ts": random_timestamp(user_id),
        }
        received_ts = event["event_ts"] + timedelta(
            seconds=choice((-0.5, 5, 86400, 86400 * 400))
        )
        for attempt in range(choice((1, 1, 1, 1, 2, 3))):
            received_ts += timedelta(seconds=choice((1, 86400 * 200))) * attempt
            events.append(
                inject_nulls(
                    event | {"received_ts": received_ts}, "event_id", "received_ts"
                )
            )
            event = event | {
                "event_ts": event["event_ts"]
                + timedelta(seconds=choice(BOUNDARY_OFFSET_SECONDS[:8]))
            }
    # A user who returns every week.
    events += [
        {
            "event_id": f"W{week}",
            "user_id": "U99",
            "event_type": "visit",
            "event_ts": visit_ts,
        }
        for week in range(10)
        for visit_ts in [BASE_TIMESTAMPS[1] + timedelta(weeks=week)]
    ]

    items = [
        inject_nulls(
            {
                "item_id": f"L{i}",
                "order_id": random_skewed_id("O", 170),
                "product_id": f"P{int(60 * rng.random() ** 2)}",
                "category": random_label(CATEGORIES),
                "unit_price": Decimal(choice(AMOUNTS)),
                "quantity": choice((1, 1, 1, 2, 0, -1)),
            },
            "item_id",
        )
        for i in range(600)
    ]
    spend = [
        inject_nulls(
            {
                "spend_id": 3 * i,
                "spend_date": random_timestamp("U0").date(),
                "channel": random_label((*CHANNELS, "podcast")),
                "spend_usd": Decimal(choice(AMOUNTS[:-1])),
            },
            "spend_id",
        )
        for i in range(120)
    ]
    revisions = [
        make_order(random_skewed_id("O", 180))
        | {"revision_id": i, "revised_ts": choice(BASE_TIMESTAMPS[:3])}
        | {"cancelled": rng.random() < 0.3}
        for i in range(200)
    ]
    tables = {
        schema.USERS: inject_duplicates(users),
        schema.SESSIONS: inject_duplicates(sessions),
        schema.EVENTS: inject_duplicates(events),
        schema.ORDERS: inject_duplicates([make_order(f"O{i}") for i in range(160)]),
        schema.ORDER_ITEMS: inject_duplicates(items),
        schema.AD_SPEND: spend,
        schema.ORDER_REVISIONS: inject_duplicates(revisions),
    }
    return tables | {schema.CSV_LINES: _as_csv_lines(tables, rng)}


def _as_csv_lines(tables: dict, rng: Random) -> list[dict]:
    """Sample each table into shuffled CSV lines with mixed quoting, line endings and corruption."""

    def format_cell(value) -> str:
        text = rng.choice(("", "\\N")) if value is None else str(value)
        needs_quotes = '"' in text or "," in text or rng.random() < 0.2
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    lines = [("products", "p1,Toys")]
    for table in schema.SHOP_TABLES:
        for row in rng.choices(tables[table], k=150):
            text = ",".join(
                format_cell(row.get(field.name, "2021-01-01"))
                for field in table.file_fields
            )
            corrupted = (text[: len(text) // 2], f"{text},extra", f'"{text}', "")
            text = rng.choice(corrupted) if rng.random() < 0.1 else text
            lines.append((table.name, text + rng.choice(("", "\r"))))
    rng.shuffle(lines)
    return [
        {
            "line_id": 7 * i,
            "line_no": i % 50 + 1,
            "target_table": table_name,
            "line_text": text,
        }
        for i, (table_name, text) in enumerate(lines)
    ]
