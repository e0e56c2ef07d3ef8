"""Schemas of the shop's tables and the constraints enforced on load."""

from __future__ import annotations

from dataclasses import dataclass

MONEY = "decimal(10,2)"


@dataclass(frozen=True)
class Field:
    """A column definition: its Spark type, constraints, and whether it is a label to normalize."""

    name: str
    type: str = "string"
    max_length: int | None = None
    required: bool = True
    default: str | int | None = None
    is_label: bool = False


@dataclass(frozen=True)
class Table:
    """A table definition whose first field is the primary key.

    ``parent`` is the table referenced by the foreign key, which has the same name as the
    parent's primary key. ``undeclared`` fields are stored with the table but not validated.
    ``dated_by`` is the column that assigns a row to a reporting period, and ``filed_under`` is the
    partition column of a date-partitioned copy.
    """

    name: str
    stored_as: str
    fields: tuple[Field, ...]
    parent: Table | None = None
    generated_key: bool = False
    undeclared: tuple[Field, ...] = ()
    dated_by: str | None = None
    filed_under: str | None = None

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def labels(self) -> list[str]:
        return [field.name for field in self.fields if field.is_label]

    @property
    def file_fields(self) -> tuple[Field, ...]:
        """The fields of a CSV record, in order."""
        return self.fields[1:] if self.generated_key else self.fields

    @property
    def ddl(self) -> str:
        return _ddl(self.fields)

    @property
    def stored_ddl(self) -> str:
        return _ddl(self.fields + self.undeclared)


def _ddl(fields: tuple[Field, ...]) -> str:
    return ", ".join(f"{field.name} {field.type}" for field in fields)


USERS = Table(
    "users",
    "shop_users",
    (
        Field("user_id", max_length=20),
        Field("signup_date", "date"),
        Field("channel", max_length=30, is_label=True),
        Field("device_type", max_length=20),
        Field("country", max_length=50, required=False, default="India"),
    ),
)

SESSIONS = Table(
    "sessions",
    "shop_sessions",
    (
        Field("session_id", max_length=20),
        Field("user_id", max_length=20),
        Field("session_date", "date"),
        Field("channel", max_length=30, is_label=True),
        Field("device_type", max_length=20),
        Field("duration_sec", "int", required=False, default=0),
    ),
    parent=USERS,
    dated_by="session_date",
)

EVENTS = Table(
    "events",
    "shop_events",
    (
        Field("event_id", max_length=20),
        Field("user_id", max_length=20),
        Field("session_id", max_length=20, required=False),
        Field("event_type", max_length=30, is_label=True),
        Field("event_ts", "timestamp_ntz"),
        Field("channel", max_length=30, is_label=True),
        Field("device_type", max_length=20, is_label=True),
    ),
    parent=USERS,
    undeclared=(Field("received_ts", "timestamp_ntz"),),
    dated_by="event_ts",
    filed_under="event_date",
)

ORDERS = Table(
    "orders",
    "shop_orders",
    (
        Field("order_id", max_length=20),
        Field("user_id", max_length=20),
        Field("order_ts", "timestamp_ntz"),
        Field("total_amount", MONEY),
        Field("channel", max_length=30, is_label=True),
        Field("device_type", max_length=20),
        Field("coupon_used", "int", required=False, default=0),
        Field("coupon_code", max_length=20, required=False),
    ),
    parent=USERS,
    dated_by="order_ts",
    filed_under="order_date",
)

ORDER_ITEMS = Table(
    "order_items",
    "shop_order_items",
    (
        Field("item_id", max_length=20),
        Field("order_id", max_length=20),
        Field("product_id", max_length=20),
        Field("category", max_length=30, is_label=True),
        Field("unit_price", MONEY),
        Field("quantity", "int", default=1),
    ),
    parent=ORDERS,
    filed_under="order_date",
)

AD_SPEND = Table(
    "ad_spend",
    "ad_spend",
    (
        Field("spend_id", "bigint"),
        Field("spend_date", "date"),
        Field("channel", max_length=30),
        Field("spend_usd", MONEY),
    ),
    generated_key=True,
    dated_by="spend_date",
)

SHOP_TABLES = (USERS, SESSIONS, EVENTS, ORDERS, ORDER_ITEMS, AD_SPEND)

# Parent tables load before their children; tables within a group are independent.
LOAD_ORDER = ((USERS, AD_SPEND), (SESSIONS, EVENTS, ORDERS), (ORDER_ITEMS,))

ORDER_REVISIONS = Table(
    "order_revisions",
    "order_revisions",
    (
        Field("revision_id", "bigint"),
        Field("revised_ts", "timestamp_ntz"),
        Field("cancelled", "boolean"),
        *ORDERS.fields,
    ),
)

CSV_LINES = Table(
    "csv_lines",
    "csv_lines",
    (
        Field("line_id", "bigint"),
        Field("file_name"),
        Field("target_table"),
        Field("line_no", "int"),
        Field("line_text"),
    ),
)
