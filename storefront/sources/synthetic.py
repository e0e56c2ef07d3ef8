"""Synthetic shop data at any scale, for experiments and load tests that can't use real data.

Values are derived from a hash of the row number and seed, so the tables are consistent without
joins and deterministic across clusters and retries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    date_add,
    explode,
    get,
    inline,
    lit,
    lpad,
    posexplode,
    sequence,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from storefront import schema
from storefront.functions.calendar import DAY, to_date, seconds_interval
from storefront.functions.stages import STAGES, stage_name
from storefront.schema import MONEY, SHOP_TABLES, Table
from storefront.sources.csv_format import WRITER_OPTIONS
from storefront.sources.shop import table_path

FREE_CHANNELS = ("organic", "direct", "referral")
PAID_CHANNELS = ("paid_search", "social_paid", "email", "display")
DEVICES = ("desktop", "desktop", "mobile", "mobile", "tablet")
CATEGORIES = ("Books", "Clothing", "Gadgets", "Home, Garden", "Sports", "Toys")

# Fraction of sessions that reach each funnel stage.
STAGE_REACH = (1.0, 0.7, 0.25, 0.12, 0.07)
SECONDS_PER_STAGE = 45
MAX_SESSIONS_PER_USER = 16
MAX_LINES_PER_ORDER = 4
USERS_PER_PRODUCT = 40


@dataclass(frozen=True)
class SyntheticShop:
    """Generates six tables that meet all declared constraints. User 0 is a shared guest account."""

    users: int
    guest_share: float = 0.1
    start: date = date(2024, 1, 1)
    days: int = 366
    seed: int = 0

    def table(self, spark: SparkSession, table: Table) -> DataFrame:
        build = {
            schema.USERS: self._users,
            schema.SESSIONS: self._sessions,
            schema.EVENTS: self._events,
            schema.ORDERS: self._orders,
            schema.ORDER_ITEMS: self._order_items,
            schema.AD_SPEND: self._ad_spend,
        }[table]
        fields = StructType.fromDDL(table.stored_ddl)
        return build(spark).select(
            *(col(field.name).cast(field.dataType) for field in fields)
        )

    def write_parquet(self, spark: SparkSession, data_dir: str) -> None:
        for table in SHOP_TABLES:
            self.table(spark, table).write.parquet(table_path(data_dir, table))

    def write_csv(self, spark: SparkSession, data_dir: str) -> None:
        for table in SHOP_TABLES:
            records = self.table(spark, table).select(
                *(f.name for f in table.file_fields)
            )
            records.write.options(**WRITER_OPTIONS).csv(f"{data_dir}/{table.name}")

    def _draw(self, salt: str, *keys: Column | str) -> Column:
        """Return a pseudorandom value in [0, 1) determined by the seed, salt and key columns."""
        return (
            shiftrightunsigned(xxhash64(lit(self.seed), lit(salt), *keys), 32) / 2**32
        )

    def _pick(self, choices: Sequence[str], salt: str, *keys: Column | str) -> Column:
        return get(
            lit(list(choices)), (self._draw(salt, *keys) * len(choices)).cast("int")
        )

    def _users(self, spark: SparkSession) -> DataFrame:
        signup_day = (self._draw("signup", "id") * self.days).cast("int")
        return spark.range(self.users).withColumns(
            {
                "user_id": _format_id("U", col("id")),
                "days_left": self.days - signup_day,
                "signup_date": date_add(lit(self.start), signup_day),
                "channel": self._pick(FREE_CHANNELS + PAID_CHANNELS, "channel", "id"),
                "device_type": self._pick(DEVICES, "device", "id"),
                "country": lit("India"),
            }
        )

    def _sessions(self, spark: SparkSession) -> DataFrame:
        return_visits = (
            F.pow(self._draw("loyalty", "id"), 8) * MAX_SESSIONS_PER_USER
        ).cast("int")
        is_return_visit = col("nth") > 0
        window_days = when(is_return_visit, col("days_left")).otherwise(1)
        offset = (F.pow(self._draw("start", "session"), 2) * window_days * DAY).cast(
            "bigint"
        )
        depth = sum(
            (self._draw("depth", "session") < share).cast("int")
            for share in STAGE_REACH
        )
        user = when(self._draw("guest", "session") < self.guest_share, 0).otherwise(
            col("id")
        )
        return_channel = self._pick(FREE_CHANNELS + PAID_CHANNELS, "return", "session")
        return (
            self._users(spark)
            .withColumn("nth", explode(sequence(lit(0), return_visits)))
            .withColumn("session", col("id") * MAX_SESSIONS_PER_USER + col("nth"))
            .withColumn(
                "began",
                col("signup_date").cast("timestamp_ntz") + seconds_interval(offset),
            )
            .withColumns(
                {
                    "session_id": _format_id("S", col("session")),
                    "user_id": _format_id("U", user),
                    "session_date": to_date("began"),
                    "channel": when(is_return_visit, return_channel).otherwise(
                        col("channel")
                    ),
                    "depth": depth,
                    "duration_sec": (depth - 1) * SECONDS_PER_STAGE,
                }
            )
        )

    def _events(self, spark: SparkSession) -> DataFrame:
        step = col("step")
        event_ts = col("began") + seconds_interval(step * SECONDS_PER_STAGE)
        delay = (F.pow(self._draw("delay", "session", step), 100) * DAY).cast("bigint")
        return (
            self._sessions(spark)
            .withColumn("step", explode(sequence(lit(0), col("depth") - 1)))
            .withColumns(
                {
                    "event_id": _format_id("E", col("session") * len(STAGES) + step),
                    "event_type": stage_name(step + 1),
                    "event_ts": event_ts,
                    "received_ts": event_ts + seconds_interval(delay),
                }
            )
        )

    def _orders(self, spark: SparkSession) -> DataFrame:
        num_products = max(self.users // USERS_PER_PRODUCT, 20)

        def build_line_item(idx: Column) -> Column:
            product = (
                F.pow(self._draw("product", "session", idx), 3) * num_products
            ).cast("bigint")
            return struct(
                _format_id("L", col("session") * MAX_LINES_PER_ORDER + idx).alias(
                    "item_id"
                ),
                _format_id("P", product).alias("product_id"),
                self._pick(CATEGORIES, "category", product).alias("category"),
                (5 + self._draw("price", product) * 120)
                .cast(MONEY)
                .alias("unit_price"),
                (1 + self._draw("quantity", "session", idx) * 1.3)
                .cast("int")
                .alias("quantity"),
            )

        last_line_idx = (self._draw("lines", "session") * MAX_LINES_PER_ORDER).cast(
            "int"
        )
        subtotal = aggregate(
            "lines",
            lit(0).cast(MONEY),
            lambda acc, item: (acc + item["unit_price"] * item["quantity"]).cast(MONEY),
        )
        has_coupon = self._draw("coupon", "session") < 0.25
        return (
            self._sessions(spark)
            .where(col("depth") == len(STAGES))
            .withColumn(
                "lines", transform(sequence(lit(0), last_line_idx), build_line_item)
            )
            .withColumns(
                {
                    "order_id": _format_id("O", col("session")),
                    "order_ts": col("began") + seconds_interval(col("duration_sec")),
                    "total_amount": subtotal
                    * when(has_coupon, 90).otherwise(100)
                    / 100,
                    "coupon_used": has_coupon.cast("int"),
                    "coupon_code": when(has_coupon, "SAVE10"),
                }
            )
        )

    def _order_items(self, spark: SparkSession) -> DataFrame:
        return self._orders(spark).select("order_id", inline("lines"))

    def _ad_spend(self, spark: SparkSession) -> DataFrame:
        return (
            spark.range(self.days)
            .select(
                "id", posexplode(lit(list(PAID_CHANNELS))).alias("place", "channel")
            )
            .withColumns(
                {
                    "spend_id": col("id") * len(PAID_CHANNELS) + col("place") + 1,
                    "spend_date": date_add(lit(self.start), col("id").cast("int")),
                    "spend_usd": (0.5 + self._draw("spend", "id", "channel"))
                    * self.users
                    / 1000,
                }
            )
        )


def _format_id(prefix: str, number: Column) -> Column:
    return concat(lit(prefix), lpad(number.cast("string"), 15, "0"))
