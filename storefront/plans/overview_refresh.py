"""Incrementally refresh the dashboard's overview page, processing each delivery only once."""

from __future__ import annotations

from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when

from storefront.functions.calendar import to_date
from storefront.functions.numbers import total
from storefront.functions.stages import (
    STAGE_USER_COLUMNS,
    STAGES,
    is_event_type,
    stage_number,
)
from storefront.operators import channels, funnel, revenue
from storefront.operators.facts import ORDER_MEASURES, clean_events, order_measures
from storefront.operators.skew import union_all
from storefront.plans.export import read_exported_cells
from storefront.plans.journal import Journal
from storefront.plans.order_upsert import VersionedOrderTable
from storefront.schema import EVENTS, MONEY, ORDER_REVISIONS, ORDERS, Table
from storefront.session import run_concurrently, new_scratch_dir
from storefront.sources.deliveries import table_deliveries
from storefront.sources.exports import ExportStore
from storefront.sources.key_index import DeduplicationIndex
from storefront.sources.store import StoredTable

SOURCE_TABLES = (EVENTS, ORDERS, ORDER_REVISIONS)

_AUDIENCE_DDL = "per_device boolean, device_type string, event_type string"
_SALES_DDL = (
    f"per_amount boolean, day date, channel string, total_amount {MONEY}, orders bigint, "
    "priced_orders bigint, revenue decimal(30,2), coupon_used bigint, coupon_known bigint"
)


class IncrementalOverview:
    """Six exports built from two small aggregate tables that are updated with each delivery.

    ``audience`` counts distinct users per funnel stage, overall and per device, deduplicated by
    the ``reached`` index. ``sales`` aggregates active orders; a revision subtracts the old version
    of an order and adds the new one. Orders are also counted per amount, because min and max
    can't be maintained by subtraction.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.reached = DeduplicationIndex(
            spark, f"{output_dir}/reached", f"user_id string, {_AUDIENCE_DDL}"
        )
        self.audience = StoredTable(
            spark, f"{output_dir}/audience", f"{_AUDIENCE_DDL}, users bigint"
        )
        self.book = VersionedOrderTable(spark, output_dir)
        self.sales = StoredTable(spark, f"{output_dir}/sales", _SALES_DDL)
        self.exports = ExportStore(spark, f"{output_dir}/exports")
        self._published = Journal(spark, f"{output_dir}/published")

    def take(self, table: Table, name: str, df: DataFrame) -> None:
        """Apply a delivery of events, orders or revisions. Idempotent and order-independent."""
        label = f"{table.name}-{name}"
        if table is EVENTS:
            self._count_users(df, label)
            return
        self._settle_sales()
        if not self.book.versions.has(label):
            (self.book.open_with if table is ORDERS else self.book.apply)(df, label)
            self._settle_sales()

    def publish(self) -> None:
        """Write the exports unless they already reflect the current aggregates."""
        latest_batches = [table.batches()[-1:] for table in (self.audience, self.sales)]
        version = "-".join(
            str(batches[0].number if batches else 0) for batches in latest_batches
        )
        self._published.once(version, self._write_exports)

    def reports(self) -> dict[str, DataFrame]:
        audience = self.audience.read()
        sales = self.sales.read()
        overall = audience.where("not per_device")
        by_device = audience.where("per_device")
        by_day = sales.where("not per_amount")
        by_amount = sales.where("per_amount")
        user_counts = [
            total(when(is_event_type(stage), col("users"))).alias(
                STAGE_USER_COLUMNS[stage]
            )
            for stage in funnel.CONVERSION_STAGES
        ]
        stage_counts = overall.dropna(subset="event_type").select(
            stage_number().alias("position"), col("event_type").alias("stage"), "users"
        )
        device_counts = by_device.groupBy("device_type").agg(*user_counts)
        return {
            "result_funnel": funnel.compute_funnel(stage_counts),
            "result_cart_abandonment": funnel.compute_cart_abandonment(
                overall.agg(*user_counts)
            ),
            "result_funnel_device": funnel.compute_conversion_rates(
                device_counts, "device_type"
            ),
            "result_revenue_summary": revenue.compute_revenue_summary(by_amount),
            "result_channel_revenue": channels.compute_revenue_share(by_day),
            "result_weekly_trend": revenue.compute_weekly_revenue(by_day),
        }

    def _write_exports(self) -> None:
        reports = self.reports().items()
        run_concurrently(
            self.exports.spark, lambda item: self.exports.write(*item), reports
        )

    def _count_users(self, events: DataFrame, label: str) -> None:
        if self.audience.has(label):
            return
        stage = when(col("event_type").isin(*STAGES), col("event_type"))
        user_stages = (
            clean_events(events)
            .select("user_id", "device_type", stage.alias("event_type"))
            .withColumn("per_device", explode(lit([False, True])))
            .withColumn("device_type", when(col("per_device"), col("device_type")))
        )
        deltas = self.reached.add(user_stages, label).withColumn(
            "users", col("user_id").isNotNull().cast("bigint")
        )
        grouped = union_all([self.audience.read(), deltas]).groupBy(
            self.audience.schema.names[:-1]
        )
        self.audience.replace(grouped.agg(F.sum("users").alias("users")), label=label)

    def _settle_sales(self) -> None:
        """Apply the order table's latest delivery to the sales totals, unless already applied."""
        deliveries = [
            batch for batch in self.book.versions.batches()[-1:] if batch.is_append
        ]
        if not deliveries or self.sales.has(deliveries[0].label):
            return
        before_df, after_df = self.book.last_change()
        sums = {
            name: F.sum(name)
            for name in (*ORDER_MEASURES, "coupon_used", "coupon_known")
        }
        # A sum over no values must be null, including when its last value was just retracted.
        for name, count_col in (
            ("revenue", "priced_orders"),
            ("coupon_used", "coupon_known"),
        ):
            sums[name] = when(sums[count_col] > 0, sums[name])
        totals = (
            union_all(
                [
                    self.sales.read(),
                    _compute_sales_deltas(before_df, -1),
                    _compute_sales_deltas(after_df, 1),
                ]
            )
            .groupBy("per_amount", "day", "channel", "total_amount")
            .agg(*(expr.alias(name) for name, expr in sums.items()))
            .where(col("orders") > 0)
        )
        self.sales.replace(totals, label=deliveries[0].label)


def _compute_sales_deltas(orders: DataFrame, sign: int) -> DataFrame:
    """Return the orders' signed deltas to the sales totals, by day and channel and by amount."""
    per_amount = col("per_amount")
    factor = lit(sign).cast("bigint")
    return (
        order_measures(orders, "order_ts", "channel", "coupon_used")
        .withColumn("per_amount", explode(lit([False, True])))
        .select(
            per_amount,
            when(~per_amount, to_date("order_ts")).alias("day"),
            when(~per_amount, col("channel")).alias("channel"),
            when(per_amount, col("total_amount")).alias("total_amount"),
            *(
                (col(name) * factor).alias(name)
                for name in (*ORDER_MEASURES, "coupon_used")
            ),
            when(col("coupon_used").isNotNull(), sign).alias("coupon_known"),
        )
    )


def run_overview_incremental_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the overview's six exports after each delivery of events, orders and revisions."""
    overview = IncrementalOverview(
        spark, output_dir or new_scratch_dir(spark, "overview")
    )
    feeds = (
        table_deliveries(spark, data_dir, table).items() for table in SOURCE_TABLES
    )
    for deliveries in zip_longest(*feeds):
        for table, delivery in zip(SOURCE_TABLES, deliveries):
            if delivery:
                overview.take(table, *delivery)
        overview.publish()
    # Ensure the exports exist even if there were no deliveries.
    overview.publish()
    schemas = {name: report.schema for name, report in overview.reports().items()}
    return read_exported_cells([overview.exports], schemas).drop("folder")
