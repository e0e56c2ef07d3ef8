"""Export the result sets used by the dashboard."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import cache
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    element_at,
    inline,
    lit,
    split,
    struct,
    when,
)
from pyspark.sql.types import NumericType, StructField, StructType

from storefront.operators import (
    buyers,
    catalog,
    channels,
    cohorts,
    engagement,
    funnel,
    revenue,
)
from storefront.operators.skew import union_all
from storefront.operators.spellings import with_canonical_spellings
from storefront.plans.journal import Journal
from storefront.schema import AD_SPEND, EVENTS, ORDER_ITEMS, ORDERS
from storefront.session import checkpoint_to_table, run_concurrently, new_scratch_dir
from storefront.sources.exports import ExportStore, read_exports
from storefront.sources.shop import Shop, open_shop


class ExportInputs(Shop):
    """The shop tables plus intermediate aggregates shared by several exports."""

    def __init__(self, shop: Shop) -> None:
        super().__init__(shop.read, shop.before)
        self.stages = _compute_once(lambda: funnel.users_per_stage(shop.events))
        self.months = _compute_once(lambda: engagement.monthly_visits(shop.events))
        self.retention = _compute_once(
            lambda: cohorts.weekly_retention(shop.events, shop.earlier_events)
        )


def _compute_once(build_df: Callable[[], DataFrame]) -> Callable[[], DataFrame]:
    """Return a reader that materializes the DataFrame on first use, blocking concurrent callers."""
    get_checkpoint = cache(lambda: checkpoint_to_table(build_df()))
    lock = Lock()

    def read() -> DataFrame:
        with lock:
            return get_checkpoint()

    return read


Analysis = Callable[[ExportInputs], DataFrame]

EXPORTED_TABLES = (EVENTS, ORDERS, AD_SPEND, ORDER_ITEMS)

# Exports per section, keyed by the names the dashboard expects.
SECTIONS: dict[str, dict[str, Analysis]] = {
    "funnel": {
        "result_funnel": lambda shop: funnel.compute_funnel(shop.stages()),
        "result_cart_abandonment": lambda shop: funnel.compute_cart_abandonment(
            shop.stages().agg(*funnel.stage_totals())
        ),
        "result_funnel_device": lambda shop: funnel.funnel_by(
            shop.events, "device_type"
        ),
    },
    "growth": {
        "result_revenue_summary": lambda shop: revenue.revenue_summary(shop.orders),
        "result_mau": lambda shop: engagement.compute_monthly_active_users(
            shop.months()
        ),
        "result_dau_mau": lambda shop: engagement.compute_stickiness(shop.months()),
        "result_arpu": lambda shop: revenue.monthly_arpu(shop.orders),
    },
    "retention": {
        "result_cohort_wide": lambda shop: cohorts.retention_heatmap(shop.retention()),
        "result_cohort_long": lambda shop: cohorts.sort_retention_for_chart(
            shop.retention()
        ),
    },
    "channels": {
        "result_channels": lambda shop: channels.channel_performance(
            shop.events, shop.orders, shop.ad_spend
        ),
        "result_channel_revenue": lambda shop: channels.channel_revenue_share(
            shop.orders
        ),
    },
    "products": {
        "result_categories": lambda shop: catalog.category_performance(
            shop.order_items
        ),
        "result_top_10_products": lambda shop: catalog.top_products(shop.order_items),
    },
    "customers": {
        "result_buyer_segments": lambda shop: buyers.buyer_segments(shop.orders),
        "result_weekly_trend": lambda shop: revenue.weekly_revenue(shop.orders),
    },
}

ANALYSES = {
    name: analysis
    for section in SECTIONS.values()
    for name, analysis in section.items()
}

# Unique key columns of each export. Exports not listed here have a single row.
EXPORT_KEYS = {
    "result_funnel": ("stage",),
    "result_funnel_device": ("device_type",),
    "result_mau": ("year_month",),
    "result_dau_mau": ("month",),
    "result_arpu": ("year_month",),
    "result_cohort_wide": ("cohort_month",),
    "result_cohort_long": ("cohort_month", "week_number"),
    "result_channels": ("channel",),
    "result_channel_revenue": ("channel",),
    "result_categories": ("category",),
    "result_top_10_products": ("product_id", "category"),
    "result_buyer_segments": ("buyer_segment",),
    "result_weekly_trend": ("year", "week_num"),
}

CELLS_DDL = (
    "export_name string, key_1 string, key_2 string, column_name string, number_value double, "
    "text_value string"
)


def write_analyses(
    shop: Shop,
    exports: ExportStore,
    sections: Iterable[str] = SECTIONS,
    done: Journal | None = None,
) -> dict[str, StructType]:
    """Write the sections' exports not yet recorded in ``done``, and return their schemas.

    Each analysis cleans its input labels before any other processing.
    """
    inputs, schemas = ExportInputs(shop), {}

    def write_export(name: str) -> None:
        report = ANALYSES[name](inputs)
        exports.write(name, report)
        schemas[name] = report.schema

    names = [name for section in sections for name in SECTIONS[section]]
    job = (lambda name: done.once(name, write_export, name)) if done else write_export
    run_concurrently(exports.spark, job, names)
    return {name: schemas[name] for name in names if name in schemas}


def export_analyses(
    shop: Shop, exports: ExportStore, section: str | None = None
) -> DataFrame:
    """Write all exports or one section's, then read back each one's header and row count."""

    def describe_export(name: str) -> DataFrame:
        export_df = exports.read(name)
        return export_df.agg(
            lit(name).alias("export_name"),
            lit(",".join(export_df.columns)).alias("header"),
            count("*").alias("row_count"),
        )

    schemas = write_analyses(shop, exports, _resolve_sections(section))
    return union_all(run_concurrently(exports.spark, describe_export, schemas))


def read_exported_cells(
    stores: Sequence[ExportStore], schemas: Mapping[str, StructType]
) -> DataFrame:
    """Read and unpivot the exports to one row per non-key cell: ``folder`` plus ``CELLS_DDL``."""

    def build_cell(field: StructField) -> Column:
        value = col(field.name)
        is_numeric = lit(isinstance(field.dataType, NumericType))
        return struct(
            lit(field.name).alias("column_name"),
            when(is_numeric, value.cast("string").cast("double")).alias("number_value"),
            when(~is_numeric, value.cast("string")).alias("text_value"),
        )

    def unpivot_export(name: str) -> DataFrame:
        paths = [store.path_of(name) for store in stores]
        key_cols = EXPORT_KEYS.get(name, ())
        key_1, key_2, *_ = *map(col, key_cols), lit(None), lit(None)
        return read_exports(stores[0].spark, paths, schemas[name]).select(
            element_at(split("_metadata.file_path", "/"), -2).alias("folder"),
            lit(name).alias("export_name"),
            key_1.cast("string").alias("key_1"),
            key_2.cast("string").alias("key_2"),
            inline(
                array(
                    *(
                        build_cell(field)
                        for field in schemas[name]
                        if field.name not in key_cols
                    )
                )
            ),
        )

    return union_all(map(unpivot_export, schemas))


def _resolve_sections(section: str | None) -> list[str]:
    if section is not None and section not in SECTIONS:
        raise ValueError(
            f"Unknown section {section!r}; choose from {', '.join(SECTIONS)}."
        )
    return [section] if section else list(SECTIONS)


def run_analysis_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    section: str | None = None,
) -> DataFrame:
    """Write the dashboard's fifteen result sets, or one section of them, as CSV."""
    exports = ExportStore(spark, output_dir or new_scratch_dir(spark, "exports"))
    return export_analyses(open_shop(spark, data_dir), exports, section)


def run_case_blind_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    section: str | None = None,
) -> DataFrame:
    """Write the dashboard's exports using case- and accent-insensitive label matching."""
    exports = ExportStore(spark, output_dir or new_scratch_dir(spark, "exports"))
    shop = with_canonical_spellings(open_shop(spark, data_dir), EXPORTED_TABLES)
    return read_exported_cells(
        [exports], write_analyses(shop, exports, _resolve_sections(section))
    ).drop("folder")


def run_cohort_unpivot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the retention heatmap, and read it back as one typed row per cohort and week."""
    exports = ExportStore(spark, output_dir or new_scratch_dir(spark, "exports"))
    shop = open_shop(spark, data_dir)
    heatmap = cohorts.cohort_retention_wide(shop.events, shop.earlier_events)
    exports.write("result_cohort_wide", heatmap)
    return cohorts.unpivot_retention(exports.read("result_cohort_wide", heatmap.schema))
