"""Full and incremental refresh of the bar history from the exchange's kline pages."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, lit, max_by, struct

from pricewright.functions.numbers import nan_to_null
from pricewright.operators.bars import get_latest_bars
from pricewright.schemas import BAR_SCHEMA, BAR_COLUMNS, BAR_KEY, BAR_VALUES
from pricewright.session import Scratch
from pricewright.sources.exchange import write_bars_csv
from pricewright.sources.klines import FETCH_ORDER, HISTORY_START, extract_latest_bars
from pricewright.sources.store import Partitioning, Store, TableSpec

log = logging.getLogger(__name__)

# Each bar records its source page, if any, and whether it came from a historical load.
BAR_HISTORY = TableSpec(
    "bar_history",
    f"{BAR_SCHEMA}, fetched_at timestamp, page_id bigint, was_loaded boolean",
    Partitioning.by_month_of_time("open_time"),
)


def refresh_bars(
    pages: DataFrame,
    output_dir: str,
    start: datetime = HISTORY_START,
    symbols: Sequence[str] | None = None,
) -> int:
    """Overwrite a CSV folder with the latest version of each fetched bar; return the row count."""
    row_count = write_bars_csv(extract_latest_bars(pages, start, symbols), output_dir)
    log.info("Wrote %d bars to %s.", row_count, output_dir)
    return row_count


def load_history(store: Store, bar_versions: DataFrame) -> None:
    """Backfill the bar table from downloaded bars, leaving existing bars unchanged."""
    bars = get_latest_bars(bar_versions).withColumns(
        {name: nan_to_null(name) for name in BAR_VALUES}
    )
    history = bars.selectExpr(
        "*", "NULL AS fetched_at", "NULL AS page_id", "true AS was_loaded"
    )
    store.table(BAR_HISTORY).insert_absent(history, BAR_KEY)


def merge_pages(
    store: Store, pages: DataFrame, start: datetime = HISTORY_START
) -> None:
    """Upsert the bars from ``pages`` into the bar table, rewriting only the affected months.

    A fetched bar replaces one from a historical load or an earlier fetch, so the merge is
    idempotent and pages may arrive in any order.
    """
    table = store.table(BAR_HISTORY)
    with Scratch(store.spark) as scratch:
        fetched_bars, months = table.stage(extract_latest_bars(pages, start), scratch)
        if not months:
            return
        merged = (
            table.read(months)
            .unionByName(fetched_bars.withColumn("was_loaded", lit(False)))
            .groupBy(*BAR_KEY)
            .agg(
                max_by(struct(*BAR_VALUES, *FETCH_ORDER), struct(*FETCH_ORDER)).alias(
                    "bar"
                ),
                bool_or("was_loaded").alias("was_loaded"),
            )
        )
        table.rewrite(merged.select("*", "bar.*"))


def read_bar_history(store: Store) -> DataFrame:
    """Read the bar table, with each bar's ``origin``: kept, replaced by a page or added by one."""
    origin_expr = "if(page_id IS NULL, 'kept', if(was_loaded, 'replaced', 'added'))"
    return store.read(BAR_HISTORY).selectExpr(*BAR_COLUMNS, f"{origin_expr} AS origin")
