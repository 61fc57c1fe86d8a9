"""A feature table that is updated incrementally from new, late-arriving and corrected bars."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from pricewright.functions.smoothing import DEFAULT_PERIODS
from pricewright.operators.bars import get_latest_bars
from pricewright.operators.features import (
    FEATURE_ROW_COLUMNS,
    compute_incremental_indicators,
    is_feature_row,
    get_last_n_bars,
)
from pricewright.schemas import BAR_KEY, INPUT_SCHEMAS
from pricewright.session import Scratch
from pricewright.sources.store import Partitioning, Store, Table, TableSpec

INDICATOR_SCHEMA = (
    f"{INPUT_SCHEMAS['bars']}, sma_10 double, sma_30 double, rsi double, "
    "position bigint, avg_gain double, avg_loss double"
)

# A correction rewrites subsequent months only in its own symbol's bucket.
SYMBOL_BUCKETS = 8

# Stores every bar, even those with no feature row, with the state needed for incremental updates.
BAR_INDICATORS = TableSpec(
    "bar_indicators",
    f"{INDICATOR_SCHEMA}, target int",
    Partitioning.by_month_of_time("open_time").in_buckets("symbol", SYMBOL_BUCKETS),
)

# Bars to read before a change: the warm-up plus one, because the latest of them is relabelled.
_LOOKBACK_BARS = DEFAULT_PERIODS.warm_up + 1
_NEARBY_PARTITIONS = 2


def update_features(store: Store, bar_versions: DataFrame) -> None:
    """Merge newly received bar versions into the store's feature table."""
    update_indicators(store.table(BAR_INDICATORS), bar_versions)


def update_indicators(
    table: Table,
    bar_versions: DataFrame,
    add_columns: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> None:
    """Merge bar versions into an indicator table; ``add_columns`` supplies its other columns.

    Each symbol is recomputed only from its earliest changed bar onwards, seeded with the averages
    stored on the preceding bars. Other symbols are not recomputed, other buckets are not read,
    and earlier partitions are not rewritten. The merge is idempotent, and versions may arrive in
    any order.
    """
    # Materialize the latest bars, because `compute_incremental_indicators` scans them three times.
    with Scratch(bar_versions.sparkSession) as scratch:
        if table.is_empty():
            bars = scratch.keep(get_latest_bars(bar_versions))
            table.rewrite(
                add_columns(compute_incremental_indicators(table.read(), bars))
            )
            return
        min_open_times = bar_versions.groupBy("symbol").agg(
            F.min("open_time").alias("open_time")
        )
        min_open_times, changed_partitions = table.stage(min_open_times, scratch)
        if not changed_partitions:
            return
        changes = min_open_times.withColumnRenamed("open_time", "changed_from")
        _, affected_partitions = table.split_at(changed_partitions)
        affected_bars = table.read(affected_partitions).join(changes, "symbol")
        affected_bars = affected_bars.filter("open_time >= changed_from").select(
            *bar_versions.columns
        )
        bars = scratch.keep(
            get_latest_bars(affected_bars.union(bar_versions))
        ).withColumn("age", lit(0))
        recomputed = compute_incremental_indicators(
            _read_lookback_bars(table, changes, changed_partitions, scratch), bars
        )
        table.upsert(add_columns(recomputed.filter("age = 0")), BAR_KEY)


def read_features(store: Store) -> DataFrame:
    """Read the stored feature rows with their ``target``."""
    return (
        store.read(BAR_INDICATORS)
        .filter(is_feature_row())
        .select(*FEATURE_ROW_COLUMNS, "target")
    )


def _read_lookback_bars(
    table: Table, changes: DataFrame, changed_partitions: list[int], scratch: Scratch
) -> DataFrame:
    """Read the stored bars immediately before each symbol's first change, with their ``age``.

    These are usually in the partitions adjacent to the change. Older partitions are searched only
    for inactive or new symbols, and only by key.
    """

    def get_bars_before_change(bars: DataFrame, symbols: DataFrame) -> DataFrame:
        return get_last_n_bars(
            bars.join(symbols, "symbol").filter("open_time < changed_from"),
            _LOOKBACK_BARS,
        )

    older_partitions, nearby_partitions = table.split_at(
        changed_partitions, _NEARBY_PARTITIONS
    )
    nearby_bars = scratch.keep(
        get_bars_before_change(table.read(nearby_partitions), changes).drop(
            "changed_from"
        )
    )
    complete_symbols = nearby_bars.filter(f"age = {_LOOKBACK_BARS - 1} OR position = 0")
    incomplete_symbols = changes.join(complete_symbols, "symbol", "left_anti")
    if not older_partitions or incomplete_symbols.isEmpty():
        return nearby_bars
    keys = get_bars_before_change(
        table.read(older_partitions).select(*BAR_KEY, "position"), incomplete_symbols
    )
    keys, partitions = table.stage(keys.select(*BAR_KEY), scratch)
    older_bars = table.read(partitions).join(keys, list(BAR_KEY), "left_semi")
    return get_last_n_bars(
        nearby_bars.drop("age").unionByName(older_bars), _LOOKBACK_BARS
    )
