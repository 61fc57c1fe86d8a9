"""Helpers that restore a job's stores and folders from a snapshot."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pricewright.models.registry import Registry
from pricewright.operators.bars import get_latest_bars
from pricewright.plans.bulletin_load import BulletinLoad
from pricewright.plans.tables import FILE_LEDGER, WHOLESALE_PRICES, import_existing_rows
from pricewright.plans.trend_training import train_candidate
from pricewright.session import Scratch, new_workspace_path, run_concurrently
from pricewright.sources.inputs import load
from pricewright.sources.landing import Folder
from pricewright.sources.store import Store, TableSpec


def load_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each bar in the snapshot."""
    return get_latest_bars(load(spark, data_dir, "bars"))


def create_store(spark: SparkSession) -> Store:
    return Store(spark, new_workspace_path(spark))


def restore_store(spark: SparkSession, data_dir: str, *tables: TableSpec) -> Store:
    """Create a store with the given tables restored from the snapshot."""
    store = create_store(spark)
    import_existing_rows(
        store, {spec: load(spark, data_dir, spec.name) for spec in tables}
    )
    return store


def restore_landing(spark: SparkSession, data_dir: str) -> Folder:
    """Create a landing folder populated with the snapshot's files."""
    landing = Folder.at(spark, new_workspace_path(spark))
    landing.write(load(spark, data_dir, "landing_files"))
    return landing


def restore_bulletin_job(
    spark: SparkSession, data_dir: str, *extra_tables: TableSpec
) -> BulletinLoad:
    """Create a bulletin load job with a restored store and landing folder and an empty archive."""
    store, landing = run_concurrently(
        spark,
        [
            partial(
                restore_store,
                spark,
                data_dir,
                WHOLESALE_PRICES,
                FILE_LEDGER,
                *extra_tables
            ),
            partial(restore_landing, spark, data_dir),
        ],
    )
    return BulletinLoad(store, landing, Folder.at(spark, new_workspace_path(spark)))


def create_registry_with_candidate(train_df: DataFrame) -> Registry:
    """Create a registry in a new store with a single candidate trained on ``train_df``."""
    registry = Registry(create_store(train_df.sparkSession))
    with Scratch(train_df.sparkSession) as scratch:
        train_candidate(registry, scratch.keep(train_df))
    return registry
