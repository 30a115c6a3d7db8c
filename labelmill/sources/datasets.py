"""Read and write datasets stored as one location per split, or as one Parquet table partitioned by split."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.names import SPLIT
from labelmill.runtime import map_concurrently
from labelmill.sources.outputs import (
    publish,
    replacing,
    require_replaceable,
    staging_folder,
)
from labelmill.sources.paths import list_folder, partition_path

SPLIT_PARTITION_COL = "labelmill_split"
# Prepended to split names so that Spark never treats one as null or as a reserved value.
_PARTITION_VALUE_PREFIX = "of-"

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FILES_PER_TASK = 8


def read_splits(
    spark: SparkSession,
    locations: Mapping[str, str],
    schema: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Read one location per split into a single DataFrame with a ``split`` column.

    Filtering on that column prunes the scans of the other locations.
    """
    split_dfs = [
        spark.read.load(path, file_format, schema).withColumn(SPLIT, F.lit(split))
        for split, path in locations.items()
    ]
    return reduce(DataFrame.unionByName, split_dfs)


def store(df: DataFrame, path: str, *partition_cols: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and return the stored rows."""
    with replacing(df.sparkSession, path) as staged_path, _concurrent_output_writers(
        df.sparkSession, partition_cols
    ):
        df.write.parquet(staged_path, partitionBy=list(partition_cols))
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


@contextmanager
def _concurrent_output_writers(
    spark: SparkSession, partition_cols: Sequence[str]
) -> Iterator[None]:
    """Let each task keep one file open per partition instead of buffering and sorting its rows.

    Spark falls back to sorting the remaining rows once a task reaches ``OPEN_FILES_PER_TASK`` partitions.
    A value already set by the caller is not overridden.
    """
    if not partition_cols or spark.conf.get(OPEN_FILES_SETTING, None) is not None:
        yield
        return
    spark.conf.set(OPEN_FILES_SETTING, OPEN_FILES_PER_TASK)
    try:
        yield
    finally:
        spark.conf.unset(OPEN_FILES_SETTING)


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write the tables concurrently to ``<folder>/<name>`` and return the stored tables by name."""
    spark = next(iter(tables.values())).sparkSession
    stored_dfs = map_concurrently(
        spark, lambda name: store(tables[name], f"{folder}/{name}"), tables
    )
    return dict(zip(tables, stored_dfs))


def store_splits(
    df: DataFrame, get_split_path: Callable[[str], str], splits: Sequence[str]
) -> None:
    """Write each of ``splits``, even if empty, as a separate Parquet table in one pass."""
    spark = df.sparkSession
    with staging_folder(spark, get_split_path(splits[0])) as staging_root:
        df.withColumn(SPLIT_PARTITION_COL, split_partition_value()).write.parquet(
            f"{staging_root}/splits", partitionBy=SPLIT_PARTITION_COL
        )
        publish_splits(
            spark,
            f"{staging_root}/splits",
            get_split_path,
            splits,
            df.limit(0).write.parquet,
        )


def split_partition_value() -> Column:
    """Return the ``SPLIT_PARTITION_COL`` value that ``publish_splits`` expects for staged partitions."""
    return F.concat_ws("", F.lit(_PARTITION_VALUE_PREFIX), SPLIT)


def publish_splits(
    spark: SparkSession,
    staged_path: str,
    get_split_path: Callable[[str], str],
    splits: Sequence[str],
    write_empty: Callable[[str], None],
) -> list[str]:
    """Publish each split's staged partition to its own path and return the split names.

    ``write_empty`` creates the folder for each of ``splits`` that has no rows.
    """
    prefix = f"{SPLIT_PARTITION_COL}={_PARTITION_VALUE_PREFIX}"
    staged_splits = {
        unquote(name.removeprefix(prefix))
        for name in list_folder(spark, staged_path)
        if name.startswith(prefix)
    }
    folders = {
        split: partition_path(
            staged_path, SPLIT_PARTITION_COL, _PARTITION_VALUE_PREFIX + split
        )
        for split in (*staged_splits, *splits)
    }
    for split, folder in folders.items():
        require_replaceable(spark, get_split_path(split))
        if split not in staged_splits:
            write_empty(folder)
    for split, folder in folders.items():
        publish(spark, folder, get_split_path(split))
    return sorted(folders)


def replace_split(df: DataFrame, path: str, split: str) -> None:
    """Overwrite one split's partition with ``df``, leaving the other partitions unchanged.

    Dynamic partition overwrite would keep the old rows when ``df`` is empty, so this writes
    directly to the partition folder instead.
    """
    store(df.drop(SPLIT), partition_path(path, SPLIT, split))
