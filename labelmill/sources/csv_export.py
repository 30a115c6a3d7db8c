"""Write standard CSV that other tools can read losslessly, and read those exports back.

An export is a folder of part files, each with a header. Null and the empty string are both
written as an empty field; every other value round-trips unchanged.
"""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from labelmill.bounded import create_empty_df
from labelmill.functions.expressions import JSON_OPTIONS, column_named
from labelmill.names import SPLIT
from labelmill.sources.datasets import (
    SPLIT_PARTITION_COL,
    publish_splits,
    split_partition_value,
)
from labelmill.sources.outputs import replacing, staging_folder
from labelmill.sources.paths import exists, split_path

logger = logging.getLogger(__name__)

# Multiline CSV is read fastest with one task per file, so keep the files small.
RECORDS_PER_FILE = 200_000

_CSV_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n", "encoding": "UTF-8"}
_QUARANTINE_PARTITION = "diverted"


class QuarantineSpec(NamedTuple):
    """Quarantine rule: where the ``row`` struct is not null, it is passed to ``keep`` and the row is not exported."""

    row: Column
    keep: Callable[[DataFrame], object]


def write_csv(df: DataFrame, path: str) -> int:
    """Overwrite ``path`` with a CSV export of ``df``, creating missing folders, and return the row count."""
    observation = Observation()
    with replacing(df.sparkSession, path) as staged_path:
        _write_csv(
            df.observe(observation, F.count("*").alias("n_rows")),
            _columns_by_name(df),
            staged_path,
        )
    n_rows = observation.get.get("n_rows", 0)
    logger.info("Wrote %d rows to %s", n_rows, path)
    return n_rows


def read_export(
    spark: SparkSession, path: str | list[str], schema: StructType | str
) -> DataFrame:
    """Read an export with the given schema. Only empty fields are null; values such as NA stay text."""
    # With the default charToEscapeQuoteEscaping, the parser drops NUL characters in quoted fields.
    options = {
        **_CSV_OPTIONS,
        "multiLine": True,
        "mode": "FAILFAST",
        "charToEscapeQuoteEscaping": '"',
    }
    return spark.read.options(**options).csv(path, schema)


def write_splits(
    df: DataFrame,
    get_split_path: Callable[[str], str],
    splits: Sequence[str] = (),
    columns: Mapping[str, Column] | None = None,
    quarantine: QuarantineSpec | None = None,
) -> list[str]:
    """Export each split to ``get_split_path(split)`` in one pass over ``df``, and return the splits written.

    Splits listed in ``splits`` are exported even if empty. ``columns`` maps header names to values
    and defaults to all columns except the split. All paths must be on the same file system.
    """
    spark = df.sparkSession
    columns = dict(columns or _columns_by_name(df.drop(SPLIT)))
    partition_value = split_partition_value()
    empty_columns = dict.fromkeys(columns, F.lit(""))
    if quarantine:
        # Write quarantined rows as JSON to a separate partition to avoid a second pass.
        is_quarantined = quarantine.row.isNotNull()
        payload_col = next(iter(columns))
        row_json = F.to_json(quarantine.row, JSON_OPTIONS)
        partition_value = F.when(is_quarantined, _QUARANTINE_PARTITION).otherwise(
            partition_value
        )
        columns[payload_col] = F.when(is_quarantined, row_json).otherwise(
            columns[payload_col].cast("string")
        )
    with staging_folder(
        spark, get_split_path(splits[0] if splits else "")
    ) as staging_root:
        staged_path = f"{staging_root}/splits"
        _write_csv(df, columns, staged_path, partition_value)
        if quarantine:
            quarantine.keep(
                _read_quarantined_rows(
                    spark,
                    staged_path,
                    len(columns),
                    df.select(quarantine.row).schema[0].dataType,
                )
            )
        return publish_splits(
            spark,
            staged_path,
            get_split_path,
            splits,
            lambda path: _write_csv(spark.range(0), empty_columns, path),
        )


def read_exported_splits(
    spark: SparkSession,
    folder: str,
    splits: Sequence[str],
    schema: str,
    suffix: str = ".csv",
) -> DataFrame:
    """Read the exports ``<folder>/<split><suffix>`` in one scan, with ``split`` as the first column."""
    if not splits:
        return create_empty_df(spark, f"{SPLIT} string, {schema}")
    df = read_export(
        spark, [split_path(folder, split, suffix) for split in splits], schema
    )
    folder_name = F.split_part("_metadata.file_path", F.lit("/"), F.lit(-2))
    # Decode twice: the name was percent-encoded once for the folder and again for the URI.
    for _ in range(2):
        folder_name = F.url_decode(F.replace(folder_name, F.lit("+"), F.lit("%2B")))
    return df.select(
        F.left(folder_name, F.length(folder_name) - len(suffix)).alias(SPLIT), "*"
    )


def _columns_by_name(df: DataFrame) -> dict[str, Column]:
    return {name: column_named(name) for name in df.columns}


def _write_csv(
    df: DataFrame,
    columns: Mapping[str, Column],
    path: str,
    partition_value: Column | None = None,
) -> None:
    # Quote empty values in single-column output, since readers skip blank lines.
    is_single_column = len(columns) == 1
    if is_single_column:
        columns = {
            name: F.coalesce(value.cast("string"), F.lit(""))
            for name, value in columns.items()
        }
    partition_cols = (
        {} if partition_value is None else {SPLIT_PARTITION_COL: partition_value}
    )
    writer = df.select(
        *[value.alias(name) for name, value in {**columns, **partition_cols}.items()]
    ).write.options(
        **_CSV_OPTIONS,
        emptyValue='""' if is_single_column else "",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=RECORDS_PER_FILE,
    )
    with _case_sensitive_if_needed(df.sparkSession, list(columns)):
        writer.partitionBy(*partition_cols).csv(path)


@contextmanager
def _case_sensitive_if_needed(
    spark: SparkSession, names: Sequence[str]
) -> Iterator[None]:
    """Temporarily enable case sensitivity if needed to write columns such as ``text`` and ``Text`` together."""
    conf_key = "spark.sql.caseSensitive"
    if len({name.lower() for name in names}) == len(names):
        yield
        return
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, True)
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


def _read_quarantined_rows(
    spark: SparkSession, staged_path: str, n_columns: int, row_type: StructType
) -> DataFrame:
    path = f"{staged_path}/{SPLIT_PARTITION_COL}={_QUARANTINE_PARTITION}"
    schema = ", ".join(f"c{i} string" for i in range(n_columns))
    serialized_df = (
        read_export(spark, path, schema)
        if exists(spark, path)
        else create_empty_df(spark, schema)
    )
    return serialized_df.select(
        F.inline(F.array(F.from_json("c0", row_type, JSON_OPTIONS)))
    )
