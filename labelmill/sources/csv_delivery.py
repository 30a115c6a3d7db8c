"""Read CSV files using each file's own header, and track records that cannot be loaded.

Files can be stored in one location per split, or packed into a table with one whole file per row,
which avoids the overhead of millions of small files. Both produce a DataFrame of *records*:

==========  ===================================================================================
file_id     the file's id or path
split       the split that the file belongs to
position    sort key for the records within a file
is_header   true on exactly one row per file, even for an empty file
header      the file's column names
record      the raw record
fields      the record's unquoted fields
problem     null, ``no_text_column`` on all rows of such a file, or ``too_many_fields``
==========  ===================================================================================
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from labelmill.bounded import create_local_df
from labelmill.functions import csv_syntax
from labelmill.functions.expressions import column_named, evaluate_once
from labelmill.names import LABEL, SPLIT, TEXT
from labelmill.sources.csv_blocks import read_blocks
from labelmill.sources.paths import literally
from labelmill.sources.tables import file_stream_reader

NO_TEXT_COLUMN = "no_text_column"
TOO_MANY_FIELDS = "too_many_fields"
WHOLE_FILE_BYTES = 64 * 1024 * 1024
FILES_PER_BATCH = 10_000
QUARANTINE_COLUMNS = (
    "file_id",
    SPLIT,
    "position",
    "is_header",
    "problem",
    "header",
    "record",
)

Locations = Mapping[str, str | list[str]]

_FILE = ["file_id", SPLIT]
_FILE_STATUS = "path string, modificationTime timestamp, length long, content binary"


class CsvDataset(NamedTuple):
    """Parsed CSV ``records`` and per-file ``headers`` (``file_id``, ``split`` and ``header``)."""

    headers: DataFrame
    records: DataFrame


def parse_csv_table(files: DataFrame) -> CsvDataset:
    """Parse a DataFrame with one CSV file per row: ``file_id``, ``split`` and ``csv_text``."""
    content = csv_syntax.strip_bom(F.col("csv_text"))
    with_header = files.withColumn(
        "header",
        csv_syntax.parse_column_names(csv_syntax.extract_header_record(content)),
    )
    records = with_header.select(
        *_FILE,
        "header",
        F.posexplode_outer(csv_syntax.split_records(content)).alias(
            "position", "record"
        ),
    )
    position = F.col("position").cast("long")
    records = records.withColumns(
        {"position": position, "is_header": F.coalesce(position, F.lit(0)) == 0}
    )
    return CsvDataset(with_header.select(*_FILE, "header"), _split_fields(records))


def open_csv_dataset(spark: SparkSession, locations: Locations) -> CsvDataset:
    """Parse the files, folders or glob patterns given for each split.

    Files larger than ``WHOLE_FILE_BYTES`` are split across tasks, which does not affect their records.
    """
    file_size = F.col("_metadata.file_size")
    small_files = _scan_locations(
        spark, locations, file_size <= WHOLE_FILE_BYTES, wholetext=True
    ).drop("block")
    file_counts = _list_nonempty_files(spark.read, locations).agg(
        F.count("*"), F.count_if(F.col("length") > WHOLE_FILE_BYTES)
    )
    n_scanned, n_large = file_counts.first()
    # Zero-byte files appear in Spark's file listing, but scans return no rows for them.
    listed = [
        (file, split)
        for split, path in locations.items()
        for file in _list_nonempty_files(spark.read, {split: path}).inputFiles()
    ]
    if len(listed) > n_scanned:
        small_files = small_files.union(
            _find_unscanned_files(spark, locations, listed).withColumn(
                "csv_text", F.lit("")
            )
        )
    dataset = parse_csv_table(small_files)
    if not n_large:
        return dataset
    headers, records = read_blocks(
        _scan_locations(spark, locations, file_size > WHOLE_FILE_BYTES, lineSep="\n")
    )
    return CsvDataset(
        dataset.headers.unionByName(headers),
        dataset.records.unionByName(_split_fields(records)),
    )


def parse_files(files: DataFrame) -> DataFrame:
    """Return only the records from ``parse_csv_table``."""
    return parse_csv_table(files).records


def read_csv_files(spark: SparkSession, locations: Locations) -> DataFrame:
    """Return only the records from ``open_csv_dataset``."""
    return open_csv_dataset(spark, locations).records


def read_csv(spark: SparkSession, path: str, infer_types: bool = False) -> DataFrame:
    """Read all columns of the CSV files at ``path``. A text column is not required.

    Values are strings. With ``infer_types``, an extra pass detects the columns that can be cast to
    long or double. A record with too many fields fails the read.
    """
    headers, records = open_csv_dataset(spark, {"": path})
    names = columns_by_split(headers, needs_text=False).get("", (TEXT,))
    error_message = F.format_string("Too many fields in %s: %s", "file_id", "record")
    data_records = records.where(
        ~F.col("is_header")
        & F.assert_true(~_has_extra_fields(), error_message).isNull()
    )
    df = data_records.select(*map(column_value, names)).toDF(
        *build_string_schema(names).names
    )
    return _with_inferred_types(df) if infer_types else df


def watch_csv_files(spark: SparkSession, locations: Mapping[str, str]) -> DataFrame:
    """Stream the ``path`` and ``split`` of each new file in a split's folder, without reading its content."""
    return _list_nonempty_files(
        file_stream_reader(spark).option("maxFilesPerTrigger", FILES_PER_BATCH),
        locations,
    ).select("path", SPLIT)


def read_arrived_files(arrivals: DataFrame) -> DataFrame:
    """Read the records for one micro-batch of ``watch_csv_files`` (at most ``FILES_PER_BATCH`` files per split)."""
    paths_by_split = arrivals.groupBy(SPLIT).agg(F.collect_list("path")).collect()
    if not paths_by_split:
        return parse_files(
            arrivals.select(
                F.col("path").alias("file_id"), SPLIT, F.lit("").alias("csv_text")
            )
        )
    return read_csv_files(
        arrivals.sparkSession,
        {split: list(map(literally, paths)) for split, paths in paths_by_split},
    )


def column_value(name: Column | str) -> Column:
    """Return a record's value for the named column, or null if the value or the column is missing."""
    return csv_syntax.get_field_value(F.col("header"), F.col("fields"), name)


def is_loadable() -> Column:
    """Return a predicate that matches non-header records with no validation error."""
    return ~F.col("is_header") & F.col("problem").isNull()


def select_loadable_examples(records: DataFrame) -> DataFrame:
    """Select the text and label of each loadable record."""
    value_cols = [column_value(name).alias(name) for name in (TEXT, LABEL)]
    return records.where(is_loadable()).select(*_FILE, "position", *value_cols)


def columns_by_split(
    headers: DataFrame, needs_text: bool = True
) -> dict[str, tuple[str, ...]]:
    """Return the columns of each split's accepted files, ordered by mean position across all accepted headers."""
    accepted_headers = (
        headers.where(F.array_contains("header", TEXT)) if needs_text else headers
    )
    column_positions = (
        accepted_headers.select(SPLIT, F.posexplode("header").alias("place", "name"))
        .groupBy("name")
        .agg(F.avg("place").alias("place"), F.collect_set(SPLIT).alias("splits"))
    )
    columns = {}
    for _, name, splits in sorted(
        column_positions.select("place", "name", "splits").collect()
    ):
        for split in splits:
            columns.setdefault(split, []).append(name)
    return {split: tuple(names) for split, names in columns.items()}


def build_string_schema(names: Sequence[str]) -> StructType:
    """Build an all-string schema. Spark ignores case, so ``Text`` becomes ``Text_`` if ``text`` also exists."""
    renamed, used_names = {}, set()
    for name in sorted(names, key=lambda name: name != name.lower()):
        renamed[name] = name
        while renamed[name].lower() in used_names:
            renamed[name] += "_"
        used_names.add(renamed[name].lower())
    return StructType([StructField(renamed[name], StringType()) for name in names])


def select_quarantined_records(records: DataFrame) -> DataFrame:
    """Select invalid records in their raw form, so that they can be fixed and resubmitted."""
    return records.where(F.col("problem").isNotNull()).select(*QUARANTINE_COLUMNS)


def rejected_files(records: DataFrame) -> DataFrame:
    """List the files without a text column, along with their headers."""
    is_rejected = F.col("is_header") & (F.col("problem") == NO_TEXT_COLUMN)
    return records.where(is_rejected).select(*_FILE, "header")


def _with_inferred_types(df: DataFrame) -> DataFrame:
    def infer_type(column: Column) -> Column:
        def is_castable_to(numeric_type: str) -> Column:
            return (F.count(column) > 0) & (
                F.count(column.try_cast(numeric_type)) == F.count(column)
            )

        return (
            F.when(is_castable_to("long"), "long")
            .when(is_castable_to("double"), "double")
            .otherwise("string")
        )

    columns = [column_named(name) for name in df.columns]
    inferred_types = df.agg(*map(infer_type, columns)).first()
    return df.select(
        *[column.cast(data_type) for column, data_type in zip(columns, inferred_types)]
    )


def _scan_locations(
    spark: SparkSession, locations: Locations, keep: Column, **options
) -> DataFrame:
    scans = [
        spark.read.text(path, recursiveFileLookup=True, **options)
        .where(keep)
        .select(
            F.col("_metadata.file_path").alias("file_id"),
            F.lit(split).alias(SPLIT),
            F.col("_metadata.file_block_start").alias("block"),
            F.col("value").alias("csv_text"),
        )
        for split, path in locations.items()
    ]
    return reduce(DataFrame.unionByName, scans)


def _list_nonempty_files(
    reader: DataFrameReader | DataStreamReader, locations: Locations
) -> DataFrame:
    """Return the ``file_id``, ``split``, ``path`` and ``length`` of each non-empty file."""
    listings = [
        reader.load(path, "binaryFile", _FILE_STATUS, recursiveFileLookup=True).select(
            F.col("_metadata.file_path").alias("file_id"),
            F.lit(split).alias(SPLIT),
            "path",
            "length",
        )
        for split, path in locations.items()
    ]
    return reduce(DataFrame.unionByName, listings)


def _find_unscanned_files(
    spark: SparkSession, locations: Locations, listed: Sequence[tuple[str, str]]
) -> DataFrame:
    listed_df = create_local_df(
        spark, dict(zip(_FILE, zip(*listed))), f"file_id string, {SPLIT} string"
    )
    # Normalize URIs without a host, which can have one or three slashes after the scheme.
    file_id = F.regexp_replace("file_id", "^([^:/]+):///", "$1:/").alias("file_id")
    return listed_df.select(file_id, SPLIT).subtract(
        _list_nonempty_files(spark.read, locations).select(file_id, SPLIT)
    )


def _has_extra_fields() -> Column:
    return ~F.col("is_header") & (F.size("fields") > F.size("header"))


def _split_fields(records: DataFrame) -> DataFrame:
    problem = F.when(~F.array_contains("header", TEXT), NO_TEXT_COLUMN).when(
        _has_extra_fields(), TOO_MANY_FIELDS
    )
    with_fields = records.withColumn(
        "fields", evaluate_once(csv_syntax.split_fields(F.col("record")))
    )
    return with_fields.withColumn("problem", problem)
