"""A table for micro-batch lookups and upserts by key, at a cost that does not grow with its history."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from labelmill.bounded import create_empty_df, create_local_df
from labelmill.functions.expressions import (
    JSON_OPTIONS,
    array_literal,
    binary_search_floor,
)
from labelmill.sources.outputs import replacing
from labelmill.streaming.job import BATCH_ID_COL, BatchPartitionedTable

ROWS_PER_RANGE = 250_000

_RANGE = "key_range"


@dataclass(frozen=True)
class KeyedTable:
    """A range-partitioned Parquet table with one row per key and one key range per file.

    After each batch, ``<path>/index`` lists the table's active files and their minimum keys. A lookup
    reads only the ranges containing its keys, so a late-arriving key costs one extra file rather than
    every file written since. An upsert rewrites each affected range as one file, or as several if it
    exceeds ``ROWS_PER_RANGE``. Files are immutable, so a replayed batch sees the same snapshot.
    """

    path: str
    schema: str
    key_cols: Sequence[str]

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows as of the latest batch."""
        return self._rows(spark, self._index(spark).latest(spark).collect())

    def lookup(self, keys: DataFrame, before_batch: int) -> DataFrame:
        """Return the rows matching ``keys`` in the snapshot preceding ``before_batch``."""
        ranges = self._ranges(keys.sparkSession, before_batch)
        key_counts = self._count_by_range(keys, ranges) if ranges else {}
        candidates_df = self._rows(
            keys.sparkSession, [ranges[range_id] for range_id in key_counts]
        )
        return candidates_df.join(keys, list(self.key_cols), "left_semi")

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Insert or replace rows by key. ``rows`` must have unique keys and is evaluated multiple times."""
        spark = rows.sparkSession
        key = F.struct(*self.key_cols)
        ranges = self._ranges(spark, batch_id)
        incoming_counts = self._count_by_range(rows, ranges)
        affected_ranges = {
            range_id: entry
            for range_id, entry in enumerate(ranges)
            if range_id in incoming_counts
        }
        estimated_sizes = {
            range_id: count + (affected_ranges[range_id].n_rows if ranges else 0)
            for range_id, count in incoming_counts.items()
        }
        existing_df = self._rows(spark, list(affected_ranges.values()))
        merged_df = existing_df.join(
            rows, list(self.key_cols), "left_anti"
        ).unionByName(rows.select(existing_df.columns))

        is_oversized = F.col(_RANGE).isin(
            [
                range_id
                for range_id, size in estimated_sizes.items()
                if size > ROWS_PER_RANGE
            ]
        )
        n_partitions = (
            math.ceil(2 * sum(estimated_sizes.values()) / ROWS_PER_RANGE) or 1
        )
        partitioned_df = merged_df.withColumn(_RANGE, self._range_of(rows, ranges))
        partitioned_df = partitioned_df.repartitionByRange(
            n_partitions, _RANGE, F.when(is_oversized, key)
        )
        batch_path = f"{self.path}/files/{BATCH_ID_COL}={batch_id}"
        with replacing(spark, batch_path) as staged_path:
            writer = partitioned_df.sortWithinPartitions(_RANGE, *self.key_cols).write
            writer.option("maxRecordsPerFile", ROWS_PER_RANGE).parquet(
                staged_path, partitionBy=_RANGE
            )

        new_files = (
            spark.read.schema(self.schema)
            .parquet(batch_path)
            .groupBy(F.substring_index("_metadata.file_path", "/", -3).alias("file"))
            .agg(F.min(key).alias("first_key"), F.count("*").alias("n_rows"))
        )
        replaced_files = create_local_df(
            spark,
            {"file": [entry.file for entry in affected_ranges.values()]},
            "file string",
        )
        unchanged_files = (
            self._index(spark)
            .previous_batch(spark, batch_id)
            .join(replaced_files, "file", "left_anti")
        )
        self._index(spark).write(
            unchanged_files.unionByName(new_files).repartition(1), batch_id
        )

    def _index(self, spark: SparkSession) -> BatchPartitionedTable:
        key_type = (
            create_empty_df(spark, self.schema)
            .select(*self.key_cols)
            .schema.simpleString()
        )
        return BatchPartitionedTable(
            f"{self.path}/index", f"file string, first_key {key_type}, n_rows long"
        )

    def _ranges(self, spark: SparkSession, before_batch: int) -> list[Row]:
        """Collect the index in key order. It has one entry per file, so its size is comparable to a file listing."""
        index_df = (
            self._index(spark)
            .previous_batch(spark, before_batch)
            .coalesce(1)
            .sortWithinPartitions("first_key")
        )
        return index_df.withColumn(
            "first_key", F.to_json("first_key", JSON_OPTIONS)
        ).collect()

    def _range_of(self, rows: DataFrame, ranges: Sequence[Row]) -> Column:
        first_keys_json = f"[{','.join(entry.first_key for entry in ranges)}]"
        lower_bounds = array_literal(
            first_keys_json, rows.select(*self.key_cols).schema
        )
        return binary_search_floor(lower_bounds, F.struct(*self.key_cols), len(ranges))

    def _count_by_range(self, rows: DataFrame, ranges: Sequence[Row]) -> dict[int, int]:
        return dict(
            rows.select(self._range_of(rows, ranges).alias(_RANGE))
            .groupBy(_RANGE)
            .count()
            .collect()
        )

    def _rows(self, spark: SparkSession, entries: Sequence[Row]) -> DataFrame:
        if not entries:
            return create_empty_df(spark, self.schema)
        return spark.read.schema(self.schema).parquet(
            *[f"{self.path}/files/{entry.file}" for entry in entries]
        )
