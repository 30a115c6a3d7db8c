"""Helpers for building column expressions."""

import json
import zlib
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

Lookup = Callable[[Column], Column]

# Preserve microsecond precision when timestamps round-trip through JSON.
JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def column_named(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, regardless of how many times ``body`` references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression so that downstream filters do not recompute it.

    Filter pushdown inlines a projected expression into every predicate that uses it, but it does not
    cross a generator. Use the result directly in ``select`` or ``withColumn``.
    """
    return F.explode(F.array(value))


def explode_records(
    records: Iterable[Mapping[str, Column | str | int | bool]],
) -> Column:
    """Generate one row per record. Use in ``agg`` to unpivot multiple aggregates into rows."""

    def build_field(name: str, value: Column | str | int | bool) -> Column:
        return (
            F.lit(value).cast("long") if type(value) is int else F.lit(value)
        ).alias(name)

    structs = [
        F.struct(*[build_field(*item) for item in record.items()]) for record in records
    ]
    return F.inline(F.array(*structs))


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Perform exact integer division, discarding the remainder."""
    return F.call_function("div", dividend, divisor)


def sum_or_zero(value: Column | str) -> Column:
    """Return the sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def literal_lookup(entries: Mapping[str, str]) -> Lookup:
    """Build a function that looks up strings in ``entries`` without a join. Missing keys return null.

    Spark map lookups are linear scans, so the entries are hash-bucketed into an array of small
    maps. The array is passed as a single JSON string, which Spark constant-folds.
    """
    buckets = [{} for _ in range(len(entries) // 2 + 1)]
    for key, value in entries.items():
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = value
    hash_table = F.from_json(F.lit(json.dumps(buckets)), "array<map<string,string>>")
    return lambda key: hash_table[
        (F.crc32(key.cast("binary")) % len(buckets)).cast("int")
    ][key]


def binary_search_floor(
    sorted_array: Column, value: Column, max_entries: int
) -> Column:
    """Return the index of the last entry <= ``value`` in an ascending array, or 0 if there is none."""
    steps = F.array(
        *[F.lit(1 << bit) for bit in reversed(range(max(1, max_entries).bit_length()))]
    )

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_array, index + step) <= value, index + step
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)


def array_literal(json_array: str, element_type: DataType) -> Column:
    """Build an array of any length from a single JSON string literal."""
    return F.from_json(F.lit(json_array), ArrayType(element_type), JSON_OPTIONS)
