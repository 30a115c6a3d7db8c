"""Helpers for building small tables and comparing results."""

import math
import threading
import uuid
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from labelmill.sources.tables import SCHEMAS


def arrow_table(rows, ddl):
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_df(spark, rows, ddl):
    return spark.createDataFrame(arrow_table(rows, ddl), StructType.fromDDL(ddl))


def texts(spark, values):
    """Create a DataFrame of ``id`` and ``text``, with IDs assigned in input order."""
    return create_df(spark, enumerate(values), "id long, text string")


def collect_ordered_by_id(df, *columns):
    """Collect one column as a list of values, or several as a list of tuples, ordered by ``id``."""
    rows = sorted(df.select("id", *columns).collect())
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows]


def collect_sorted_tuples(df):
    """Collect all rows as tuples, sorted with nulls first."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def write_table(folder, name, rows):
    pq.write_table(arrow_table(rows, SCHEMAS[name]), Path(folder) / f"{name}.parquet")


def read_stored_rows(folder, name):
    return pq.read_table(Path(folder) / f"{name}.parquet").to_pylist()


def physical_plan(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def count_spark_jobs(spark, action):
    """Return the number of Spark jobs triggered by ``action``."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group_id))


def count_cached_tables(spark, action):
    """Return the number of newly cached RDDs observed by polling while ``action`` runs."""
    done = threading.Event()

    def get_cached_rdd_ids():
        return set(spark.sparkContext._jsc.getPersistentRDDs())

    def poll_cache(initial_ids):
        seen_ids = set()
        while not done.wait(0.05):
            seen_ids |= get_cached_rdd_ids()
        return len(seen_ids - initial_ids)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(poll_cache, get_cached_rdd_ids())
        try:
            action()
        finally:
            done.set()
    return future.result()


def assert_matches_sql(df, sql, folder):
    """Assert that column names, types and rows match DuckDB's result, ignoring row order and float rounding."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        expected = connection.sql(sql).to_arrow_table()
    actual = df.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(_iter_rows(actual), _iter_rows(expected))


def assert_same_rows(actual, expected):
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _iter_rows(table):
    return zip(*(column.to_pylist() for column in table.columns))


def _sort_key(row):
    non_float_keys = [
        (value is not None, value) for value in row if not isinstance(value, float)
    ]
    return repr(non_float_keys), [value for value in row if isinstance(value, float)]


def _values_match(ours, theirs):
    if isinstance(ours, float) and isinstance(theirs, float):
        both_nan = math.isnan(ours) and math.isnan(theirs)
        return both_nan or math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12)
    return ours == theirs
