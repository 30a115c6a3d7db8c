"""Integrity checks for delivered CSV files, using the records from ``labelmill.sources.csv_delivery``."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelmill.functions.expressions import literal_lookup
from labelmill.names import LABEL, SPLIT, TEXT
from labelmill.sources.csv_delivery import (
    NO_TEXT_COLUMN,
    TOO_MANY_FIELDS,
    column_value,
    is_loadable,
)

EXPECTED_TYPES = {TEXT: "string", LABEL: "string"}


def split_shapes(records: DataFrame) -> DataFrame:
    """Count the files, rows, columns, rejected files and malformed records in each split."""
    is_header = F.col("is_header")
    problem = F.col("problem")
    # Explode column names only for the header row of an accepted file, so no other rows fan out.
    column_names = F.posexplode_outer(
        F.when(is_header & problem.isNull(), F.col("header"))
    )
    count_conditions = {
        "n_files": is_header & (F.coalesce("name_no", F.lit(0)) == 0),
        "n_rejected_files": is_header & (problem == NO_TEXT_COLUMN),
        "n_rows": is_loadable(),
        "n_set_aside": problem == TOO_MANY_FIELDS,
    }
    return (
        records.select(SPLIT, is_header, problem, column_names.alias("name_no", "name"))
        .groupBy(SPLIT, "name")
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ]
        )
        .groupBy(SPLIT)
        .agg(
            *[F.sum(name).alias(name) for name in count_conditions],
            F.count("name").alias("n_columns")
        )
    )


def column_counts(headers: DataFrame) -> DataFrame:
    """Count the distinct columns in each split's accepted files, using only their headers."""
    names_df = headers.where(F.array_contains("header", TEXT)).select(
        SPLIT, F.explode("header").alias("name")
    )
    return names_df.groupBy(SPLIT).agg(F.count_distinct("name").alias("n_columns"))


def schema_report(
    records: DataFrame, expected_types: Mapping[str, str] = EXPECTED_TYPES
) -> DataFrame:
    """Compare each file's inferred schema with ``expected_types``.

    A column is inferred as ``integer`` if it has values and all of them are integers, e.g. label IDs
    that were never decoded. Otherwise it is ``string``. Inference ignores records with too many fields.
    """
    name = F.col("column_name")
    is_valid_row = ~F.col("is_header") & (F.size("fields") <= F.size("header"))
    is_integer = F.when(is_valid_row, column_value(name)).rlike(r"\A-?[0-9]++\z")
    inferred_type = F.when(F.bool_and(is_integer), "integer").when(
        F.bool_or(F.array_contains("header", name)), "string"
    )
    return (
        records.withColumn(
            "column_name",
            F.explode(F.array_union("header", F.lit(list(expected_types)))),
        )
        .groupBy("file_id", name)
        .agg(inferred_type.alias("found_type"))
        .withColumn("expected_type", literal_lookup(expected_types)(name))
        .withColumn(
            "ok",
            F.coalesce(F.col("found_type") == F.col("expected_type"), F.lit(False)),
        )
    )
