"""Row filters and projections for batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from labelmill.functions.expressions import column_named
from labelmill.functions.text import is_blank
from labelmill.names import LABEL, SPLIT, TEXT, TRAIN

# Length bounds in code points. Texts outside them are treated as fragments or outliers.
MIN_LENGTH = 15
MAX_LENGTH = 300


def coerced_text(df: DataFrame, text_col: str = TEXT) -> Column:
    """Cast a column of any type to string, replacing null and NaN with the empty string."""
    value = column_named(text_col)
    if isinstance(df.select(value).schema[0].dataType, (FloatType, DoubleType)):
        value = F.when(~F.isnan(value), value)
    return F.coalesce(value.cast("string"), F.lit(""))


def drop_blank(df: DataFrame, text_col: str = TEXT) -> DataFrame:
    """Drop rows whose text is null, empty or only whitespace. The remaining texts are not trimmed."""
    return df.where(~is_blank(coerced_text(df, text_col)))


def filter_length(
    df: DataFrame,
    text_col: str = TEXT,
    min_len: int = MIN_LENGTH,
    max_len: int = MAX_LENGTH,
) -> DataFrame:
    """Keep rows whose text length is between ``min_len`` and ``max_len`` code points, inclusive."""
    return df.where(F.length(column_named(text_col)).between(min_len, max_len))


def filter_label(df: DataFrame, label: str, label_col: str = LABEL) -> DataFrame:
    """Keep rows with the given label."""
    return df.where(F.col(label_col) == label)


def filter_splits(df: DataFrame, *splits: str) -> DataFrame:
    """Keep rows in the given splits."""
    return df.where(F.col(SPLIT).isin(*splits))


def filter_labelled(df: DataFrame, label_col: str = LABEL) -> DataFrame:
    """Keep rows with a non-null label."""
    return df.where(F.col(label_col).isNotNull())


def training_rows(df: DataFrame, label_col: str = LABEL) -> DataFrame:
    """Keep labelled rows in the train split."""
    return filter_labelled(filter_splits(df, TRAIN), label_col)


def select_examples(
    df: DataFrame, text_col: str = TEXT, label_col: str = LABEL
) -> DataFrame:
    """Select the text and class name, the two columns of a published split."""
    return df.select(text_col, label_col)
