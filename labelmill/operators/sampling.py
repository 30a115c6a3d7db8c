"""Deterministic sampling and stratified splits. Unlabelled rows are excluded.

``key_cols`` must uniquely identify a row. The result then depends only on the keys and the seed.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelmill.functions.draws import SEED, draw, shuffle_sort_key, uniform
from labelmill.functions.expressions import integer_divide
from labelmill.names import KEY, LABEL, TEST, TRAIN, VALIDATION
from labelmill.operators.filters import filter_labelled
from labelmill.operators.profiling import class_sizes
from labelmill.operators.quotas import with_segment

SPLIT_RATIOS = {TRAIN: 8, VALIDATION: 1, TEST: 1}


def sample_per_class(
    df: DataFrame,
    size: int = 3,
    key_cols: Sequence[str] = (KEY,),
    label_col: str = LABEL,
    seed: int = SEED,
) -> DataFrame:
    """Sample ``size`` rows per class, adding the row number ``pick`` and an upper-case ``heading``.

    Spark applies the limit within each task, so only ``size`` rows per class and task are shuffled.
    """
    class_window = Window.partitionBy(label_col).orderBy(
        draw(key_cols, seed, "sample"), *key_cols
    )
    heading = F.upper(F.collate(label_col, "UNICODE")).cast("string")
    return (
        filter_labelled(df, label_col)
        .withColumn("pick", F.row_number().over(class_window))
        .where(F.col("pick") <= size)
        .withColumns({"pick": F.col("pick").cast("long"), "heading": heading})
    )


def stratified_split(
    df: DataFrame,
    ratios: Mapping[str, int] = SPLIT_RATIOS,
    key_cols: Sequence[str] = (KEY,),
    label_col: str = LABEL,
    seed: int = SEED,
) -> DataFrame:
    """Add ``new_split``, splitting every class exactly according to the integer ``ratios``.

    Fractional row counts are carried over to the next split.
    """
    *bounds, total = accumulate(ratios.values())
    cut_points = [
        integer_divide(F.col("n_rows") * bound, F.lit(total)) for bound in bounds
    ]
    quotas = class_sizes(df, label_col=label_col).select(
        label_col, F.array(*cut_points).cast("array<long>").alias("cuts")
    )
    segmented_df = with_segment(
        df, quotas, shuffle_sort_key(key_cols, seed, "split"), label_col
    )
    return segmented_df.withColumn(
        "new_split", F.lit(list(ratios))[F.col("segment")]
    ).drop("segment")


def approx_stratified_split(
    df: DataFrame,
    ratios: Mapping[str, float] = SPLIT_RATIOS,
    key_cols: Sequence[str] = (KEY,),
    label_col: str = LABEL,
    seed: int = SEED,
) -> DataFrame:
    """Assign ``new_split`` independently per row, so assignments stay stable as the corpus grows."""
    *bounds, total = accumulate(ratios.values())
    random_value = uniform(key_cols, seed, "split") * total
    segment = sum(((random_value >= bound).cast("int") for bound in bounds), F.lit(0))
    return filter_labelled(df, label_col).withColumn(
        "new_split", F.lit(list(ratios))[segment]
    )
