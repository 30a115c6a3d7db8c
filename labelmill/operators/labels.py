"""Map between label ids and class names using a lookup table of ``label`` and ``emotion``.

The mapping does not depend on label order, and negative ids do not index from the end.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelmill.bounded import broadcast_if_small
from labelmill.names import LABEL

DECODED = "ok"
MISSING = "missing"
UNKNOWN = "unknown"


def decode_labels(
    df: DataFrame, label_names: DataFrame, strict: bool = False
) -> DataFrame:
    """Add the class name and a decoding ``status`` for each ``label`` id.

    With ``strict``, the first missing or unknown id fails the query instead.
    """
    status = (
        F.when(F.col("label").isNull(), MISSING)
        .when(F.col(LABEL).isNull(), UNKNOWN)
        .otherwise(DECODED)
    )
    joined = df.join(broadcast_if_small(label_names), "label", "left")
    decoded = joined.select(*df.columns, LABEL, status.alias("status"))
    if not strict:
        return decoded
    error_message = F.format_string("Cannot decode the label %s", "label")
    return decoded.where(
        F.assert_true(F.col("status") == DECODED, error_message).isNull()
    )


def encode_labels(df: DataFrame, label_names: DataFrame) -> DataFrame:
    """Add the ``label`` id for each class name, or null if the name is missing or unknown."""
    return df.join(broadcast_if_small(label_names), LABEL, "left").select(
        *df.columns, "label"
    )
