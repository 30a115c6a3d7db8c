"""Spark jobs for transformer models: prepare fine-tuning inputs and run batch inference."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelmill.bounded import broadcast_if_small
from labelmill.names import KEY, LABEL, SPLIT, TEXT
from labelmill.operators.cleaning import Cleaner
from labelmill.operators.labels import encode_labels
from labelmill.operators.subwords import SubwordEncoder
from labelmill.operators.transformer import with_predicted_label
from labelmill.sources.datasets import store
from labelmill.sources.outputs import require_outputs_exclude_inputs
from labelmill.sources.paths import require_disjoint_paths


def write_inputs(
    examples: DataFrame,
    encoder: SubwordEncoder,
    label_names: DataFrame,
    path: str,
    cleaner: Cleaner = Cleaner(),
) -> DataFrame:
    """Write the token ids, attention mask and label id of each valid example, partitioned by split."""
    require_outputs_exclude_inputs([path], examples, label_names)
    encoded_df = encode_labels(examples.select(KEY, SPLIT, TEXT, LABEL), label_names)
    tokenized_df = encoder.clean_and_encode(encoded_df, cleaner)
    return store(
        tokenized_df.select(KEY, SPLIT, "label", "input_ids", "attention_mask"),
        path,
        SPLIT,
    )


def score_corpus(
    examples: DataFrame,
    encoder: SubwordEncoder,
    label_names: DataFrame,
    checkpoint_path: str,
    path: str,
    cleaner: Cleaner = Cleaner(),
) -> DataFrame:
    """Write a model checkpoint's ``predicted`` class and ``confidence`` for each valid example.

    Preprocessing is identical to ``write_inputs``. The result keeps the split and true class, so
    it can be passed directly to ``labelmill.operators.evaluation.confusion_counts``.
    """
    require_outputs_exclude_inputs([path], examples, label_names)
    require_disjoint_paths(checkpoint_path, path)
    tokenized_df = encoder.clean_and_encode(
        examples.select(KEY, SPLIT, TEXT, LABEL), cleaner
    )
    label_lookup = broadcast_if_small(
        label_names.select("label", F.col(LABEL).alias("predicted"))
    )
    predictions = with_predicted_label(tokenized_df, checkpoint_path).join(
        label_lookup, "label", "left"
    )
    return store(
        predictions.select(KEY, SPLIT, LABEL, "predicted", "confidence"), path, SPLIT
    )
