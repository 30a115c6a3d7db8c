"""Score encoded texts with a fine-tuned sequence classifier exported to ONNX.

The model takes ``input_ids``, ``attention_mask`` and optionally ``token_type_ids``, and its first
output holds one logit per label id. Executors need the ``onnxruntime`` package.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.bounded import collect_bounded
from labelmill.limits import MAX_CHECKPOINT_BYTES
from labelmill.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

INFERENCE_BATCH_SIZE = 128


def read_checkpoint(spark: SparkSession, path: str) -> bytes:
    """Read one ONNX file, after checking that it is small enough to broadcast."""
    files = spark.read.format("binaryFile").load(path)
    max_bytes = MAX_CHECKPOINT_BYTES.of(spark)
    sizes = collect_bounded(files.select("length"), 1, f"checkpoint file at {path}")
    if not sizes or sizes[0].length > max_bytes:
        raise ValueError(
            f"Expected a checkpoint of at most {max_bytes} bytes at {path}"
        )
    return bytes(files.select("content").first().content)


def with_predicted_label(encoded: DataFrame, checkpoint_path: str) -> DataFrame:
    """Add the most likely ``label`` id of each encoded text, and its softmax ``confidence``.

    The checkpoint is broadcast to the executors and loaded once per task. No shuffle is required.
    """
    spark = encoded.sparkSession
    checkpoint = spark.sparkContext.broadcast(read_checkpoint(spark, checkpoint_path))
    n_threads = int(spark.conf.get("spark.task.cpus", "1"))

    @F.arrow_udf("struct<label: bigint, confidence: double>")
    def classify(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        session = _create_onnx_session(checkpoint.value, n_threads)
        for input_ids, attention_mask in batches:
            logits = _compute_logits(
                session, _to_matrix(input_ids), _to_matrix(attention_mask)
            )
            confidence = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(
                axis=1
            )
            columns = [logits.argmax(axis=1), confidence]
            yield pa.StructArray.from_arrays(columns, ["label", "confidence"])

    return encoded.select(
        "*", F.inline(F.array(classify("input_ids", "attention_mask")))
    )


def _create_onnx_session(checkpoint: bytes, n_threads: int):
    import onnxruntime

    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = n_threads
    preferred_providers = ("CUDAExecutionProvider", "CPUExecutionProvider")
    providers = [
        name
        for name in preferred_providers
        if name in onnxruntime.get_available_providers()
    ]
    return onnxruntime.InferenceSession(checkpoint, options, providers)


def _to_matrix(rows: pa.Array) -> np.ndarray:
    return rows.flatten().to_numpy().astype(np.int64).reshape(len(rows), -1)


def _compute_logits(session, input_ids: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Run inference on length-sorted batches, trimming padding if the model has a dynamic sequence length."""
    input_specs = session.get_inputs()
    has_fixed_length = isinstance(input_specs[0].shape[1], int)
    n_tokens = mask.sum(axis=1)
    order = np.argsort(n_tokens, kind="stable")
    results = []
    for start in range(0, len(order), INFERENCE_BATCH_SIZE):
        batch_indices = order[start : start + INFERENCE_BATCH_SIZE]
        seq_len = mask.shape[1] if has_fixed_length else n_tokens[batch_indices].max()
        feed = {
            "input_ids": input_ids[batch_indices, :seq_len],
            "attention_mask": mask[batch_indices, :seq_len],
            "token_type_ids": np.zeros((len(batch_indices), seq_len), np.int64),
        }
        results.append(
            session.run(None, {spec.name: feed[spec.name] for spec in input_specs})[0]
        )
    return np.concatenate(results).astype(np.float64)[np.argsort(order)]
