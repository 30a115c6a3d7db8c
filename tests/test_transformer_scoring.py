"""Tests for batch scoring with an ONNX checkpoint. The checkpoints are synthetic test models."""

import numpy as np
import onnxruntime
import pytest

from labelmill.cli import main
from labelmill.operators import transformer
from labelmill.plans.features import transformer_inputs
from tests.support import read_stored_rows
from tests.tiny_checkpoint import build_attention_classifier


@pytest.mark.parametrize("width", ["width", 64], ids=["any width", "fixed width"])
def test_scores_match_direct_onnx_inference(spark, small_tables, tmp_path, width):
    rng = np.random.default_rng(0)
    vocab_size = (
        max(row["token_id"] for row in read_stored_rows(small_tables, "subword_vocab"))
        + 1
    )
    checkpoint = build_attention_classifier(
        rng.normal(size=(vocab_size, 6)) / 4, rng.normal(size=6), width
    )
    (tmp_path / "model.onnx").write_bytes(checkpoint)
    inputs = {
        "examples": "examples",
        "label-names": "label_names",
        "subwords": "subword_vocab",
    }
    options = [
        f"--{option}={small_tables}/{name}.parquet" for option, name in inputs.items()
    ]
    main(
        [
            "score",
            *options,
            f"--checkpoint={tmp_path}/model.onnx",
            f"--output={tmp_path}/scores",
        ]
    )

    encoded_rows = sorted(transformer_inputs(spark, small_tables).collect())
    input_feed = {
        name: np.array([row[name] for row in encoded_rows])
        for name in ("input_ids", "attention_mask")
    }
    exp_logits = np.exp(
        onnxruntime.InferenceSession(checkpoint).run(None, input_feed)[0]
    )
    emotion_by_label = {
        row["label"]: row["emotion"]
        for row in read_stored_rows(small_tables, "label_names")
    }
    scored_rows = sorted(spark.read.parquet(f"{tmp_path}/scores").collect())
    assert [row.example_id for row in scored_rows] == [
        row.example_id for row in encoded_rows
    ]
    assert [row.predicted for row in scored_rows] == [
        emotion_by_label[label] for label in exp_logits.argmax(axis=1)
    ]
    assert [row.confidence for row in scored_rows] == pytest.approx(
        exp_logits.max(axis=1) / exp_logits.sum(axis=1), 1e-4
    )


def test_read_checkpoint_rejects_oversized_file(spark, tmp_path, configure):
    configure({"spark.labelmill.maxCheckpointBytes": 3})
    (tmp_path / "model.onnx").write_bytes(b"four")
    with pytest.raises(ValueError, match="at most 3 bytes"):
        transformer.read_checkpoint(spark, f"{tmp_path}/model.onnx")
