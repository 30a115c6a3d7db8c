"""Tests for running train, classify and explain as separate commands that share only a saved model."""

from datetime import datetime

from labelmill.cli import main
from tests.support import collect_sorted_tuples, write_table


def test_saved_model_is_self_contained(spark, tmp_path, capsys):
    def run_cli(command, output, *flags, **inputs):
        path_args = [
            f"--{name}={tmp_path}/{path}"
            for name, path in {**inputs, "output": output}.items()
        ]
        main([command, *flags, *path_args])
        assert f"{tmp_path}/{output}" in capsys.readouterr().out

    sent_at = datetime(2025, 3, 3)
    requests = [(1, "gr8"), (1, "gr8"), (2, "Don't"), (3, None), (4, "gr8 gr8 gr8")]
    write_table(
        tmp_path,
        "examples",
        [(1, "train", None, "gr8", "joy"), (2, "train", None, "don't", "fear")],
    )
    write_table(
        tmp_path,
        "text_requests",
        [(key, None, sent_at, sent_at, text) for key, text in requests],
    )
    write_table(tmp_path, "rewrite_rules", [(1, "gr8", "great")])
    write_table(tmp_path, "contraction_forms", [("don't", "do not")])
    lookup_paths = {
        "rules": "rewrite_rules.parquet",
        "contractions": "contraction_forms.parquet",
    }
    run_cli(
        "train",
        "model",
        "--min-len=0",
        "--max-len=12",
        examples="examples.parquet",
        **lookup_paths,
    )

    write_table(tmp_path, "rewrite_rules", [(1, "gr8", "do not")])
    write_table(tmp_path, "contraction_forms", [("don't", "great")])
    run_cli(
        "classify",
        "answers",
        "--keep-text",
        requests="text_requests.parquet",
        model="model",
    )
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/answers").drop("probability")
    ) == [
        (1, "great", "ok", "joy"),
        (2, "do not", "ok", "fear"),
        (3, "", "empty", None),
        (4, "great great great", "too_long", None),
    ]

    run_cli("explain", "weights", examples="examples.parquet", model="model")
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/weights").where("weight > 0").drop("weight")
    ) == [
        (1, "great", "joy"),
        (2, "do", "fear"),
        (2, "not", "fear"),
    ]
