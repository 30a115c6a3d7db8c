"""Save and load a text classifier and its cleaner as plain Parquet tables that any tool can inspect."""

from dataclasses import asdict

import numpy as np
from pyspark.sql import SparkSession

from labelmill.bounded import collect_bounded, create_local_df
from labelmill.functions.rules import RegexRule
from labelmill.limits import MAX_COEFFICIENTS, MAX_VOCABULARY_SIZE
from labelmill.operators.cleaning import Cleaner
from labelmill.operators.lexicon import load_contraction_lexicon
from labelmill.operators.linear_model import LinearModel, TextClassifier
from labelmill.operators.vocabulary import Vocabulary
from labelmill.runtime import map_concurrently
from labelmill.sources.outputs import replacing

_VOCABULARY_SCHEMA = "term_index int, term string, idf double"
_CLASSES_SCHEMA = "name string, intercept double, coefficients array<double>"
_CLEANER_SCHEMA = "min_len long, max_len long, rules array<struct<regex: string, replacement: string>>"
_CONTRACTIONS_SCHEMA = "contraction string, expansion string"


def save_classifier(
    spark: SparkSession, classifier: TextClassifier, cleaner: Cleaner, folder: str
) -> None:
    """Save a classifier and the cleaner used on its training data, overwriting all of ``folder``.

    Writes the tables ``vocabulary``, ``classes``, ``cleaner`` and ``contractions``.
    """
    terms = classifier.vocabulary.terms
    model = classifier.model
    vocabulary = {
        "term_index": range(len(terms)),
        "term": terms,
        "idf": classifier.vocabulary.idf,
    }
    classes = {
        "name": model.classes,
        "intercept": model.intercepts,
        "coefficients": list(model.coefficients),
    }
    rules = None if cleaner.rules is None else list(map(asdict, cleaner.rules))
    cleaner_config = {
        "min_len": [cleaner.min_len],
        "max_len": [cleaner.max_len],
        "rules": [rules],
    }
    tables = {
        "vocabulary": create_local_df(spark, vocabulary, _VOCABULARY_SCHEMA).coalesce(
            1
        ),
        "classes": create_local_df(spark, classes, _CLASSES_SCHEMA),
        "cleaner": create_local_df(spark, cleaner_config, _CLEANER_SCHEMA),
        "contractions": cleaner.contractions.as_table(spark).toDF(
            "contraction", "expansion"
        ),
    }
    with replacing(spark, folder) as staged_path:
        map_concurrently(
            spark,
            lambda name: tables[name].write.parquet(f"{staged_path}/{name}"),
            tables,
        )


def load_cleaner(spark: SparkSession, folder: str) -> Cleaner:
    """Load the cleaner that was saved with a classifier."""
    min_len, max_len, rules = (
        spark.read.schema(_CLEANER_SCHEMA).parquet(f"{folder}/cleaner").first()
    )
    contractions = load_contraction_lexicon(
        spark.read.schema(_CONTRACTIONS_SCHEMA).parquet(f"{folder}/contractions")
    )
    return Cleaner(
        contractions,
        None if rules is None else tuple(RegexRule(*rule) for rule in rules),
        min_len,
        max_len,
    )


def load_classifier(spark: SparkSession, folder: str) -> TextClassifier:
    """Load a saved classifier. The training data is not required."""

    def collect_sorted_rows(name: str, schema: str, max_rows: int) -> list:
        df = spark.read.schema(schema).parquet(f"{folder}/{name}")
        return sorted(collect_bounded(df, max_rows, f"rows in {folder}/{name}"))

    terms = collect_sorted_rows(
        "vocabulary", _VOCABULARY_SCHEMA, MAX_VOCABULARY_SIZE.of(spark)
    )
    classes = collect_sorted_rows(
        "classes", _CLASSES_SCHEMA, MAX_COEFFICIENTS.of(spark) // (len(terms) + 1)
    )
    coefficients = np.array([row.coefficients for row in classes]).reshape(
        len(classes), len(terms)
    )
    return TextClassifier(
        Vocabulary([row.term for row in terms], np.array([row.idf for row in terms])),
        LinearModel(
            [row.name for row in classes],
            coefficients,
            np.array([row.intercept for row in classes]),
        ),
    )
