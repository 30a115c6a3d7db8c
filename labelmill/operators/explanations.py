"""Global and per-prediction explanations of a linear model, based on its coefficients."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelmill.bounded import create_local_df
from labelmill.functions.expressions import evaluate_once
from labelmill.names import KEY, LABEL, TEXT
from labelmill.operators.linear_model import TextClassifier
from labelmill.operators.vocabulary import FEATURES

INTERCEPT = "<intercept>"
# Round to this many decimals and break ties by term, so summation order cannot change the ranking.
RANKING_DECIMALS = 9


def coefficient_table(spark: SparkSession, classifier: TextClassifier) -> DataFrame:
    """Return the ``coefficient`` per class and term, with intercepts under the term ``<intercept>``."""
    model = classifier.model
    intercepts = create_local_df(
        spark,
        {LABEL: model.classes, "coefficient": model.intercepts},
        f"{LABEL} string, coefficient double",
    )
    return (
        _unpivot_class_term_matrices(spark, classifier, coefficient=model.coefficients)
        .select(LABEL, "term", "coefficient")
        .unionByName(intercepts.withColumn("term", F.lit(INTERCEPT)))
    )


def top_terms_per_class(
    spark: SparkSession,
    classifier: TextClassifier,
    doc_freqs: np.ndarray,
    top_n: int = 20,
) -> DataFrame:
    """Return the ``top_n`` terms per class, ranked by coefficient relative to the mean across classes."""
    class_terms = _unpivot_class_term_matrices(
        spark,
        classifier,
        coefficient=_centred_coefficients(classifier),
        class_doc_freq=doc_freqs,
    )
    return _top_n_per_group(class_terms, LABEL, F.col("coefficient"), top_n).select(
        LABEL, "term_rank", "term", "coefficient", F.col("class_doc_freq").cast("long")
    )


def attributions(
    df: DataFrame,
    classifier: TextClassifier,
    mean_weights: np.ndarray,
    top_n: int = 5,
    key_col: str = KEY,
    text_col: str = TEXT,
) -> DataFrame:
    """Rank the terms of each text by their ``contribution`` to its predicted class.

    The contribution is ``coefficient * (weight - mean training weight)``, the term's Shapley value in a
    linear model (Lundberg and Lee, 2017). The model is serialized in the task closure and terms are
    ranked within each row, so no shuffle is needed.
    """
    classes = classifier.model.classes
    terms = pa.array(classifier.vocabulary.terms, pa.string())
    coefficients = _centred_coefficients(classifier)

    @F.arrow_udf("array<struct<term: string, contribution: double>>")
    def compute_contributions(
        predicted: pa.Array, indices: pa.Array, weights: pa.Array
    ) -> pa.Array:
        sizes = indices.value_lengths().to_numpy()
        term_ids = indices.flatten().to_numpy()
        class_ids = np.repeat(
            pc.index_in(predicted, pa.array(classes, predicted.type)).to_numpy(), sizes
        )
        values = coefficients[class_ids, term_ids] * (
            weights.flatten().to_numpy() - mean_weights[term_ids]
        )
        entries = pa.StructArray.from_arrays(
            [terms.take(term_ids), values], ["term", "contribution"]
        )
        return pa.ListArray.from_arrays(
            np.append(0, sizes.cumsum()).astype(np.int32), entries
        )

    def with_sort_key(entry: Column) -> Column:
        return F.struct(
            -F.round(entry["contribution"], RANKING_DECIMALS), entry.alias("entry")
        )

    vector = F.unwrap_udt(FEATURES)
    top_entries = F.slice(
        F.sort_array(F.transform("entries", with_sort_key)), 1, top_n
    )["entry"]
    return (
        classifier.model.predict(classifier.vocabulary.vectorize(df, text_col))
        .withColumn(
            "entries",
            evaluate_once(
                compute_contributions("predicted", vector["indices"], vector["values"])
            ),
        )
        .select(
            key_col, "predicted", F.posexplode(top_entries).alias("position", "entry")
        )
        .select(
            key_col,
            (F.col("position") + 1).cast("long").alias("term_rank"),
            "predicted",
            "entry.*",
        )
    )


def _centred_coefficients(classifier: TextClassifier) -> np.ndarray:
    """Mean-centre the coefficients across classes, since a shared offset does not affect predictions."""
    coefficients = classifier.model.coefficients
    return coefficients - coefficients.sum(axis=0) / max(len(coefficients), 1)


def _unpivot_class_term_matrices(
    spark: SparkSession, classifier: TextClassifier, **matrices: np.ndarray
) -> DataFrame:
    """Unpivot class-by-term matrices into one row per class and term."""
    columns = {name: list(matrix.astype(float)) for name, matrix in matrices.items()}
    ddl = ", ".join(
        [f"{LABEL} string", *(f"{name} array<double>" for name in matrices)]
    )
    return (
        create_local_df(spark, {LABEL: classifier.model.classes, **columns}, ddl)
        .select(
            LABEL, F.posexplode(F.arrays_zip(*matrices)).alias("term_index", "cell")
        )
        .join(classifier.vocabulary.table(spark), "term_index")
        .select(LABEL, "term_index", "term", "cell.*")
    )


def _top_n_per_group(
    df: DataFrame, group_col: str, score: Column, top_n: int
) -> DataFrame:
    rank_window = Window.partitionBy(group_col).orderBy(
        F.round(score, RANKING_DECIMALS).desc(), "term"
    )
    ranked = df.withColumn("term_rank", F.row_number().over(rank_window)).where(
        F.col("term_rank") <= top_n
    )
    return ranked.withColumn("term_rank", F.col("term_rank").cast("long"))
