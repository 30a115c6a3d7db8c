"""Identify a text's language by cross-parsing entropy.

Each language is represented by the suffix automaton of an exemplar text sampled from its labelled
documents. A text is parsed into the longest phrases found in each exemplar, and each phrase costs
the bits needed to reference it there. This compensates for differences in exemplar size. The
predicted language is the one that encodes the text in the fewest bits.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelmill.bounded import collect_bounded, create_local_df
from labelmill.functions.expressions import evaluate_once
from labelmill.llm.batches import chunk_batches, chunk_texts
from labelmill.llm.corpus import (
    DOC_ID,
    deterministic_uniform,
    row_struct,
    document_text,
)
from labelmill.llm.cross_parsing import (
    EDGE_TYPE,
    Segments,
    normalize_to_bytes,
    build_suffix_automaton,
)

UNDETERMINED = "und"
EXEMPLAR_BYTES = 1 << 16
DOCUMENTS_PER_LANGUAGE = 1_000
MAX_LANGUAGES = 256
MIN_SCORE = 0.5

_PASSAGE = r"(?s).{1,120}\S{0,40}"
_PASSAGE_END = b"\0"
_PHRASE_LENGTH_BITS = 4
_PARSE_BYTES = 3 << 20


@dataclass(frozen=True)
class LanguageModel:
    """The fitted languages in ascending order, with their per-phrase costs in bits and their suffix automata."""

    languages: tuple[str, ...]
    phrase_bits: np.ndarray
    automata: Broadcast

    def predict(self) -> Column:
        """Return a struct column of ``lang_pred`` and ``score`` for the full ``text``.

        The score is the predicted language's probability, ``2 ** -bits``, normalized over all languages
        and a raw-byte baseline. It is near 0 for unseen scripts or gibberish that no exemplar compresses.
        Ties resolve to the first language. Null texts and texts without letters get ``und`` with a score
        of 0, as does every text if the model has no languages.
        """
        undetermined = F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
        if not self.languages:
            return undetermined
        languages = self.languages
        phrase_bits = self.phrase_bits
        automata = self.automata

        def predict_chunk(chunk: pa.Array) -> pa.Array:
            texts = normalize_to_bytes(chunk)
            segments = Segments(texts)
            bits = (
                np.column_stack(
                    [segments.count_phrases(edges) for edges in automata.value]
                )
                * phrase_bits
            )
            log_normalizer = np.logaddexp2(
                np.logaddexp2.reduce(-bits, axis=1), -8.0 * texts.lengths
            )
            scores = np.minimum(np.exp2(-bits.min(axis=1) - log_normalizer), 1.0)
            predicted_languages = pa.array(languages).take(bits.argmin(axis=1))
            return pa.StructArray.from_arrays(
                [predicted_languages, scores], ["lang_pred", "score"]
            )

        def predict_batch(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                list(map(predict_chunk, chunk_texts(texts, _PARSE_BYTES)))
            )

        prediction = F.arrow_udf(predict_batch, "lang_pred string, score double")(
            document_text()
        )
        return F.when(_has_letter(), prediction).otherwise(undetermined)


def fit_languages(
    labelled_docs: DataFrame,
    exemplar_bytes: int = EXEMPLAR_BYTES,
    documents_per_language: int = DOCUMENTS_PER_LANGUAGE,
    max_languages: int = MAX_LANGUAGES,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns of a bounded, deterministic sample.

    About ``documents_per_language`` rows are sampled per language, regardless of its row count. They
    are split into short passages, which are deduplicated and then sampled down to ``exemplar_bytes``.
    An automaton uses at most 27 bytes per exemplar byte. Fitting fails with more than ``max_languages``
    languages. Rows whose ``lang`` is null or ``und``, or whose text has no letters, are ignored.
    """
    spark = labelled_docs.sparkSession
    sample_key = deterministic_uniform(F.col(DOC_ID), document_text())
    rows = labelled_docs.select(
        F.col("lang").cast("string"), document_text(), sample_key.alias("draw")
    )
    rows = rows.where((F.col("lang") != UNDETERMINED) & _has_letter())
    rates_df = rows.groupBy("lang").agg(
        F.greatest(documents_per_language / F.count("*"), F.min("draw")).alias("share")
    )
    rates = dict(collect_bounded(rates_df, max_languages, "languages"))
    rates = create_local_df(
        spark,
        {"lang": list(rates), "share": list(rates.values())},
        "lang string, share double",
    )
    sample = rows.join(F.broadcast(rates), "lang").where(
        F.col("draw") <= F.col("share")
    )

    def normalize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            yield pa.record_batch(
                {
                    "lang": chunk["lang"],
                    "text": normalize_to_bytes(chunk["text"]).to_binary(),
                }
            )

    def build_automaton(exemplar: pa.Table) -> pa.Table:
        text = _PASSAGE_END.join(sorted(exemplar["text"].to_pylist()))
        edges = build_suffix_automaton(text).tobytes()
        return pa.table(
            {"lang": exemplar["lang"][:1], "n_bytes": [len(text)], "edges": [edges]}
        )

    raw_passages = sample.select(
        "lang",
        F.explode(F.regexp_extract_all("text", F.lit(_PASSAGE), 0)).alias("text"),
    )
    passages = (
        raw_passages.where(_has_letter())
        .mapInArrow(normalize_batches, "lang string, text binary")
        .distinct()
    )
    lang_window = Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text")
    exemplars = passages.withColumn(
        "bytes_before", F.sum(F.length("text")).over(lang_window) - F.length("text")
    )
    exemplars = exemplars.where(
        (F.col("bytes_before") < exemplar_bytes) & (F.length("text") > 0)
    )
    automata = sorted(
        exemplars.groupBy("lang")
        .applyInArrow(build_automaton, "lang string, n_bytes long, edges binary")
        .collect()
    )
    return LanguageModel(
        tuple(row.lang for row in automata),
        np.log2([row.n_bytes for row in automata]) + _PHRASE_LENGTH_BITS,
        spark.sparkContext.broadcast(
            [np.frombuffer(row.edges, EDGE_TYPE) for row in automata]
        ),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each row; see ``LanguageModel.predict``.

    Texts are neither truncated nor shuffled. Duplicate rows get the same result, null ids are
    preserved, other columns are ignored, and empty input returns no rows.
    """
    return docs.select(DOC_ID, model.predict().alias("verdict")).select(
        DOC_ID, "verdict.*"
    )


def filter_by_language(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows classified as a fitted language with a score of at least ``min_score``, preserving all columns.

    If the model has no languages, only texts without letters are dropped.
    """
    if not model.languages:
        return docs.where(_has_letter())
    rows = docs.select(
        row_struct(docs).alias("row"), evaluate_once(model.predict()).alias("verdict")
    )
    is_identified = (F.col("verdict.lang_pred") != UNDETERMINED) & (
        F.col("verdict.score") >= min_score
    )
    return rows.where(is_identified).select("row.*")


def _has_letter() -> Column:
    return F.coalesce(F.col("text").cast("string").rlike(r"\p{L}"), F.lit(False))
