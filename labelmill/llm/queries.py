"""Queries that apply each operator to a full corpus table. Every query takes ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.llm import sharding, toxicity
from labelmill.llm.corpus import DOC_ID, in_fold, read_corpus_table
from labelmill.llm.decontamination import find_benchmark_items
from labelmill.llm.embeddings import find_duplicate_vectors
from labelmill.llm.encoding import resolve_tokenizer_path
from labelmill.llm.language import fit_languages, identify_languages
from labelmill.llm.license_templates import CATEGORIES
from labelmill.llm.licenses import scan_licenses
from labelmill.llm.minhash import MinHash, find_duplicate_groups
from labelmill.llm.packing import list_pieces, pack_sequences
from labelmill.llm.token_counts import attribute_tokens
from labelmill.llm.token_files import read_token_files, write_token_files
from labelmill.runtime import unique_folder_path
from labelmill.sources.tables import repartition_if_small

TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2_048
SEQUENCE_END_ID = 1
STREAM_END_ID = 2
N_SHARDS = 24
SHARD_DIMENSIONS = ("lang", "source", "n_chars")
MIN_COSINE = 0.93


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to shards of equal row count and return each document's location."""
    sharded = sharding.assign_shards(
        read_corpus_table(spark, data_dir, "documents"), SHARD_DIMENSIONS, N_SHARDS
    )
    return sharding.write_shards(
        sharded, SHARD_DIMENSIONS, unique_folder_path(spark, "shards")
    ).select(
        DOC_ID,
        sharding.document_size().alias("size"),
        F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with Jaccard similarity >= 0.85 on three-word shingles and mark one per group as kept."""
    return find_duplicate_groups(
        _read_documents(spark, data_dir), MinHash(shingle_size=3, threshold=0.85)
    )


def tokens_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens, in total and per line."""
    counts = attribute_tokens(
        _read_documents(spark, data_dir), resolve_tokenizer_path(TOKENIZER)
    )
    return counts.withColumn("n_tokens", F.col("n_tokens").cast("long"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into training sequences and return each piece's location."""
    docs = read_corpus_table(spark, data_dir, "documents")
    sequences = pack_sequences(
        docs, resolve_tokenizer_path(TOKENIZER), SEQUENCE_TOKENS, SEQUENCE_END_ID
    )
    return list_pieces(sequences).drop("ids")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing at least half of a benchmark item and report the item with the highest coverage."""
    contamination = find_benchmark_items(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    best_match = F.get("matches", 0)
    return contamination.select(
        DOC_ID,
        "contaminated",
        F.size("matches").cast("long").alias("n_items"),
        best_match["item_id"].alias("item_id"),
        F.coalesce(best_match["coverage"], F.lit(0.0)).alias("coverage"),
        F.coalesce(F.array_size(best_match["tiles"]), F.lit(0))
        .cast("long")
        .alias("n_tiles"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a third of the labels for evaluation."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(1, 3)
    model = toxicity.fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").where(~held_out)
    )
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int")
    scores = toxicity.score_toxicity(docs, model)
    return scores.select(
        DOC_ID, held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def token_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as entropy-coded token files, then read them back and return one row per document."""
    output_dir = unique_folder_path(spark, "token-files")
    write_token_files(
        _read_documents(spark, data_dir),
        output_dir,
        resolve_tokenizer_path(TOKENIZER),
        STREAM_END_ID,
    )
    return read_token_files(spark, output_dir).select(
        DOC_ID, "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and the span of its most restrictive notice."""
    doc_notices = scan_licenses(_read_documents(spark, data_dir))

    def by_strictness(notice: Column) -> Column:
        return F.struct(
            F.array_position(F.lit(list(CATEGORIES)), notice["category"]),
            notice.alias("notice"),
        )

    return doc_notices.select(
        DOC_ID,
        F.size("notices").cast("long").alias("n_notices"),
        F.array_join(F.sort_array(F.array_distinct("notices.license")), " AND ").alias(
            "licenses"
        ),
        F.inline_outer(
            F.array(F.array_max(F.transform("notices", by_strictness))["notice"])
        ),
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with cosine similarity >= 0.93 within each label and mark one per group as kept."""
    return find_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), MIN_COSINE, group_col="label"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify every document's language, holding out a quarter of the labels for evaluation."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(2, 4)
    predictions = identify_languages(docs, fit_languages(docs.where(~held_out)))
    return predictions.select(DOC_ID, held_out.alias("held_out"), "lang_pred", "score")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_corpus_table(spark, data_dir, "documents"))
