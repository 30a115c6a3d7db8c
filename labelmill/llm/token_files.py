"""Store a corpus as a single stream of entropy-coded token ids, sorted by ascending ``doc_id``.

A token folder contains two Parquet tables:

``frequencies``
    ``token_id`` and ``frequency``: the static, corpus-wide frequency table shared by all blocks.
``blocks``
    ``start`` (the block's token offset in the stream), ``n_tokens``, the ``doc_ids`` and
    ``doc_lengths`` of its documents, the rANS ``words`` and their ``checkpoints``.

Blocks are independent, so any task can decode any block. A checkpoint stores the coder states, the
word offset and the CRC-32 of the ids up to the next checkpoint, so readers can seek within a block.
"""

import itertools
import operator
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from labelmill.bounded import create_local_df
from labelmill.llm.batches import Ragged, chunk_batches
from labelmill.llm.corpus import DOC_ID, row_key, document_text
from labelmill.llm.encoding import ENCODE_BYTES, broadcast_encoder
from labelmill.llm.ordering import with_prefix_sums
from labelmill.llm.rans import Checkpoint, RansCoder, normalize_frequencies
from labelmill.llm.steps import scratch_tables

BLOCK_TOKENS = 1 << 20
BLOCK_SCHEMA = (
    "start long, n_tokens long, doc_ids array<long>, doc_lengths array<long>, words binary, checkpoints "
    "array<struct<first_id: long, n_ids: long, first_word: long, states: binary, ids_crc32: long>>"
)

# Each block is a row of about 1 MB, so the Parquet writer must check its buffer sizes after every row.
_BLOCK_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Tokenize each text in full, append ``end_id``, and write the ids to a new token folder.

    A null or empty text produces only ``end_id``. Null document ids sort first, and duplicate ids are
    ordered deterministically based on their text. A block contains all documents that start in the same
    range of ``block_tokens`` offsets, regardless of their length. Empty input produces a folder with no
    blocks. Other columns are ignored. Texts are tokenized once, and only their token ids are shuffled.
    """
    spark = docs.sparkSession
    get_encoder = broadcast_encoder(spark, tokenizer_path)
    vocab_size = max(get_encoder().n_ids, end_id + 1)
    id_type = np.min_scalar_type(vocab_size - 1)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = get_encoder()
        for chunk in chunk_batches(batches, max_bytes=ENCODE_BYTES):
            ids = encoder.ids(chunk["text"], end_id)
            downcast_ids = ids.with_values(ids.values.astype(id_type))
            yield pa.record_batch(
                {
                    "key": chunk["key"],
                    "n_tokens": ids.lengths,
                    "ids": downcast_ids.to_binary(),
                }
            )

    texts_df = docs.select(row_key().alias("key"), document_text())
    with scratch_tables(spark, "tokens") as materialize:
        tokenized_df = materialize(
            texts_df.mapInArrow(
                tokenize_partition,
                texts_df.schema[:1].add("n_tokens", "long").add("ids", "binary"),
            )
        )
        frequencies = normalize_frequencies(
            _count_ids(tokenized_df, vocab_size, id_type)
        )
        seen_ids = np.flatnonzero(frequencies)
        frequencies_df = create_local_df(
            spark,
            {"token_id": seen_ids, "frequency": frequencies[seen_ids]},
            "token_id long, frequency long",
        )
        frequencies_df.coalesce(1).write.parquet(f"{folder}/frequencies")
        n_tokens = F.col("n_tokens")
        sorted_df, _ = with_prefix_sums(
            tokenized_df,
            "key",
            {"start": n_tokens},
            row_bytes=n_tokens * id_type.itemsize,
        )
        blocks_df = _blocks(
            sorted_df, spark.sparkContext.broadcast(frequencies), id_type, block_tokens
        )
        blocks_df.write.options(**_BLOCK_OPTIONS).parquet(f"{folder}/blocks")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decode a token folder into one row per document with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``ids`` contains little-endian 32-bit integers. A checksum mismatch in any block fails the read.
    """
    frequencies = _broadcast_frequencies(spark, folder)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = RansCoder(frequencies.value)
        for block in _iter_rows(batches):
            segments = [
                coder.decode(block["words"], Checkpoint(**fields))
                for fields in block["checkpoints"]
            ]
            ids = Ragged.of_lengths(
                np.concatenate(segments), np.array(block["doc_lengths"])
            )
            yield pa.record_batch(
                {
                    DOC_ID: pa.array(block["doc_ids"], pa.int64()),
                    "start": block["start"] + ids.offsets[:-1],
                    "n_tokens": ids.lengths,
                    "ids": ids.to_binary(),
                }
            )

    blocks_df = spark.read.schema(BLOCK_SCHEMA).parquet(f"{folder}/blocks")
    return blocks_df.mapInArrow(
        decode_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_token_range(
    spark: SparkSession, folder: str, start: int, stop: int
) -> DataFrame:
    """Return the token ids at offsets ``[start, stop)`` as rows of ``start`` and ``ids``.

    Only the blocks in that range are read, and each is decoded from the nearest checkpoint.
    """
    frequencies = _broadcast_frequencies(spark, folder)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = RansCoder(frequencies.value)
        for block in _iter_rows(batches):
            for checkpoint in (Checkpoint(**fields) for fields in block["checkpoints"]):
                offset = block["start"] + checkpoint.first_id
                low = max(start, offset)
                high = min(stop, offset + checkpoint.n_ids)
                if low < high:
                    ids = coder.decode(block["words"], checkpoint)[
                        low - offset : high - offset
                    ]
                    yield pa.record_batch({"start": [low], "ids": [ids.tobytes()]})

    blocks_df = (
        spark.read.schema(BLOCK_SCHEMA)
        .parquet(f"{folder}/blocks")
        .where(F.col("start") < stop)
    )
    first_block_start = (
        blocks_df.where(F.col("start") <= start).agg(F.max("start")).first()[0] or 0
    )
    return blocks_df.where(F.col("start") >= first_block_start).mapInArrow(
        decode_partition, "start long, ids binary"
    )


def _count_ids(
    tokenized_df: DataFrame, vocab_size: int, id_type: np.dtype
) -> np.ndarray:
    """Count occurrences of each token id. Each task pre-aggregates, so the vocabulary size bounds the output."""

    def count_partition_ids(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for chunk in chunk_batches(batches, "ids", ENCODE_BYTES):
            counts += np.bincount(
                Ragged.of_binary(chunk["ids"], id_type).values, minlength=vocab_size
            )
        yield pa.record_batch(
            {"token_id": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    totals_df = (
        tokenized_df.select("ids")
        .mapInArrow(count_partition_ids, "token_id long, n long")
        .groupBy("token_id")
        .sum("n")
    )
    return _to_dense_frequencies(totals_df)


def _to_dense_frequencies(df: DataFrame) -> np.ndarray:
    token_ids, frequencies = (column.to_numpy() for column in df.toArrow().columns)
    dense = np.zeros(token_ids.max(initial=0) + 1, np.int64)
    dense[token_ids] = frequencies
    return dense


def _broadcast_frequencies(spark: SparkSession, folder: str) -> Broadcast:
    frequencies_df = spark.read.parquet(f"{folder}/frequencies").select(
        "token_id", "frequency"
    )
    return spark.sparkContext.broadcast(_to_dense_frequencies(frequencies_df))


def _blocks(
    sorted_df: DataFrame, frequencies: Broadcast, id_type: np.dtype, block_tokens: int
) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(BLOCK_SCHEMA))

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        coder = RansCoder(frequencies.value)
        for documents in _group_into_blocks(batches, block_tokens):
            ids = Ragged.of_binary(documents["ids"], id_type)
            words, checkpoints = coder.encode(ids.values)
            block = {
                "start": documents["start"][0].as_py(),
                "n_tokens": len(ids.values),
                "doc_ids": documents[DOC_ID].to_pylist(),
                "doc_lengths": ids.lengths,
                "words": words,
                "checkpoints": [checkpoint._asdict() for checkpoint in checkpoints],
            }
            yield pa.RecordBatch.from_pylist([block], schema)

    return sorted_df.select("key.doc_id", "start", "ids").mapInArrow(
        compress_partition, BLOCK_SCHEMA
    )


def _group_into_blocks(
    batches: Iterable[pa.RecordBatch], block_tokens: int
) -> Iterator[pa.Table]:
    """Group the documents of a sorted partition into blocks by ``start // block_tokens``."""

    def iter_block_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            block_ranges = np.unique(
                batch["start"].to_numpy() // block_tokens,
                return_index=True,
                return_counts=True,
            )
            for block_id, offset, n_rows in zip(*block_ranges):
                yield block_id, batch.slice(offset, n_rows)

    for _, block_slices in itertools.groupby(
        iter_block_slices(), operator.itemgetter(0)
    ):
        yield pa.Table.from_batches([batch_slice for _, batch_slice in block_slices])


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row_idx in range(len(batch)):
            yield from batch.slice(row_idx, 1).to_pylist()
