"""Fixed-length transformer inputs, and token statistics for choosing the sequence length."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelmill.bounded import collect_bounded
from labelmill.functions.expressions import explode_records, sum_or_zero
from labelmill.functions.text import add_terminator
from labelmill.functions.wordpiece import UNK_TOKEN, encode_wordpiece
from labelmill.limits import MAX_SUBWORD_PIECES
from labelmill.names import SPLIT, TEXT
from labelmill.operators import lengths
from labelmill.operators.cleaning import Cleaner

SEQUENCE_LENGTH = 64

CLS_TOKEN = "[CLS]"
END = "[SEP]"
PAD_TOKEN = "[PAD]"
N_SPECIAL_TOKENS = 2


@dataclass(frozen=True)
class SubwordEncoder:
    """Encodes texts with a WordPiece vocabulary, within each partition and without a shuffle."""

    token_ids: Mapping[str, int]

    @classmethod
    def load(cls, vocab_df: DataFrame) -> "SubwordEncoder":
        """Load the vocabulary from a table of ``piece`` and ``token_id``."""
        max_pieces = MAX_SUBWORD_PIECES.of(vocab_df.sparkSession)
        token_ids = dict(
            collect_bounded(vocab_df.select("piece", "token_id"), max_pieces, "pieces")
        )
        missing_tokens = [
            token
            for token in (CLS_TOKEN, END, PAD_TOKEN, UNK_TOKEN)
            if token not in token_ids
        ]
        if missing_tokens:
            raise ValueError(
                f"The subword vocabulary lacks {', '.join(missing_tokens)}"
            )
        return cls(token_ids)

    def encode(
        self, df: DataFrame, text_col: str = TEXT, max_len: int = SEQUENCE_LENGTH
    ) -> DataFrame:
        """Add ``input_ids`` and ``attention_mask`` of length ``max_len``, and the untruncated ``n_tokens``."""
        if max_len < N_SPECIAL_TOKENS:
            raise ValueError(f"A sequence needs room for {CLS_TOKEN} and {END}")
        seq_len = F.least(_n_tokens(), F.lit(max_len)).cast("int")
        cls_id, sep_id, pad_id = (
            F.lit(self.token_ids[token]) for token in (CLS_TOKEN, END, PAD_TOKEN)
        )
        input_ids = F.concat(
            F.array(cls_id),
            F.slice("_pieces", 1, max_len - N_SPECIAL_TOKENS),
            F.array(sep_id),
            F.array_repeat(pad_id, max_len - seq_len),
        )
        mask = F.concat(
            F.array_repeat(F.lit(1), seq_len),
            F.array_repeat(F.lit(0), max_len - seq_len),
        )
        columns = {
            "n_tokens": _n_tokens(),
            "input_ids": input_ids,
            "attention_mask": mask,
        }
        return self._with_pieces(df, text_col).withColumns(columns).drop("_pieces")

    def clean_and_encode(
        self,
        df: DataFrame,
        cleaner: Cleaner,
        text_col: str = TEXT,
        max_len: int = SEQUENCE_LENGTH,
    ) -> DataFrame:
        """Clean and filter raw texts, add terminal punctuation to match pretraining data, and encode."""
        sentences = cleaner.clean(df, text_col).withColumn(
            text_col, add_terminator(F.col(text_col))
        )
        return self.encode(sentences, text_col, max_len)

    def length_profile(
        self, df: DataFrame, by: str = SPLIT, text_col: str = TEXT
    ) -> DataFrame:
        """Compute exact token count statistics and the share of unknown tokens per group."""
        known_pieces = F.array_remove("_pieces", self.token_ids[UNK_TOKEN])
        counts = (
            self._with_pieces(df.where(F.col(text_col).isNotNull()), text_col)
            .groupBy(by, _n_tokens().alias("length"))
            .agg(
                F.count("*").alias("n"),
                F.sum(F.size("_pieces") - F.size(known_pieces)).alias("unknown"),
            )
        )
        median, p95, p99 = lengths.length_quantiles(0.5, 0.95, 0.99)
        n_pieces = F.sum((F.col("length") - N_SPECIAL_TOKENS) * F.col("n"))
        ranked_df = lengths.with_ranks(counts, [by])
        return ranked_df.groupBy(by).agg(
            lengths.text_count().alias("n_texts"),
            lengths.mean_length().alias("mean_tokens"),
            median.alias("median_tokens"),
            p95.alias("p95_tokens"),
            p99.alias("p99_tokens"),
            F.max("length").alias("max_tokens"),
            F.try_divide(F.sum("unknown"), n_pieces).alias("unknown_share"),
        )

    def truncation_tradeoff(
        self,
        df: DataFrame,
        max_lens: Sequence[int] = (16, 32, 48, 64, 96, 128),
        text_col: str = TEXT,
    ) -> DataFrame:
        """Count truncated tokens and padding tokens for each candidate sequence length."""
        n_tokens = F.col("n_tokens")
        report = explode_records(
            {
                "max_len": max_len,
                "n_texts": F.count("*"),
                "n_truncated": F.count_if(n_tokens > max_len),
                "tokens_lost": sum_or_zero(F.greatest(n_tokens - max_len, F.lit(0))),
                "padding_tokens": sum_or_zero(F.greatest(max_len - n_tokens, F.lit(0))),
            }
            for max_len in max_lens
        )
        return (
            self._with_pieces(df, text_col)
            .select(_n_tokens().alias("n_tokens"))
            .agg(report)
        )

    def _with_pieces(self, df: DataFrame, text_col: str) -> DataFrame:
        return df.withColumn(
            "_pieces", encode_wordpiece(F.col(text_col), self.token_ids)
        )


def _n_tokens() -> Column:
    return (F.size("_pieces") + N_SPECIAL_TOKENS).cast("long")
