"""Weak supervision for toxicity: lexicon and regex labeling functions that each vote on a text."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelmill.llm.batches import Ragged, chunk_batches
from labelmill.llm.words import HashIndex, Words, plain_stems, plain_words

Splitter = Callable[[pa.Array], Words]

# Abusive English words by category. Lexicons for other languages are mined from labelled documents.
LEXICONS = {
    "insults": "clown cretin dumbass fool idiot idiots imbecile jerk loser losers moron morons".split(),
    "contempt": "brainless disgusting dumb idiotic pathetic repulsive stupid vile worthless".split(),
    "dehumanising": "filth garbage parasite parasites scum subhuman trash vermin".split(),
    "profanity": "asshole bastard bitch bullshit fuck fucker fucking shit shitty".split(),
}

# RE2 patterns that match abusive phrases.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:['’]re| are)?(?: such| so)?(?: an?)? (?:idiot|moron|loser|stupid|pathetic|trash)",
    "dismissal": r"(?i)\b(?:shut up|get lost|drop dead|go to hell|screw you|nobody (?:likes|wants) you)\b",
    "threat": r"(?i)\b(?:(?:will|['’]ll|gonna|going to) (?:kill|hurt|beat|destroy) you|kill yourself)\b",
    "masked_profanity": r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole)",
}

MAX_CANDIDATE_WORDS = 50_000
_MIN_PRECISION = 0.5
_PRIOR_NON_TOXIC_COUNT = 2
_COUNT_BATCH_BYTES = 4 << 20


class LabelingFunctions:
    """A set of labeling functions, one per lexicon and one per regex pattern."""

    def __init__(
        self, lexicons: Mapping[str, Sequence[str]], patterns: Mapping[str, str]
    ):
        self.names = [*lexicons, *patterns]
        self.words = sorted({word for lexicon in lexicons.values() for word in lexicon})
        self._patterns = list(patterns.values())
        self._index = HashIndex(hash_words(self.words))
        self._is_listed = [
            np.isin(self._index.hashes, hash_words(lexicon))
            for lexicon in lexicons.values()
        ]

    def votes(self, texts: pa.Array) -> np.ndarray:
        """Return a bitmask per text, with a bit set for each labeling function that flags it as toxic."""
        word_ids = lookup_word_ids(plain_words(texts).hashes, self._index)
        lexicon_hits = [
            word_ids.with_values(mask[word_ids.values]).sums() > 0
            for mask in self._is_listed
        ]
        votes = np.column_stack([*lexicon_hits, *self.pattern_hits(texts)])
        return votes @ (1 << np.arange(len(self.names)))

    def pattern_hits(self, texts: pa.Array) -> list[np.ndarray]:
        """Return a boolean mask of the matching texts for each pattern."""
        return [
            pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
            for pattern in self._patterns
        ]


def hash_words(words: Sequence[str]) -> np.ndarray:
    """Return the hashes that the tokenizer produces for these words."""
    return plain_words(pa.array(words, pa.string())).hashes.values


def lookup_word_ids(word_hashes: Ragged, index: HashIndex) -> Ragged:
    """Map each text's word hashes to their IDs in the index, dropping unknown words."""
    positions, word_ids = index.find(word_hashes.values)
    return Ragged(word_ids, np.searchsorted(positions, word_hashes.offsets))


def mine_toxic_words(
    examples: DataFrame, per_text: int, max_words: int, split: Splitter = plain_words
) -> list[str]:
    """Mine the words most predictive of ``toxic`` from distinct ``text`` rows, best first.

    A word is a candidate if most texts containing it are toxic. Many rare words qualify by chance, or
    because a toxic text has near-duplicates. To filter these out, each toxic text selects only its top
    ``per_text`` candidates, and only words selected by multiple texts are kept.
    """
    candidates = _candidate_word_hashes(examples, split)
    index = HashIndex(candidates)
    rank_by_id = np.argsort(candidates)

    def select_top_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            words = split(chunk["text"])
            positions, word_ids = index.find(words.hashes.values)
            ranks = Ragged(
                rank_by_id[word_ids], np.searchsorted(positions, words.hashes.offsets)
            )
            position_by_rank = dict(zip(ranks.values.tolist(), positions.tolist()))
            top_positions = [
                position_by_rank[rank]
                for row in ranks.distinct()
                for rank in row[:per_text].tolist()
            ]
            yield pa.record_batch({"word": words.spellings(top_positions)})

    top_words_df = (
        examples.where("toxic")
        .select("text")
        .mapInArrow(select_top_candidates, "word string")
    )
    return _top_repeated_words(top_words_df.groupBy("word").count(), max_words)


def mine_toxic_stem_variants(
    examples: DataFrame, texts: DataFrame, max_words: int
) -> list[str]:
    """Mine the stems most predictive of ``toxic`` in ``examples`` and return their variants in ``texts``.

    In a highly inflected language with few labels, no single word form is frequent enough to be
    selected, but its stem is. ``texts`` needs no labels. Variants are sorted by descending frequency,
    and those found in more non-toxic than toxic examples are excluded.
    """
    index = HashIndex(
        hash_words(
            mine_toxic_words(
                examples, per_text=1, max_words=max_words, split=plain_stems
            )
        )
    )

    def extract_variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            words = plain_words(chunk["text"])
            positions, _ = index.find(words.stems().hashes.values)
            rows = words.hashes.row_numbers()[positions]
            matches = pa.table(
                {
                    "row": rows,
                    "word": words.spellings(positions),
                    "toxic": chunk["toxic"].take(rows),
                }
            )
            yield from matches.group_by(matches.column_names).aggregate(
                []
            ).drop_columns("row").to_batches()

    combined_df = examples.select("text", "toxic").unionByName(
        texts.select("text"), allowMissingColumns=True
    )
    variants = combined_df.mapInArrow(
        extract_variants, "word string, toxic boolean"
    ).groupBy("word")
    n_unlabelled, n_non_toxic, n_toxic = (
        F.count_if(F.col("toxic").eqNullSafe(label)) for label in (None, False, True)
    )
    return _top_repeated_words(
        variants.agg(F.when(n_toxic >= n_non_toxic, n_unlabelled).alias("count")),
        max_words,
    )


def _top_repeated_words(counts_df: DataFrame, max_words: int) -> list[str]:
    """Return up to ``max_words`` words with a ``count`` above 1, most frequent first."""
    return [
        row.word
        for row in counts_df.where(F.col("count") > 1)
        .orderBy(F.desc("count"), "word")
        .take(max_words)
    ]


def _candidate_word_hashes(examples: DataFrame, split: Splitter) -> np.ndarray:
    """Return the hashes of words that occur mostly in toxic texts, by descending smoothed precision."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, max_bytes=_COUNT_BATCH_BYTES):
            word_hashes = split(chunk["text"]).hashes.distinct()
            is_toxic = np.repeat(
                chunk["toxic"].to_numpy(zero_copy_only=False), word_hashes.lengths
            )
            encoded = pa.array(word_hashes.values.view(np.int64)).dictionary_encode()
            word_ids, n_words = encoded.indices.to_numpy(), len(encoded.dictionary)
            n_texts, n_toxic = (
                np.bincount(ids, minlength=n_words)
                for ids in (word_ids, word_ids[is_toxic])
            )
            yield pa.record_batch(
                {"word": encoded.dictionary, "n_texts": n_texts, "n_toxic": n_toxic}
            )

    precision = F.sum("n_toxic") / (F.sum("n_texts") + _PRIOR_NON_TOXIC_COUNT)
    counts_df = examples.select("text", "toxic").mapInArrow(
        count_words, "word long, n_texts long, n_toxic long"
    )
    candidates_df = (
        counts_df.groupBy("word")
        .agg(precision.alias("precision"))
        .where(F.col("precision") >= _MIN_PRECISION)
    )
    top_candidates = (
        candidates_df.orderBy(F.desc("precision"), "word")
        .limit(MAX_CANDIDATE_WORDS)
        .toArrow()
    )
    return top_candidates["word"].to_numpy().view(np.uint64)
