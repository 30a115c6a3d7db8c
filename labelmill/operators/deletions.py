"""Score many word-deletion variants of a text with a TF-IDF classifier, without materializing the strings.

Deleting words creates no new unigrams, but it does create new bigrams. Each text is therefore tokenized once,
all of its word pairs are looked up once, and each variant only counts its remaining unigrams and bigrams.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from labelmill.functions.term_batches import TermFinder, split_words
from labelmill.operators.linear_model import TextClassifier
from labelmill.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

_COUNTS_IN_MEMORY = 1_000_000


def build_deletion_scorer(classifier: TextClassifier) -> "DeletionScorer":
    """Build a scorer that matches ``classifier.with_probabilities`` on lowercase texts."""
    vocabulary = classifier.vocabulary
    model = classifier.model
    # Append one zero-weight term to represent all out-of-vocabulary terms.
    weights = np.pad((model.coefficients * vocabulary.idf).T, ((0, 1), (0, 0)))
    squared_idf = np.append(vocabulary.idf**2, 0)
    return DeletionScorer(
        model.classes,
        TermFinder.of(vocabulary.terms),
        weights,
        squared_idf,
        model.intercepts,
    )


@dataclass(frozen=True, eq=False)
class DeletionScorer:
    """A linear model stored as the contribution of one occurrence of each term to the scores and squared norm."""

    classes: list[str]
    finder: TermFinder
    evidence: np.ndarray
    squares: np.ndarray
    intercepts: np.ndarray

    def probabilities(
        self, texts: pa.Array, feature_ids: pa.Array, variants: Iterable[np.ndarray]
    ) -> Iterator[np.ndarray]:
        """Yield ``probabilities[class, variant]`` for each text and its ``kept[variant, feature]`` mask.

        Each text is a list of ``splittable`` words, and ``feature_ids`` maps each word to its mask column.
        """
        positions, unigrams = split_words(texts.flatten())
        word_ids = self.finder.numbers(unigrams)
        word_features = feature_ids.flatten().to_numpy()[positions]
        ends = positions.searchsorted(texts.value_lengths().to_numpy().cumsum())
        for text_slice, kept in zip(map(slice, [0, *ends], ends), variants):
            scores = (
                self._scores(word_ids[text_slice], word_features[text_slice], kept)
                + self.intercepts[:, None]
            )
            exp_scores = np.exp(scores - scores.max(axis=0))
            yield exp_scores / exp_scores.sum(axis=0)

    def _scores(
        self, word_ids: np.ndarray, feature_ids: np.ndarray, kept: np.ndarray
    ) -> np.ndarray:
        # Prepend an out-of-vocabulary sentinel to each variant so that no bigram spans two variants.
        words, sequence = np.unique(
            np.append(len(self.finder.words), word_ids), return_inverse=True
        )
        unigram_ids = self.finder.of_word[words]
        bigram_ids = self.finder.of_pair(words[:, None], words).ravel()
        terms, columns = np.unique(
            np.append(unigram_ids, bigram_ids), return_inverse=True
        )
        weights = self.evidence[terms].T
        squared_idf = self.squares[terms]
        scores = []
        batch_size = _COUNTS_IN_MEMORY // max(len(sequence), len(terms)) + 1
        for start in range(0, len(kept), batch_size):
            mask = kept[start : start + batch_size].take(
                np.append(0, feature_ids), axis=1
            )
            mask[:, 0] = True
            tokens = np.tile(sequence, len(mask)).take(np.flatnonzero(mask))
            offsets = (np.arange(len(mask)) * len(terms)).repeat(mask.sum(axis=1))
            flat_idx = np.append(
                offsets + columns[tokens],
                offsets[1:] + columns[(tokens[:-1] + 1) * len(words) + tokens[1:]],
            )
            counts = np.bincount(
                flat_idx, np.ones(len(flat_idx)), len(mask) * len(terms)
            ).reshape(len(mask), -1)
            raw_scores = weights @ counts.T
            norms = np.sqrt(np.square(counts, out=counts) @ squared_idf)
            scores.append(raw_scores / np.where(norms > 0, norms, 1))
        return np.hstack(scores)
