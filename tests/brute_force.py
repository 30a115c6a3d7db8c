"""Brute-force Python reference implementations of the operators, independent of the library."""

import re
from collections import Counter

import numpy as np

REPAIR_RULES = (
    (r"[iI]\s?m", "I'm"),
    (r"[dD]on\s?t", "don't"),
    (r"[dD]id\s?nt", "didn't"),
    (r"[iI]\s?ve", "I've"),
    (r"(you|Y)\s?ve|Youve", "You've"),
    (r"[wW]as\s?nt", "wasn't"),
    (r"[dD]oes\s?nt", "doesn't"),
    (r"[sS]hould\s?nt", "shouldn't"),
    (r"[cC]an\s?t", "can't"),
    (r"[wW]on\s?t", "won't"),
    (r"[cC]ould\s?nt", "couldn't"),
    (r"[wW]ould\s?nt", "wouldn't"),
)


def repair(text):
    for pattern, replacement in REPAIR_RULES:
        text = re.sub(rf"(?<!\w)(?:{pattern})(?!\w)", replacement, text)
    return text


def apply_lexicon(text, lexicon):
    def get_replacement(match):
        return lexicon.get(match[0].lower().replace("’", "'"), match[0])

    return re.sub(r"\w+(?:['’]\w+)*", get_replacement, text)


def tidy(text):
    punctuation = ".!?;,"
    result = []
    for char, next_char in zip(text, text[1:] + " "):
        if char not in punctuation or next_char.isspace():
            result.append(char)
        elif next_char not in punctuation:
            result.append(char + " ")
    return "".join(result)


def clean(text, lexicon):
    return tidy(" ".join(apply_lexicon(repair(text or ""), lexicon).lower().split()))


def terms(text):
    words = re.findall(r"\w\w+", (text or "").lower())
    return words + [" ".join(bigram) for bigram in zip(words, words[1:])]


def term_counts(texts):
    return Counter(term for text in texts for term in terms(text))


def macro_f1(pairs):
    """Compute macro-F1 from (true, predicted) label pairs."""
    actual, predicted = map(Counter, zip(*pairs))
    true_positives = Counter(
        label for label, prediction in pairs if label == prediction
    )
    return np.mean(
        [
            2 * true_positives[label] / (actual[label] + predicted[label])
            for label in actual | predicted
        ]
    )


class LogisticProblem:
    """Summed log loss with an L2 penalty. Weights have one row per class, with the intercept in the last column."""

    def __init__(self, texts, labels, classes, vocabulary, penalty):
        term_index = {term: i for i, term in enumerate(vocabulary.terms)}
        entries = []
        for row, text in enumerate(texts):
            counts = Counter(
                term_index[term] for term in terms(text) if term in term_index
            )
            tfidf = {column: n * vocabulary.idf[column] for column, n in counts.items()}
            norm = np.linalg.norm(list(tfidf.values()))
            entries += [(row, column, value / norm) for column, value in tfidf.items()]
            entries.append((row, len(term_index), 1.0))
        self.rows, self.columns, self.values = map(np.array, zip(*entries))
        self.truth = np.equal.outer(classes, labels)
        self.ridge = np.append(np.full(len(term_index), penalty), 0.0)

    def loss(self, weights):
        log_loss = -np.log(self._probabilities(weights)[self.truth]).sum()
        return log_loss + (self.ridge * weights**2).sum() / 2

    def minimum(self):
        """Return the minimum loss, found by Newton's method with conjugate gradients."""
        weights = np.zeros((len(self.truth), len(self.ridge)))
        while True:
            step = self._newton_step(weights)
            loss = self.loss(weights)
            while self.loss(weights + step) > loss:
                step /= 2
            weights += step
            if loss - self.loss(weights) < 1e-7 * loss:
                return self.loss(weights)

    def _scores(self, weights):
        return np.array(
            [np.bincount(self.rows, self.values * w[self.columns]) for w in weights]
        )

    def _back(self, score_grads):
        weight_grads = [
            np.bincount(self.columns, self.values * grad[self.rows])
            for grad in score_grads
        ]
        return np.array(weight_grads)

    def _probabilities(self, weights):
        scores = self._scores(weights)
        exp_scores = np.exp(scores - scores.max(axis=0))
        return exp_scores / exp_scores.sum(axis=0)

    def _newton_step(self, weights):
        probs = self._probabilities(weights)
        residual = self._back(self.truth - probs) - self.ridge * weights
        step = np.zeros_like(weights)
        direction = residual
        tolerance = (residual**2).sum() * 1e-3
        while (squared_norm := (residual**2).sum()) > tolerance:
            weighted_scores = probs * self._scores(direction)
            hessian_product = (
                self._back(weighted_scores - probs * weighted_scores.sum(axis=0))
                + self.ridge * direction
            )
            step_size = squared_norm / (direction * hessian_product).sum()
            step = step + step_size * direction
            residual = residual - step_size * hessian_product
            direction = residual + (residual**2).sum() / squared_norm * direction
        return step
