"""Detect license notices in text: retrieve candidate templates with MinHash LSH, then verify by containment.

Templates are grouped into size classes. For each class, the text is scanned with sliding windows that
overlap by 50% and are twice as long as the longest notice in the class, so every notice fits entirely
in one window. Shingles that appear in no template are filtered out first. This leaves containment
unchanged, can only increase Jaccard similarity, and leaves most windows with too few shingles to
need a signature. No shuffle is required.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from labelmill.llm.batches import Ragged, concat_ranges, chunk_texts
from labelmill.llm.corpus import DOC_ID, document_text
from labelmill.llm.license_templates import TEMPLATES, LicenseTemplate
from labelmill.llm.words import HashIndex, plain_words, hash_shingles

SHINGLE_SIZE = 2
MIN_CONTAINMENT = 0.8
MISS_RATE = 1e-6

# Cap the index size, since every task gets a copy. Each template adds its shingles and hundreds of band keys.
MAX_TEMPLATES = 5_000
MAX_TEMPLATE_CHARACTERS = 8_000_000

# A notice may be longer than its template by this factor, to allow for inserted names and dates.
_INSERTION_MARGIN = 1.25
_MIN_STRIDE = 8
# Each band holds two 32-bit MinHash values, so it can be viewed as a single 64-bit key.
_BAND_SIZE = 2

_NOTICES_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "category": pa.string(),
            "containment": pa.float64(),
            "char_start": pa.int64(),
            "char_end": pa.int64(),
        }
    )
)


class _Match(NamedTuple):
    """A matched template, with the positions of the first and last matching shingles in the text."""

    template: int
    n_shared: int
    n_missing: int
    first: int
    last: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_containment: float = MIN_CONTAINMENT,
    miss_rate: float = MISS_RATE,
) -> DataFrame:
    """Return each row's ``doc_id`` and its license ``notices``, ordered by position in the text.

    Each notice has the template's ``license`` and ``category``, its ``containment`` (the fraction of
    the template's word bigrams found in a single window, ignoring case and punctuation) and its span
    from ``char_start`` to ``char_end`` (exclusive). If several templates match the same passage, the
    one with the highest count of shared minus missing bigrams is selected. For a window that meets
    ``min_containment``, the probability of failing to retrieve the template is at most ``miss_rate``.

    Null or empty texts have no notices, and long texts are never truncated. Duplicate rows get the
    same result, null ids are preserved, other columns are ignored, and empty input gives empty output.
    """
    scanner = LicenseScanner(templates, min_containment, miss_rate)

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                notices
                for chunk in chunk_texts(texts)
                for notices in scanner.notices(chunk)
            ],
            _NOTICES_TYPE,
        )

    return docs.select(
        DOC_ID,
        F.arrow_udf(scan, from_arrow_type(_NOTICES_TYPE))(document_text()).alias(
            "notices"
        ),
    )


def min_bands_required(similarity: float, miss_rate: float) -> int:
    """Return the fewest LSH bands with a false negative rate within ``miss_rate`` at this Jaccard similarity."""
    return math.ceil(math.log(miss_rate) / math.log1p(-(similarity**_BAND_SIZE)))


class LicenseScanner:
    """An LSH index of license templates, small enough to be serialized with every task."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        min_containment: float,
        miss_rate: float,
    ):
        if not (0 < min_containment <= 1 and 0 < miss_rate < 1):
            raise ValueError(
                "The containment and the miss rate must lie between 0 and 1"
            )
        n_characters = sum(len(template.text) for template in templates)
        if len(templates) > MAX_TEMPLATES or n_characters > MAX_TEMPLATE_CHARACTERS:
            raise ValueError(
                f"Expected at most {MAX_TEMPLATES} templates of {MAX_TEMPLATE_CHARACTERS} characters"
            )
        self._names = [(template.license, template.category) for template in templates]
        words = plain_words(
            pa.array([template.text for template in templates], pa.string())
        )
        template_shingles = hash_shingles(words.hashes, SHINGLE_SIZE)
        self._known = HashIndex(template_shingles.values)
        by_stride = defaultdict(dict)
        for template_id, shingles in enumerate(template_shingles):
            if len(shingles):
                stride = 1 << math.ceil(math.log2(len(shingles) * _INSERTION_MARGIN))
                by_stride[max(stride, _MIN_STRIDE)][template_id] = frozenset(
                    shingles.tolist()
                )
        self._classes = [
            _SizeClass(*entry, min_containment, miss_rate)
            for entry in by_stride.items()
        ]

    def notices(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the license notices found in each text."""
        words = plain_words(texts)
        shingles = hash_shingles(words.hashes, SHINGLE_SIZE)
        positions, _ = self._known.find(shingles.values)
        known = Ragged(positions, np.searchsorted(positions, shingles.offsets))
        notices_by_row = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(known.lengths):
            hits = list(
                zip(
                    (known[row] - shingles.offsets[row]).tolist(),
                    shingles.values[known[row]].tolist(),
                )
            )
            matches = _suppress_overlapping_matches(
                {m for size_class in self._classes for m in size_class.matches(hits)}
            )
            starts, ends = words.character_offsets(row) if matches else ((), ())
            for match in matches:
                containment = match.n_shared / (match.n_shared + match.n_missing)
                span = int(starts[match.first]), int(
                    ends[match.last + SHINGLE_SIZE - 1]
                )
                notices_by_row[row].append(
                    (*self._names[match.template], containment, *span)
                )
        return notices_by_row


class _SizeClass:
    """An LSH band index of the templates whose notices fit within ``stride`` shingles."""

    def __init__(
        self,
        stride: int,
        templates: dict[int, frozenset],
        min_containment: float,
        miss_rate: float,
    ):
        self._stride, self._templates = stride, templates
        self._shingles = frozenset().union(*templates.values())
        self._needed = {
            i: math.ceil(round(min_containment * len(shingles), 9))
            for i, shingles in templates.items()
        }
        self._fewest_needed = min(self._needed.values())
        # Worst case: a full window has only the required number of template shingles, and the rest do not match.
        min_similarity = min(
            n_required / (2 * stride + len(templates[i]) - n_required)
            for i, n_required in self._needed.items()
        )
        n_hashes = _BAND_SIZE * min_bands_required(min_similarity, miss_rate)
        self._factors, self._addends = np.random.RandomState(stride).randint(
            0, 1 << 32, (2, n_hashes), np.uint32
        )
        keys = np.concatenate(
            [self._band_keys(shingles) for shingles in templates.values()]
        )
        order = keys.argsort()
        self._keys = keys[order]
        self._owners = np.repeat(list(templates), n_hashes // _BAND_SIZE)[order]

    def matches(self, hits: list[tuple[int, int]]) -> Iterator[_Match]:
        """Yield verified template matches for each window, given the (position, hash) of each known shingle."""
        windows = defaultdict(list)
        for position, shingle in hits:
            if shingle in self._shingles:
                for window in {
                    position // self._stride,
                    max(0, position // self._stride - 1),
                }:
                    windows[window].append((position, shingle))
        for window in set(map(tuple, windows.values())):
            window_shingles = frozenset(shingle for _, shingle in window)
            for template_id in (
                self._retrieve(window_shingles)
                if len(window_shingles) >= self._fewest_needed
                else ()
            ):
                shared = window_shingles & self._templates[template_id]
                if len(shared) >= self._needed[template_id]:
                    span = _shortest_span(
                        [hit for hit in window if hit[1] in shared], len(shared)
                    )
                    yield _Match(
                        template_id,
                        len(shared),
                        len(self._templates[template_id]) - len(shared),
                        *span,
                    )

    def _retrieve(self, window_shingles: frozenset) -> set[int]:
        keys = self._band_keys(window_shingles)
        starts, stops = (
            np.searchsorted(self._keys, keys, side) for side in ("left", "right")
        )
        return set(self._owners[concat_ranges(starts, stops - starts)].tolist())

    def _band_keys(self, shingle_set: frozenset) -> np.ndarray:
        values = np.fromiter(shingle_set, np.uint64).astype(np.uint32)
        return (
            (values[:, None] * (self._factors | 1) + self._addends)
            .min(axis=0)
            .view(np.uint64)
        )


def _shortest_span(hits: list[tuple[int, int]], n_distinct: int) -> tuple[int, int]:
    """Return the first and last positions of the shortest span containing every distinct shingle."""
    spans, shingle_counts, start = [], Counter(), 0
    for position, shingle in hits:
        shingle_counts[shingle] += 1
        while shingle_counts[hits[start][1]] > 1:
            shingle_counts[hits[start][1]] -= 1
            start += 1
        if len(shingle_counts) == n_distinct:
            spans.append((hits[start][0], position))
    return min(spans, key=lambda span: span[1] - span[0])


def _suppress_overlapping_matches(matches: set[_Match]) -> list[_Match]:
    """Greedily select matches by score, skipping any whose span is already at least half covered."""
    selected, covered = [], set()
    for match in sorted(
        matches,
        key=lambda match: (
            match.n_missing - match.n_shared,
            match.last - match.first,
            match,
        ),
    ):
        span = range(match.first, match.last + 1)
        if 2 * len(covered.intersection(span)) < len(span):
            selected.append(match)
            covered.update(span)
    return sorted(selected, key=lambda match: match.first)
