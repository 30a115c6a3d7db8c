"""Apostrophe repair and the default expansion lexicon for English contractions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from labelmill.functions.characters import NON_WORD, REST_OF_WORD, SPACE, WORD
from labelmill.functions.expressions import literal_lookup
from labelmill.functions.tokens import TokenPattern

# Default repair rules, mapping each contraction to its case-sensitive misspellings.
# A space matches zero or one whitespace character.
CONTRACTION_MISSPELLINGS = {
    "I'm": ("i m", "I m"),
    "don't": ("don t", "Don t"),
    "didn't": ("did nt", "Did nt"),
    "I've": ("i ve", "I ve"),
    "You've": ("you ve", "Youve", "Y ve"),
    "wasn't": ("was nt", "Was nt"),
    "doesn't": ("does nt", "Does nt"),
    "shouldn't": ("should nt", "Should nt"),
    "can't": ("can t", "Can t"),
    "won't": ("won t", "Won t"),
    "couldn't": ("could nt", "Could nt"),
    "wouldn't": ("would nt", "Would nt"),
}

_CORRECTION_BY_MISSPELLING = {
    variant: correction
    for correction, misspellings in CONTRACTION_MISSPELLINGS.items()
    for spelling in misspellings
    for variant in (spelling, spelling.replace(" ", ""))
}

# Regular contractions as (suffix, expansion, space-separated stems).
_REGULAR_FORMS = (
    ("'d", "would", "he I it she that there they we who you"),
    ("'ll", "will", "he I it she that there they we who you"),
    ("'m", "am", "I"),
    ("'re", "are", "they we what who you"),
    ("'s", "is", "he here it she that there what where who"),
    ("'ve", "have", "could I might must should they we who would you"),
    (
        "n't",
        "not",
        "are could did do does had has have is might must need should was were would",
    ),
    ("n't've", "not have", "could should would"),
)
_IRREGULAR_FORMS = {
    "can't": "cannot",
    "let's": "let us",
    "shan't": "shall not",
    "won't": "will not",
}

ENGLISH_EXPANSIONS = _IRREGULAR_FORMS | {
    stem.lower() + suffix: f"{stem} {expansion}"
    for suffix, expansion, stems in _REGULAR_FORMS
    for stem in stems.split()
}


def _build_misspelling_pattern() -> TokenPattern:
    misspellings = [
        spelling for group in CONTRACTION_MISSPELLINGS.values() for spelling in group
    ]
    first_chars = "".join(sorted({spelling[0] for spelling in misspellings}))
    alternatives = "|".join(
        spelling.replace(" ", f"{SPACE}?") for spelling in misspellings
    )
    token_regex = f"(?=[{first_chars}])(?:{alternatives})(?!{WORD})"
    return TokenPattern(
        token=token_regex,
        gap=f"(?:{NON_WORD}(?:(?={token_regex})|{REST_OF_WORD}))++",
        fold=lambda spelling: F.regexp_replace(spelling, SPACE, " "),
    )


_MISSPELLING_PATTERN = _build_misspelling_pattern()


def repair_contractions(text: Column) -> Column:
    """Restore missing apostrophes in contractions such as ``im`` and ``did nt``, matching whole words.

    Rules never overlap or match each other's output, so a single pass is equivalent to applying
    them sequentially.
    """
    return _MISSPELLING_PATTERN.replace(
        text, literal_lookup(_CORRECTION_BY_MISSPELLING)
    )


def repairs_needed(text: Column) -> Column:
    """Return an array of the contractions that ``repair_contractions`` would restore, one per match."""
    return F.transform(
        _MISSPELLING_PATTERN.keys(text), literal_lookup(_CORRECTION_BY_MISSPELLING)
    )
