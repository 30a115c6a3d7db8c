"""Java regex character classes shared by all text transformations.

Java's built-in ``\\s``, ``\\w`` and ``\\b`` miss the no-break space and treat combining marks as part
of a word, so the classes are defined explicitly.
"""

# Unicode White_Space plus the separators U+001C to U+001F.
_WHITESPACE_CHARS = r"\p{Z}\t\n\x0b\f\r\x1c\x1d\x1e\x1f\x85"
SPACE = f"[{_WHITESPACE_CHARS}]"
NON_SPACE = f"[^{_WHITESPACE_CHARS}]"
SPACE_CHARACTERS = "".join(
    filter(str.isspace, map(chr, range(ord("\N{IDEOGRAPHIC SPACE}") + 1)))
)

# Unicode letters, Unicode numbers and the underscore.
_WORD_CHARS = r"\p{L}\p{N}_"
WORD = f"[{_WORD_CHARS}]"
NON_WORD = f"[^{_WORD_CHARS}]"
# Zero or more word characters. Matching [a-z] first avoids a Unicode lookup for most characters.
REST_OF_WORD = f"(?>[a-z]*{WORD}*)"

CURLY_APOSTROPHE = "\N{RIGHT SINGLE QUOTATION MARK}"
APOSTROPHE = f"['{CURLY_APOSTROPHE}]"

# Punctuation marks that are collapsed and followed by a space during cleaning.
_PUNCTUATION_CHARS = ".!?;,"
PUNCTUATION = f"[{_PUNCTUATION_CHARS}]"
PUNCTUATION_OR_SPACE = f"[{_PUNCTUATION_CHARS}{_WHITESPACE_CHARS}]"
SENTENCE_TERMINATORS = (".", "!", "?")
