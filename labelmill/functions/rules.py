"""User-defined rewrite rules: Perl-style regexes applied in order."""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Make \w, \s and \b Unicode-aware, and let the dot match anything except a line feed.
_PERL_FLAGS = "(?Ud)"
_ESCAPE_OR_BRACKET_CLASS = re.compile(r"\\.|\[(\^?\]?(?:\\.|[^\]\\])*)\]", re.DOTALL)
_ESCAPE_OR_SET_OPERATOR = re.compile(r"(\\.)|[\[&]", re.DOTALL)
_GROUP_OR_SPECIAL = re.compile(r"(\$[1-9])|[$\\0-9]")


def _escape_unless_group_ref(match: re.Match) -> str:
    return match[1] or "\\" + match[0]


def _escape_bracket_class(match: re.Match) -> str:
    """Escape ``[`` and ``&&`` in a character class: they are literals in Perl but set operators in Java."""
    if match[1] is None:
        return match[0]
    return "[" + _ESCAPE_OR_SET_OPERATOR.sub(_escape_unless_group_ref, match[1]) + "]"


@dataclass(frozen=True)
class RegexRule:
    """Replace all matches of ``regex``. In ``replacement`` only ``$1`` to ``$9`` are special."""

    regex: str
    replacement: str

    def apply(self, text: Column) -> Column:
        pattern = _PERL_FLAGS + _ESCAPE_OR_BRACKET_CLASS.sub(
            _escape_bracket_class, self.regex
        )
        replacement = _GROUP_OR_SPECIAL.sub(_escape_unless_group_ref, self.replacement)
        return F.regexp_replace(text, pattern, replacement)


def rewrite(text: Column, rules: Iterable[RegexRule]) -> Column:
    """Apply each rule once, in order, to the output of the previous rule."""
    return reduce(lambda acc, rule: rule.apply(acc), rules, text)
