"""DuckDB SQL for the steps that many queries share.

This reference implementation is deliberately simple (e.g. it applies rules sequentially) so it can
verify the optimized Spark code. Each builder takes a relation with a ``text`` column and returns a
relation with that column rewritten.
"""

from labelmill.functions.contractions import CONTRACTION_MISSPELLINGS

SPACE = r"\t-\r\x1c-\x1f\x85\p{Z}"
WORD = r"\p{L}\p{N}_"
JOINED_WORD = rf"[{WORD}]+(?:[''’][{WORD}]+)*"

_CASED = r"\p{Lu}\p{Ll}\p{Lt}"
_CASE_IGNORABLE = r"\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}.:''’"

STATUS = """CASE WHEN text = '' THEN 'empty' WHEN length(text) < 15 THEN 'too_short'
    WHEN length(text) > 300 THEN 'too_long' ELSE 'ok' END"""

LENGTH_SUMMARY = """avg(length(text)) AS mean_len,
    quantile_cont(length(text), 0.25) AS q1_len,
    quantile_cont(length(text), 0.5) AS median_len,
    quantile_cont(length(text), 0.75) AS q3_len"""

TRAIN = "(FROM examples WHERE split = 'train')"
LABELLED_TRAIN = "(FROM examples WHERE split = 'train' AND emotion IS NOT NULL)"


def quoted(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def lower(value: str) -> str:
    """Apply full Unicode lowercasing, which differs from DuckDB's for dotted I and final sigma."""
    word_end = f"[{_CASE_IGNORABLE}]*(?:$|[^{_CASED}{_CASE_IGNORABLE}])"
    sigma_expr = rf"regexp_replace({value}, '([{_CASED}][{_CASE_IGNORABLE}]*)Σ({word_end})', '\1ς\2', 'g')"
    return f"lower(replace({sigma_expr}, 'İ', 'i' || chr(775)))"


def apply_repair_rule(value: str, contraction: str) -> str:
    """Apply one repair rule. The pattern consumes both word boundaries, so adjacent matches need two passes."""
    misspellings = "|".join(CONTRACTION_MISSPELLINGS[contraction]).replace(
        " ", f"[{SPACE}]?"
    )
    pattern = f"(^|[^{WORD}])(?:{misspellings})($|[^{WORD}])"
    replacement = quoted(rf"\1{contraction}\2")
    for _ in range(2):
        value = f"regexp_replace({value}, '{pattern}', {replacement}, 'g')"
    return value


def replace_text(source: str, value: str) -> str:
    return f"(SELECT * REPLACE ({value} AS text) FROM {source})"


def fill_null_text(source: str) -> str:
    return replace_text(source, "coalesce(text, '')")


def repaired(source: str) -> str:
    value = "text"
    for contraction in CONTRACTION_MISSPELLINGS:
        value = apply_repair_rule(value, contraction)
    return replace_text(source, value)


def replace_tokens(
    source: str, token_pattern: str, lexicon: str, count_col: str
) -> str:
    """Replace each token that matches a lexicon ``key`` with its ``value``, and count the replacements."""
    return f"""(
    WITH input AS MATERIALIZED (FROM {source}),
    cut AS (SELECT DISTINCT text, regexp_extract_all(text, '{token_pattern}|[^{WORD}]+') AS list FROM input),
    pieces AS (SELECT text, unnest(list) AS piece, generate_subscripts(list, 1) AS place FROM cut),
    results AS (
        SELECT text, string_agg(coalesce(value, piece), '' ORDER BY place) AS result,
            count(value) AS hits
        FROM pieces LEFT JOIN {lexicon} AS lexicon(key, value)
            ON key = replace({lower("piece")}, '’', '''')
        GROUP BY text)
    SELECT input.* REPLACE (coalesce(result, input.text) AS text), coalesce(hits, 0) AS {count_col}
    FROM input LEFT JOIN results ON input.text = results.text)"""


def expanded(source: str) -> str:
    lexicon = "(SELECT contraction, expansion FROM contraction_forms)"
    return f"(SELECT * EXCLUDE (n_expanded) FROM {replace_tokens(source, JOINED_WORD, lexicon, 'n_expanded')})"


def correct_typos(source: str) -> str:
    return replace_tokens(
        source,
        JOINED_WORD,
        "(SELECT misspelling, correction FROM typo_fixes)",
        "n_fixed",
    )


def mask_terms(source: str) -> str:
    lexicon = f"""(SELECT DISTINCT {lower("term")}, '***' FROM masked_terms
        WHERE regexp_full_match(term, '[{WORD}]+'))"""
    return replace_tokens(source, f"[{WORD}]+", lexicon, "n_masked")


def lowered(source: str) -> str:
    return replace_text(source, lower("text"))


def squeezed(source: str) -> str:
    return replace_text(
        source, f"trim(regexp_replace(text, '[{SPACE}]+', ' ', 'g'), ' ')"
    )


def tidied(source: str) -> str:
    collapsed = r"regexp_replace(text, '[.!?;,]+([.!?;,])', '\1', 'g')"
    return replace_text(
        source, rf"regexp_replace({collapsed}, '([.!?;,])([^{SPACE}])', '\1 \2', 'g')"
    )


def add_terminal_punctuation(source: str) -> str:
    return replace_text(
        source, rf"regexp_replace(text, '([^{SPACE}.!?])[{SPACE}]*$', '\1.')"
    )


TEXT_STEPS = (repaired, expanded, lowered, squeezed, tidied)


def normalize_text(source: str) -> str:
    source = fill_null_text(source)
    for step in TEXT_STEPS:
        source = step(source)
    return source


def cleaned(source: str) -> str:
    return f"(FROM {normalize_text(source)} WHERE length(text) BETWEEN 15 AND 300)"


def copy_text_as(source: str, output_col: str) -> str:
    """Copy the current text into another column, for comparison after later steps."""
    return f"(SELECT *, text AS {output_col} FROM {source})"
