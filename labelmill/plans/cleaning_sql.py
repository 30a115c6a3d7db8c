"""DuckDB SQL equivalents of the queries in ``labelmill.plans.cleaning``."""

from labelmill.plans import shared_sql as sql


def _apply_stored_rules(source: str) -> str:
    return rf"""(
    WITH RECURSIVE rules AS (
        SELECT row_number() OVER (ORDER BY rule_no) AS turn, regex,
            regexp_replace(replace(replacement, '\', '\\'), '\$([1-9])', '\\\1', 'g') AS replacement
        FROM rewrite_rules),
    turns AS (
        SELECT *, 0 AS done FROM {source}
        UNION ALL
        SELECT turns.* REPLACE (regexp_replace(text, regex, replacement, 'g') AS text, done + 1 AS done)
        FROM turns JOIN rules ON turn = done + 1)
    SELECT * EXCLUDE (done) FROM turns WHERE done = (SELECT count(*) FROM rules))"""


COERCE_TEXT = "SELECT example_id, coalesce(text, '') AS text FROM examples"

TEXT_LENGTH = "SELECT example_id, length(text) AS text_length FROM examples"

SELECT_EXAMPLES = "SELECT text, emotion FROM examples"

FILTER_LABEL = "SELECT * FROM examples WHERE split = 'train' AND emotion = 'surprise'"

DROP_BLANK = f"SELECT * FROM examples WHERE regexp_matches(text, '[^{sql.SPACE}]')"

FILTER_LENGTH = """
SELECT *, length(text) AS text_length FROM examples WHERE length(text) BETWEEN 15 AND 300"""

REPAIR_CONTRACTIONS = f"SELECT example_id, text FROM {sql.repaired('examples')}"

APPLY_RULES = f"SELECT example_id, text FROM {_apply_stored_rules('examples')}"

EXPAND_CONTRACTIONS = f"SELECT example_id, text FROM {sql.expanded('examples')}"

LOWERCASE = f"SELECT example_id, text FROM {sql.lowered('examples')}"

SQUEEZE_WHITESPACE = f"SELECT example_id, text FROM {sql.squeezed('examples')}"

TIDY_PUNCTUATION = f"SELECT example_id, text FROM {sql.tidied('examples')}"

_UNPUNCTUATED = sql.replace_text(
    sql.expanded("examples"), r"regexp_replace(text, '\p{P}', ' ', 'g')"
)
STRIP_PUNCTUATION = f"SELECT example_id, text FROM {sql.squeezed(_UNPUNCTUATED)}"

FIX_TYPOS = f"SELECT example_id, text, n_fixed FROM {sql.correct_typos('examples')}"

MASK_TERMS = f"SELECT example_id, text, n_masked FROM {sql.mask_terms('examples')}"

ADD_TERMINATOR = f"""
SELECT example_id, text, text IS DISTINCT FROM stored AS added
FROM {sql.add_terminal_punctuation(sql.copy_text_as("examples", "stored"))}"""

CLEAN_TABLE = f"SELECT * FROM {sql.cleaned('examples')}"

VALIDATE_TEXT = f"""
SELECT request_id, text AS clean_text, length(text) AS clean_length, {sql.STATUS} AS status
FROM {sql.normalize_text("text_requests")}"""


def custom_normalized(source: str) -> str:
    """Build SQL for the five normalisation steps, using the stored rules instead of the default repairs."""
    return sql.tidied(
        sql.squeezed(
            sql.lowered(sql.expanded(_apply_stored_rules(sql.fill_null_text(source))))
        )
    )


CLEAN_WITH_CUSTOM_RULES = f"""
SELECT * FROM {custom_normalized("examples")} WHERE length(text) BETWEEN 1 AND 500"""

_MASKED = sql.mask_terms(
    sql.lowered(
        sql.expanded(sql.repaired(sql.correct_typos(sql.fill_null_text("examples"))))
    )
)
CLEAN_EXTENDED = f"""
SELECT example_id, split, text, emotion, n_fixed, n_masked
FROM {sql.add_terminal_punctuation(sql.tidied(sql.squeezed(_MASKED)))}
WHERE length(text) BETWEEN 15 AND 300"""


def _cleaning_pass_cte(pass_number: int) -> str:
    """Build a CTE selecting the rows changed by this cleaning pass and by every earlier pass."""
    previous_pass = (
        f"(SELECT example_id, text, text AS before FROM pass_{pass_number - 1})"
    )
    return f"""pass_{pass_number} AS MATERIALIZED (
    SELECT example_id, text, {pass_number}::BIGINT AS n_passes FROM {sql.normalize_text(previous_pass)}
    WHERE text <> before)"""


CLEAN_UNTIL_STABLE = f"""
WITH pass_0 AS (SELECT example_id, coalesce(text, '') AS text, 0::BIGINT AS n_passes FROM examples),
{", ".join(_cleaning_pass_cte(pass_number) for pass_number in range(1, 11))}
SELECT *, length(text) BETWEEN 15 AND 300 AS kept
FROM ({" UNION ALL ".join(f"FROM pass_{pass_number}" for pass_number in range(11))})
QUALIFY n_passes = max(n_passes) OVER (PARTITION BY example_id)"""
