"""DuckDB SQL equivalents of the queries in ``labelmill.plans.profiling``."""

from labelmill.functions.contractions import CONTRACTION_MISSPELLINGS
from labelmill.operators.cleaning import TEXT_STEPS
from labelmill.operators.spelling import AMBIGUOUS_CONTRACTIONS
from labelmill.plans import shared_sql as sql

MISSING_COUNTS = """
SELECT split, count(*) AS n_rows, count(*) - count(source_id) AS missing_source,
    count(*) - count(text) AS missing_text, count(*) - count(emotion) AS missing_emotion,
    missing_source + missing_text + missing_emotion AS missing_cells
FROM examples GROUP BY split"""

DISTINCT_LABELS = (
    "SELECT DISTINCT emotion FROM examples WHERE emotion IS NOT NULL ORDER BY emotion"
)

CLASS_COUNTS = """
SELECT split, emotion, row_number() OVER (PARTITION BY split ORDER BY emotion) AS label_order,
    count(*) AS n_rows
FROM examples WHERE emotion IS NOT NULL GROUP BY split, emotion"""

CLASS_BALANCE = f"""
SELECT split, emotion, n_rows, n_rows / sum(n_rows) OVER in_split AS share,
    sum(n_rows) OVER (PARTITION BY emotion) / sum(n_rows) OVER () AS overall_share,
    share - overall_share AS share_gap,
    max(n_rows) OVER in_split / min(n_rows) OVER in_split AS imbalance_ratio
FROM ({CLASS_COUNTS}) WINDOW in_split AS (PARTITION BY split)"""

LENGTH_STATS = f"SELECT split, count(text) AS n_texts, {sql.LENGTH_SUMMARY} FROM examples GROUP BY split"

LENGTH_SPREAD = f"""
WITH centred AS (
    SELECT split, text, length(text) - avg(length(text)) OVER (PARTITION BY split) AS deviation
    FROM examples WHERE text IS NOT NULL),
shapes AS (
    SELECT split, {sql.LENGTH_SUMMARY}, q3_len - q1_len AS iqr,
        avg(deviation ** 3) / nullif(avg(deviation ** 2), 0) ** 1.5 AS skewness
    FROM centred GROUP BY split)
SELECT split, iqr, skewness, mean_len - median_len AS mean_median_gap,
    median_len - (SELECT median_len FROM shapes WHERE split = 'train') AS median_shift,
    iqr - (SELECT iqr FROM shapes WHERE split = 'train') AS iqr_shift
FROM shapes"""


def _histogram_bins(source: str) -> str:
    return f"""(
    SELECT split, unnest(range(30)) AS bin, lo - margin AS low, hi + margin AS high
    FROM (SELECT split, min(length(text)) AS lo, max(length(text)) AS hi,
            CASE WHEN lo = hi THEN 0.5 ELSE 0 END AS margin
        FROM {source} WHERE text IS NOT NULL GROUP BY split)) AS bins"""


def _count_in_bin(source: str) -> str:
    return f"""(
    SELECT count(*) FROM {source} AS counted
    WHERE counted.split = bins.split AND 30 * (length(text) - low) >= bin * (high - low)
        AND (30 * (length(text) - low) < (bin + 1) * (high - low) OR bin = 29 AND length(text) = high))"""


_BIN_EDGES = "low + bin * (high - low) / 30 AS bin_start, low + (bin + 1) * (high - low) / 30 AS bin_end"

LENGTH_HISTOGRAM = f"""
SELECT split, bin, {_BIN_EDGES}, {_count_in_bin("examples")} AS n_rows FROM {_histogram_bins("examples")}"""

LENGTH_DENSITY = """
WITH lengths AS (SELECT split, length(text) AS size FROM examples WHERE text IS NOT NULL),
grid AS (
    SELECT *, unnest(range(200)) AS point
    FROM (SELECT split, count(*) AS n, min(size) AS lo, max(size) AS hi,
            stddev_samp(size) * count(*) ** -0.2 AS h
        FROM lengths GROUP BY split HAVING lo < hi)),
curve AS (
    SELECT split, point, lo + point * (hi - lo) / 199 AS x, n * (hi - lo) / 30 AS scale,
        avg(exp(-(((x - size) / h) ** 2) / 2) / (h * sqrt(2 * pi()))) AS height
    FROM grid JOIN lengths USING (split) GROUP BY split, point, lo, hi, n)
SELECT split, point, x, CASE WHEN height < 1e-12 THEN 0 ELSE height END AS density,
    density * scale AS scaled_density
FROM curve"""

TEXT_DEFECT_REPORT = rf"""
SELECT split, count(*) AS n_rows, count(*) FILTER (filled IS NOT TRUE) AS n_blank,
    count(*) FILTER (filled AND length(stored) < 3) AS n_tiny,
    count(*) FILTER (filled AND NOT regexp_matches(stored, '\p{{Lu}}')) AS n_no_capitals,
    count(*) FILTER (filled AND NOT regexp_matches(stored, '\p{{P}}')) AS n_no_punctuation,
    count(*) FILTER (filled AND (
        regexp_matches(stored, '^ | $|  ')
        OR regexp_matches(replace(stored, ' ', ''), '[{sql.SPACE}]'))) AS n_bad_spacing,
    count(*) FILTER (text <> stored) AS n_sloppy
FROM (SELECT *, regexp_matches(stored, '[^{sql.SPACE}]') AS filled
    FROM {sql.repaired(sql.copy_text_as("examples", "stored"))})
GROUP BY split"""

SOURCE_PROFILE = f"""
SELECT source_id, count(*) AS n_rows, count(DISTINCT emotion) AS n_classes,
    first(emotion ORDER BY class_size DESC, emotion) AS top_emotion, {sql.LENGTH_SUMMARY}
FROM (SELECT *, count(emotion) OVER (PARTITION BY source_id, emotion) AS class_size FROM examples)
GROUP BY source_id"""

PROFANITY_BY_CLASS = f"""
SELECT *, n_profane / n_rows AS profane_share,
    profane_share / nullif(sum(n_profane) OVER () / sum(n_rows) OVER (), 0) AS lift
FROM (SELECT emotion, count(*) AS n_rows, count(*) FILTER (n_masked > 0) AS n_profane,
        sum(n_masked)::BIGINT AS n_hits
    FROM {sql.mask_terms(sql.LABELLED_TRAIN)} GROUP BY emotion)"""

SPLIT_SIMILARITY = """
WITH pairs AS (
    SELECT others.split, length(text) AS size, emotion, examples.split = 'train' AS is_train
    FROM (SELECT DISTINCT split FROM examples WHERE split <> 'train') AS others
    JOIN examples ON examples.split IN (others.split, 'train')),
by_size AS (
    SELECT split, size, count(size) FILTER (is_train) AS base, count(size) - base AS own
    FROM pairs GROUP BY split, size),
by_class AS (
    SELECT split, count(emotion) FILTER (is_train) AS base, count(emotion) - base AS own
    FROM pairs GROUP BY split, emotion),
size_gaps AS (
    SELECT split, sum(own) OVER so_far / nullif(sum(own) OVER whole, 0)
        - sum(base) OVER so_far / nullif(sum(base) OVER whole, 0) AS gap
    FROM by_size WINDOW whole AS (PARTITION BY split), so_far AS (PARTITION BY split ORDER BY size)),
class_gaps AS (
    SELECT split, own / nullif(sum(own) OVER whole, 0) - base / nullif(sum(base) OVER whole, 0) AS gap
    FROM by_class WINDOW whole AS (PARTITION BY split))
SELECT *
FROM (SELECT split, max(abs(gap)) AS length_distance FROM size_gaps GROUP BY split)
JOIN (SELECT split, sum(abs(gap)) / 2 AS class_distance FROM class_gaps GROUP BY split) USING (split)"""

CLEANED_CLASS_PROFILE = f"""
SELECT split, emotion, count(*) AS n_rows, {sql.LENGTH_SUMMARY}
FROM {sql.cleaned("examples")} GROUP BY split, emotion"""

CLEANING_IMPACT = f"""
SELECT split, emotion, count(*) AS n_before, count(*) FILTER (status = 'empty') AS n_empty,
    count(*) FILTER (status = 'too_short') AS n_too_short,
    count(*) FILTER (status = 'too_long') AS n_too_long, count(*) FILTER (status = 'ok') AS n_after,
    n_before / sum(n_before) OVER (PARTITION BY split) AS share_before,
    n_after / nullif(sum(n_after) OVER (PARTITION BY split), 0) AS share_after,
    avg(length(stored)) AS mean_len_before, avg(length(text)) FILTER (status = 'ok') AS mean_len_after
FROM (SELECT *, {sql.STATUS} AS status FROM {sql.normalize_text(sql.copy_text_as("examples", "stored"))})
GROUP BY split, emotion"""

CLEANED_LENGTH_HISTOGRAM = f"""
WITH survivors AS MATERIALIZED {sql.cleaned("examples")}
SELECT split, bin, {_BIN_EDGES}, {_count_in_bin("survivors")} AS n_clean,
    {_count_in_bin("examples")} AS n_raw
FROM {_histogram_bins("survivors")}"""


def _with_cleaning_stages(source: str) -> str:
    """Add ``stage_0`` to ``stage_5``: the text before cleaning and after each step."""
    source = sql.copy_text_as(sql.fill_null_text(source), "stage_0")
    for step_no, step in enumerate(sql.TEXT_STEPS, start=1):
        source = sql.copy_text_as(step(source), f"stage_{step_no}")
    return source


_TEXT_STEP_ROWS = " UNION ALL ".join(
    f"SELECT split, {step_no}, '{step_name}', true, stage_{step_no} <> stage_{step_no - 1}, "
    f"stage_{step_no} FROM traced"
    for step_no, step_name in enumerate(TEXT_STEPS, start=1)
)

CLEANING_STEP_CHANGES = f"""
WITH traced AS MATERIALIZED (SELECT *, {sql.STATUS} AS status FROM {_with_cleaning_stages("examples")}),
steps(split, step_no, step_name, enters, affected, leaves) AS (
    {_TEXT_STEP_ROWS}
    UNION ALL SELECT split, 6, 'drop_blank', true, status = 'empty', text FROM traced
    UNION ALL SELECT split, 7, 'filter_length', status <> 'empty', status LIKE 'too%',
        CASE WHEN status = 'ok' THEN text ELSE '' END FROM traced)
SELECT split, step_no::BIGINT AS step_no, step_name, count(*) FILTER (enters) AS n_in,
    count(*) FILTER (affected) AS n_affected, sum(length(leaves))::BIGINT AS chars_out
FROM steps GROUP BY ALL"""

# Every match adds exactly one apostrophe to the text.
REPAIR_RULE_HITS = " UNION ALL ".join(
    f"""
    SELECT {rule_no}::BIGINT AS rule_no, {sql.quoted(contraction)} AS replacement,
        coalesce(sum(hits), 0)::BIGINT AS n_matches, count(*) FILTER (hits > 0) AS n_rows
    FROM (SELECT len(string_split({sql.apply_repair_rule("text", contraction)}, ''''))
        - len(string_split(text, '''')) AS hits FROM examples)"""
    for rule_no, contraction in enumerate(CONTRACTION_MISSPELLINGS, start=1)
)

LENGTH_BOUND_SWEEP = f"""
SELECT emotion, min_len, max_len, count(*) AS n_rows,
    count(*) FILTER (size BETWEEN min_len AND max_len) AS n_kept, n_kept / n_rows AS kept_share
FROM (SELECT *, unnest([150, 200, 300, 500])::BIGINT AS max_len
    FROM (SELECT emotion, length(text) AS size, unnest([3, 10, 15, 20, 30])::BIGINT AS min_len
        FROM {sql.normalize_text(sql.LABELLED_TRAIN)}))
GROUP BY emotion, min_len, max_len"""

SPARSITY_BY_STEP = f"""
WITH versions AS (
    SELECT unnest(range(6)) AS step_no,
        unnest([stage_0, stage_1, stage_2, stage_3, stage_4, stage_5]) AS version
    FROM {_with_cleaning_stages(sql.TRAIN)}),
words AS (SELECT step_no, unnest(regexp_extract_all(version, '[^{sql.SPACE}]+')) AS word FROM versions),
counts AS (SELECT step_no, count(*) AS n FROM words GROUP BY step_no, word)
SELECT step_no, coalesce(sum(n), 0)::BIGINT AS n_words, count(n) AS n_distinct,
    count(*) FILTER (n = 1) AS n_single
FROM range(6) AS steps(step_no) LEFT JOIN counts USING (step_no) GROUP BY step_no"""


def _unigrams_and_bigrams(source: str) -> str:
    return f"""(
    SELECT example_id,
        unnest(words || [words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))]) AS term
    FROM (SELECT *, regexp_extract_all(text, '{sql.JOINED_WORD}') AS words FROM {source}))"""


MISSED_CONTRACTIONS = f"""
SELECT term AS spelling, contraction, count(*) AS n_matches, count(DISTINCT example_id) AS n_rows,
    term IN {AMBIGUOUS_CONTRACTIONS} AS ambiguous
FROM {_unigrams_and_bigrams(sql.normalize_text("examples"))}
JOIN (SELECT contraction, unnest([replace(contraction, '''', gap) FOR gap IN ['', ' ']]) AS term
    FROM contraction_forms WHERE contains(contraction, '''')) USING (term)
GROUP BY term, contraction"""

SUGGEST_TYPO_FIXES = rf"""
WITH counts AS (SELECT term, count(*) AS n FROM {_unigrams_and_bigrams(sql.lowered(sql.TRAIN))} GROUP BY term),
slips AS (
    SELECT term, n, unnest(flatten([
        [term[:i] || term[i + 2:], term[:i + 1] || term[i + 1:],
            term[:i] || term[i + 2] || term[i + 1] || term[i + 3:]]
        FOR i IN range(length(term))])) AS misspelling
    FROM counts WHERE regexp_full_match(term, '\p{{L}}+') AND length(term) BETWEEN 4 AND 40
    UNION ALL
    SELECT term, n, replace(term, ' ', '') FROM counts WHERE regexp_full_match(term, '\p{{L}}+ \p{{L}}+'))
SELECT DISTINCT ON (misspelling)
    misspelling, slips.term AS correction, slips.n AS n_correct, counts.n AS n_misspelt
FROM slips JOIN counts ON counts.term = misspelling AND slips.n >= 20 * counts.n
ORDER BY misspelling, n_correct DESC, correction"""
