"""DuckDB SQL equivalents of the exact (non-approximate) queries in ``labelmill.plans.features``."""

from labelmill.plans import shared_sql as sql


def term_ctes(source: str) -> str:
    """Build the texts, occurrences, vocabulary and weights CTEs. ``source`` must have an ``example_id``."""
    return f"""
WITH texts AS MATERIALIZED (FROM {source}),
occurrences AS (
    SELECT example_id, split,
        unnest(words || [words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))]) AS term
    FROM (SELECT *, regexp_extract_all({sql.lower("text")}, '[{sql.WORD}]{{2,}}') AS words FROM texts)),
vocabulary AS (
    SELECT term, row_number() OVER (ORDER BY count(*) DESC, term) AS term_rank,
        count(*) AS term_count, count(DISTINCT example_id) AS doc_freq,
        ln((SELECT 1 + count(*) FROM texts WHERE split = 'train') / (1 + doc_freq)) + 1 AS idf
    FROM occurrences WHERE split = 'train' GROUP BY term QUALIFY term_rank <= 10000),
weights AS (
    SELECT example_id, split, term,
        raw / sqrt(sum(raw * raw) OVER (PARTITION BY example_id, split)) AS weight
    FROM (SELECT example_id, split, term, sum(idf) AS raw
        FROM occurrences JOIN vocabulary USING (term) GROUP BY ALL))"""


NGRAM_VOCABULARY = f"{term_ctes('examples')} SELECT * FROM vocabulary"

TFIDF = f"{term_ctes('examples')} SELECT example_id, term, weight FROM weights"

VOCABULARY_COVERAGE = f"""{term_ctes("examples")}
SELECT split, count(DISTINCT example_id) AS n_rows, count(term) AS n_terms, count(idf) AS n_known,
    n_known / nullif(n_terms, 0) AS coverage,
    count(DISTINCT term) FILTER (idf IS NULL) AS n_unknown_distinct,
    n_rows - count(DISTINCT example_id) FILTER (idf IS NOT NULL) AS n_zero_vectors
FROM texts LEFT JOIN occurrences USING (example_id, split) LEFT JOIN vocabulary USING (term)
GROUP BY split"""
