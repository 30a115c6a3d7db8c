"""DuckDB SQL equivalents of the naive Bayes queries in ``labelmill.plans.models``."""

from labelmill.plans import shared_sql as sql
from labelmill.plans.cleaning_sql import custom_normalized
from labelmill.plans.features_sql import term_ctes


def _model_ctes(source: str) -> str:
    """Extend the term CTEs with ``likelihoods`` and ``answers`` (predictions for all non-training texts)."""
    return f"""{term_ctes(source)},
training AS (FROM texts WHERE split = 'train' AND emotion IS NOT NULL),
priors AS (SELECT emotion, count(*) / sum(count(*)) OVER () AS prior FROM training GROUP BY emotion),
sums AS (
    SELECT emotion, term, sum(weight) AS total, count(*) AS n_rows
    FROM training JOIN weights USING (example_id, split) GROUP BY ALL),
smoothed AS (
    SELECT emotion, term, coalesce(n_rows, 0) AS class_doc_freq, coalesce(total, 0) AS summed,
        ln((summed + 1) / sum(summed + 1) OVER (PARTITION BY emotion)) AS log_likelihood
    FROM (SELECT term, unnest((SELECT list(emotion) FROM priors)) AS emotion FROM vocabulary)
    LEFT JOIN sums USING (emotion, term)),
likelihoods AS (
    SELECT *, log_likelihood - avg(log_likelihood) OVER (PARTITION BY term) AS coefficient,
        sum(summed) OVER (PARTITION BY term) / (SELECT count(*) FROM training) AS baseline
    FROM smoothed),
scores AS (
    SELECT example_id, split, emotion AS predicted, ln(prior) + coalesce(evidence, 0) AS score,
        score - max(score) OVER (PARTITION BY example_id, split) AS behind
    FROM (SELECT example_id, split, unnest((SELECT list(emotion) FROM priors)) AS emotion
        FROM texts WHERE split <> 'train')
    JOIN priors USING (emotion)
    LEFT JOIN (SELECT example_id, split, emotion, sum(weight * log_likelihood) AS evidence
        FROM weights JOIN likelihoods USING (term) WHERE split <> 'train' GROUP BY ALL)
        USING (example_id, split, emotion)),
answers AS (
    SELECT example_id, split, min(predicted) FILTER (behind >= -1e-9) AS predicted,
        arg_min(exp(behind), predicted) FILTER (behind >= -1e-9) / sum(exp(behind)) AS probability
    FROM scores GROUP BY example_id, split)"""


NAIVE_BAYES = f"""{_model_ctes("examples")}
SELECT example_id, split, emotion, predicted, probability
FROM texts JOIN answers USING (example_id, split) WHERE split IN ('validation', 'test')"""

TOP_TERMS_PER_CLASS = f"""{_model_ctes("examples")}
SELECT emotion,
    row_number() OVER (PARTITION BY emotion ORDER BY round(coefficient, 9) DESC, term) AS term_rank,
    term, coefficient, class_doc_freq
FROM likelihoods QUALIFY term_rank <= 20"""

LINEAR_ATTRIBUTIONS = f"""{_model_ctes("examples")}
SELECT example_id,
    row_number() OVER (PARTITION BY example_id ORDER BY round(contribution, 9) DESC, term) AS term_rank,
    predicted, term, contribution
FROM (SELECT example_id, predicted, term, coefficient * (weight - baseline) AS contribution
    FROM answers JOIN weights USING (example_id, split) JOIN likelihoods USING (term)
    WHERE split = 'test' AND emotion = predicted)
QUALIFY term_rank <= 5"""

_TRAIN_AND_REQUESTS = f"""(
    SELECT example_id, split, text, emotion FROM {sql.TRAIN}
    UNION ALL
    SELECT DISTINCT request_id, 'request', text, NULL FROM text_requests)"""

CLASSIFY_REQUESTS = f"""{_model_ctes(sql.cleaned(_TRAIN_AND_REQUESTS))}
SELECT request_id, {sql.STATUS} AS status, predicted, probability
FROM {sql.normalize_text("(SELECT DISTINCT request_id, text FROM text_requests)")}
LEFT JOIN answers ON example_id = request_id"""

_CUSTOM_CLEANED = f"(FROM {custom_normalized(_TRAIN_AND_REQUESTS)} WHERE length(text) BETWEEN 1 AND 500)"

CLASSIFY_WITH_SAVED_CLEANER = f"""{_model_ctes(_CUSTOM_CLEANED)}
SELECT request_id, text AS clean_text,
    CASE WHEN text = '' THEN 'empty' WHEN length(text) > 500 THEN 'too_long' ELSE 'ok' END AS status,
    predicted, probability
FROM {custom_normalized("(SELECT DISTINCT request_id, text FROM text_requests)")}
LEFT JOIN answers ON example_id = request_id"""
