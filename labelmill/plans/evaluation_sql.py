"""DuckDB SQL equivalents of the queries in ``labelmill.plans.evaluation``."""

_PREDICTIONS_WITH_TRUTH_CTES = """
WITH latest AS (
    FROM predictions QUALIFY row_number() OVER (
        PARTITION BY run_id, example_id ORDER BY scored_at DESC, prediction_id DESC) = 1),
judged AS (
    SELECT *, predicted = emotion AS is_right FROM latest JOIN examples USING (example_id)
    WHERE predicted IS NOT NULL AND emotion IS NOT NULL)"""

CONFUSION_MATRIX = f"""{_PREDICTIONS_WITH_TRUTH_CTES}
SELECT run_id, split, emotion, predicted, count(*) AS n_rows,
    n_rows / sum(n_rows) OVER (PARTITION BY run_id, split, emotion) AS row_share
FROM judged GROUP BY run_id, split, emotion, predicted"""

PER_CLASS_F1 = f"""{_PREDICTIONS_WITH_TRUTH_CTES},
truths AS (
    SELECT run_id, split, emotion, count(*) AS n_true, count(*) FILTER (is_right) AS n_right
    FROM judged GROUP BY ALL),
guesses AS (SELECT run_id, split, predicted AS emotion, count(*) AS n_guessed FROM judged GROUP BY ALL)
SELECT run_id, split, emotion, coalesce(n_true, 0) AS support, coalesce(n_guessed, 0) AS n_predicted,
    coalesce(n_right, 0) AS n_correct, coalesce(n_right / n_guessed, 0) AS "precision",
    coalesce(n_right / n_true, 0) AS recall, 2 * n_correct / (support + n_predicted) AS f1
FROM truths FULL JOIN guesses USING (run_id, split, emotion)"""

OVERALL_METRICS = f"""
SELECT run_id, split, sum(support)::BIGINT AS n_scored, sum(n_correct) / sum(support) AS accuracy,
    avg(f1) AS macro_f1
FROM ({PER_CLASS_F1}) GROUP BY run_id, split"""

COMPARE_MODELS = f"""
SELECT run_id, model_name, train_seconds, peak_memory_mb, coalesce(tested.n_scored, 0) AS n_scored,
    coalesce(tested.n_scored, 0)
        / (SELECT nullif(count(emotion), 0) FROM examples WHERE split = 'test') AS coverage,
    accuracy, macro_f1
FROM model_runs LEFT JOIN (FROM ({OVERALL_METRICS}) WHERE split = 'test') AS tested USING (run_id)"""

CONFIDENT_ERRORS = f"""{_PREDICTIONS_WITH_TRUTH_CTES}
SELECT run_id, emotion,
    row_number() OVER (PARTITION BY run_id, emotion
        ORDER BY CASE WHEN confidence::VARCHAR NOT LIKE '%nan' THEN confidence END DESC NULLS LAST,
            example_id) AS error_rank,
    example_id, predicted, confidence, text
FROM judged WHERE split = 'test' AND NOT is_right QUALIFY error_rank <= 10"""

MODEL_AGREEMENT = f"""{_PREDICTIONS_WITH_TRUTH_CTES}
SELECT a.run_id AS run_a, b.run_id AS run_b, count(*) AS n_common,
    count(*) FILTER (a.is_right AND b.is_right) AS both_right,
    count(*) FILTER (a.is_right AND NOT b.is_right) AS only_a_right,
    count(*) FILTER (NOT a.is_right AND b.is_right) AS only_b_right,
    count(*) FILTER (NOT a.is_right AND NOT b.is_right) AS both_wrong,
    avg((a.predicted = b.predicted)::INT) AS agreement
FROM judged AS a JOIN judged AS b ON a.example_id = b.example_id AND a.run_id < b.run_id
WHERE a.split = 'test' GROUP BY ALL"""

METRICS_BY_LENGTH = f"""{_PREDICTIONS_WITH_TRUTH_CTES},
banded AS (
    SELECT *, list_max([edge FOR edge IN [0, 15, 50, 100, 150, 200, 301]
        IF edge <= length(coalesce(text, ''))])::BIGINT AS from_len
    FROM judged WHERE split = 'test'),
classes AS (
    SELECT run_id, from_len, count(*) FILTER (emotion = name) AS n_true,
        count(*) FILTER (predicted = name) AS n_guessed, count(*) FILTER (is_right) AS n_right
    FROM (SELECT *, unnest(list_distinct([emotion, predicted])) AS name FROM banded)
    GROUP BY run_id, from_len, name)
SELECT run_id, from_len, sum(n_true)::BIGINT AS n_scored, sum(n_right) / n_scored AS accuracy,
    avg(2 * n_right / (n_true + n_guessed)) AS macro_f1
FROM classes GROUP BY run_id, from_len"""
