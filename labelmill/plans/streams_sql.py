"""DuckDB SQL that computes the final results of the queries in ``labelmill.plans.streams``."""

from labelmill.plans import evaluation_sql, files_sql, models_sql
from labelmill.plans import shared_sql as sql

STREAM_VALIDATE_TEXT = f"""
SELECT request_id, source_id, text AS clean_text, length(text) AS clean_length, {sql.STATUS} AS status
FROM {sql.normalize_text("text_requests")}"""

STREAM_CLEAN_CSV = f"{files_sql.DELIVERY_CTES} SELECT * FROM {sql.cleaned('loaded')}"

STREAM_CLASS_PROFILE = f"""
SELECT split, emotion, count(*) AS n_seen, count(size) AS n_kept, avg(size) AS mean_len,
    min(size) AS min_len, max(size) AS max_len
FROM (SELECT *, CASE WHEN length(text) BETWEEN 15 AND 300 THEN length(text) END AS size
    FROM {sql.normalize_text("examples")})
GROUP BY split, emotion"""

STREAM_REJECTION_COUNTS = f"""
SELECT coalesce(sent_at, received_at)::DATE AS event_date,
    hour(coalesce(sent_at, received_at)) AS event_hour, {sql.STATUS} AS status,
    count(*) AS n_requests, count(*) FILTER (received_at > sent_at + INTERVAL 10 MINUTES) AS n_late
FROM {sql.normalize_text("(SELECT DISTINCT * FROM text_requests)")} GROUP BY ALL"""

STREAM_CLASSIFY = f"""
SELECT request_id, source_id, predicted, probability
FROM ({models_sql.CLASSIFY_REQUESTS})
JOIN (SELECT DISTINCT request_id, source_id FROM text_requests) USING (request_id)
WHERE status = 'ok'"""

STREAM_MODEL_METRICS = evaluation_sql.OVERALL_METRICS
