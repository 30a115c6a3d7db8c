"""DuckDB SQL equivalents of the queries in ``labelmill.plans.files``."""

from labelmill.functions.csv_syntax import NULL_MARKERS
from labelmill.plans import shared_sql as sql

_MISSING_MARKERS_SQL = ", ".join(map(sql.quoted, NULL_MARKERS))


def _nullable_field(name_expr: str) -> str:
    field = f"fields[list_position(header, {name_expr})]"
    return f"CASE WHEN {field} NOT IN ({_MISSING_MARKERS_SQL}) THEN {field} END"


# CTEs: files (each file with its header), records (data rows) and loaded (accepted rows).
DELIVERY_CTES = rf"""
WITH parsed AS (
    SELECT file_id, split, [
        [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(record || ',', '((?:"[^"]*"|[^",])*),', 1)]
        FOR record IN regexp_extract_all(csv_text, '(?:"[^"]*"|[^"\r\n])+')] AS lines
    FROM csv_files),
files AS (SELECT file_id, split, coalesce(lines[1], []) AS header, lines FROM parsed),
records AS (SELECT file_id, split, header, unnest(lines[2:]) AS fields FROM files),
loaded AS (
    SELECT file_id, split, {_nullable_field("'text'")} AS text, {_nullable_field("'emotion'")} AS emotion
    FROM records WHERE 'text' IN header AND len(fields) <= len(header))"""

DECODE_LABELS = """
SELECT row_id, split, label, emotion,
    CASE WHEN label IS NULL THEN 'missing' WHEN emotion IS NULL THEN 'unknown' ELSE 'ok' END AS status
FROM coded_examples LEFT JOIN label_names USING (label)"""

INGEST_SPLITS = """
SELECT split, nullif(text, '') AS text, emotion FROM coded_examples JOIN label_names USING (label)
WHERE split IN ('train', 'validation', 'test')"""

WRITE_CSV = """
SELECT example_id, nullif(split, '') AS split, source_id, nullif(text, '') AS text,
    nullif(emotion, '') AS emotion
FROM examples"""

WRITE_SPLITS = "SELECT split, nullif(text, '') AS text, nullif(emotion, '') AS emotion FROM examples"

READ_CSV_SPLITS = f"{DELIVERY_CTES} SELECT * FROM loaded"

SCHEMA_REPORT = f"""{DELIVERY_CTES},
names AS (
    SELECT file_id, header, unnest(list_distinct(header || ['text', 'emotion'])) AS column_name
    FROM files),
evidence AS (
    SELECT file_id, column_name,
        bool_and(regexp_full_match({_nullable_field("column_name")}, '-?[0-9]+')) AS is_integer
    FROM (SELECT *, unnest(header) AS column_name FROM records WHERE len(fields) <= len(header))
    GROUP BY ALL)
SELECT file_id, column_name,
    CASE WHEN is_integer THEN 'integer' WHEN column_name IN header THEN 'string' END AS found_type,
    CASE WHEN column_name IN ('text', 'emotion') THEN 'string' END AS expected_type,
    coalesce(found_type = expected_type, false) AS ok
FROM names LEFT JOIN evidence USING (file_id, column_name)"""

SPLIT_SHAPES = f"""{DELIVERY_CTES}
SELECT split, count(*) AS n_files, count(*) FILTER ('text' NOT IN header) AS n_rejected_files,
    (SELECT count(*) FROM loaded WHERE split = delivered.split) AS n_rows,
    (SELECT count(*) FROM records
        WHERE split = delivered.split AND 'text' IN header AND len(fields) > len(header)) AS n_set_aside,
    (SELECT count(DISTINCT name)
        FROM (SELECT split, unnest(header) AS name FROM files WHERE 'text' IN header)
        WHERE split = delivered.split) AS n_columns
FROM files AS delivered GROUP BY split"""

EXPLORE_SPLITS = f"""{DELIVERY_CTES}
SELECT split, count(*) AS n_rows, any_value(n_columns) AS n_columns,
    2 * count(*) - count(text) - count(emotion) AS missing_cells, count(DISTINCT emotion) AS n_classes,
    any_value(emotion ORDER BY class_size DESC, emotion) AS largest_class,
    any_value(emotion ORDER BY class_size, emotion) AS smallest_class, {sql.LENGTH_SUMMARY}
FROM (SELECT *, count(*) OVER (PARTITION BY split, emotion) AS class_size FROM loaded)
JOIN (SELECT split, n_columns FROM ({SPLIT_SHAPES})) USING (split) GROUP BY split"""

CLEAN_CSV = f"{DELIVERY_CTES} SELECT split, text, emotion FROM {sql.cleaned('loaded')}"

_CSV_ROUND_TRIP = sql.replace_text(
    "(FROM coded_examples LEFT JOIN label_names USING (label))",
    f"CASE WHEN text NOT IN ({_MISSING_MARKERS_SQL}) THEN text END",
)

PREPARE_DATASET = f"""
SELECT split, count(fate) AS n_input, count(*) FILTER (fate = 'bad_label') AS n_bad_label,
    count(*) FILTER (fate = 'empty') AS n_empty, count(*) FILTER (fate = 'too_short') AS n_too_short,
    count(*) FILTER (fate = 'too_long') AS n_too_long, count(*) FILTER (fate = 'ok') AS n_clean,
    coalesce(sum(length(text)) FILTER (fate = 'ok'), 0)::BIGINT AS clean_chars
FROM (VALUES ('train'), ('validation'), ('test')) AS splits(split)
LEFT JOIN (
    SELECT *, CASE WHEN emotion IS NULL THEN 'bad_label' ELSE {sql.STATUS} END AS fate
    FROM {sql.normalize_text(_CSV_ROUND_TRIP)}) USING (split)
GROUP BY split"""

_REFRESHED_EXAMPLES = """(
    SELECT split, text, emotion FROM examples WHERE split <> 'validation'
    UNION ALL
    SELECT split, text, emotion FROM coded_examples JOIN label_names USING (label)
    WHERE split = 'validation')"""

REFRESH_CLEAN_SPLIT = f"SELECT * FROM {sql.cleaned(_REFRESHED_EXAMPLES)}"
