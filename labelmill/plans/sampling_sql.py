"""DuckDB SQL equivalent of the only query in ``labelmill.plans.sampling`` without random sampling."""

from labelmill.plans import shared_sql as sql

CLASS_WEIGHTS = f"""
SELECT example_id, emotion, count(*) OVER (PARTITION BY emotion) AS class_size,
    count(*) OVER () / (count(DISTINCT emotion) OVER () * class_size) AS weight
FROM {sql.LABELLED_TRAIN}"""
