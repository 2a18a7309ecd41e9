"""DuckDB SQL queries for the expected final output of the lab streams."""

from cohortkit.plans.clinical_sql import ALC_READINGS, SLOPE
from cohortkit.plans.quality_sql import CONFORM_LAB_FEED
from cohortkit.plans.scoring_sql import SCORECARD_TERMS, LOG_ODDS

STREAM_LAB_INGEST = f"""
    SELECT message_id, sent_at, patient_id, sample_date, code, name, value, unit
    FROM ({CONFORM_LAB_FEED}) JOIN (SELECT DISTINCT message_id, sent_at FROM lab_feed) USING (message_id) WHERE valid
"""

STREAM_ALC_FEATURES = f"""
    SELECT patient_id, max(value) AS value_max, min(value) AS value_min, count(*) AS n_readings,
           max(sample_date) AS last_sample, {SLOPE} AS slope
    FROM ({ALC_READINGS}) GROUP BY patient_id
"""

STREAM_RISK_SCORES = f"""
    WITH features AS ({STREAM_ALC_FEATURES}),
    terms AS (
        SELECT *, CASE feature WHEN 'value_max' THEN value_max WHEN 'value_min' THEN value_min
                               WHEN 'n_readings' THEN n_readings WHEN 'slope' THEN slope END AS x
        FROM (SELECT *, {SCORECARD_TERMS} FROM features) WHERE model_name = 'score_card_labs'
    )
    SELECT patient_id, n_readings, 1 / (1 + exp(-coalesce(z, 0))) AS score, (coalesce(z, 0) > 0)::BIGINT AS prediction
    FROM features LEFT JOIN (SELECT patient_id, {LOG_ODDS} AS z FROM terms GROUP BY patient_id) USING (patient_id)
"""
