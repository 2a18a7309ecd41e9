"""DuckDB SQL reference queries for the scorecard jobs."""

from cohortkit.plans.clinical_sql import MODEL_INPUTS_LONG

# Aggregate expression over a scorecard's terms, where ``x`` is the patient's value for each term's feature.
LOG_ODDS = """
    coalesce(sum(weight * (coalesce(x, fill_value) - center) / spread) FILTER (
        spread <> 0 AND isfinite(spread) AND isfinite(weight) AND isfinite(center) AND isfinite(fill_value)), 0)
"""
SCORECARD_TERMS = (
    "unnest((SELECT list(risk_models) FROM risk_models), recursive := true)"
)

SCORE_COHORT = f"""
    SELECT model_name, patient_id, 1 / (1 + exp(-{LOG_ODDS})) AS score, ({LOG_ODDS} > 0)::BIGINT AS prediction
    FROM (SELECT patient_id, {SCORECARD_TERMS} FROM cancer_registry)
    LEFT JOIN ({MODEL_INPUTS_LONG}) USING (patient_id, feature)
    GROUP BY model_name, patient_id
"""

RISK_MODEL_VALIDATION = f"""
    WITH members AS (
        SELECT model_name, unnest(if(sex IN ('M', 'K'), ['all', sex], ['all'])) AS subgroup, label, score, prediction
        FROM ({SCORE_COHORT}) JOIN cancer_registry USING (patient_id) WHERE label IN (0, 1)
    ),
    ranked AS (
        SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS midrank
        FROM members WINDOW by_score AS (PARTITION BY model_name, subgroup ORDER BY round(score, 9))
    )
    SELECT model_name, subgroup, count(label) AS n_patients, count(*) FILTER (label = 1) AS n_fast,
           avg(score) AS mean_score, avg((prediction = label)::INTEGER) AS accuracy,
           (sum(midrank * label) - n_fast * (n_fast + 1) / 2) / nullif(n_fast * (n_patients - n_fast), 0) AS auc
    FROM (SELECT DISTINCT model_name, unnest(['all', 'M', 'K']) AS subgroup FROM risk_models)
    LEFT JOIN ranked USING (model_name, subgroup)
    GROUP BY model_name, subgroup
"""
