"""DuckDB SQL queries for the expected final state of the cohort streaming jobs."""

from cohortkit.plans.clinical_sql import COHORT_AGGREGATES, LINKED_CONTACTS
from cohortkit.plans.loading_sql import REGISTRY_UPSERT

STREAM_MONTHLY_CONTACTS = f"""
    SELECT date_trunc('month', contact_date)::DATE AS month_start, count(*) AS n_contacts,
           count(*) FILTER (label = 0) AS n_stable, count(*) FILTER (label = 1) AS n_fast,
           count(*) FILTER (contact_type = 'Indlagt') AS n_admitted
    FROM ({LINKED_CONTACTS}) WHERE contact_date IS NOT NULL GROUP BY month_start
"""

STREAM_COHORT_SUMMARY = f"""
    SELECT if(sex IN ('M', 'K'), sex, 'other') AS sex_group, {COHORT_AGGREGATES}
    FROM ({REGISTRY_UPSERT}) GROUP BY sex_group
"""
