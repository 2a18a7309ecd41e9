"""DuckDB SQL reference queries for the feature jobs."""

from cohortkit.plans.clinical_sql import (
    ALC_READINGS,
    SELECT_HISTORY_FEATURES,
    LINKED_CONTACTS,
    PATIENT_FEATURES,
    SLOPE,
    VALID_CONTACT,
    VALID_LAB,
    VALID_PATIENT,
)

FEATURE_MATRIX = PATIENT_FEATURES

VALIDATED_FEATURE_MATRIX = f"""
    WITH cancer_registry AS (FROM main.cancer_registry WHERE {VALID_PATIENT}),
         hospital_contacts AS (SELECT DISTINCT * FROM main.hospital_contacts WHERE {VALID_CONTACT}),
         lab_results AS (SELECT DISTINCT * FROM main.lab_results WHERE {VALID_LAB})
    FROM ({PATIENT_FEATURES})
"""

FIRST_YEAR_FEATURES = f"""
    WITH readings AS (FROM ({ALC_READINGS}) WHERE day BETWEEN 0 AND 364),
         events AS (FROM ({LINKED_CONTACTS}) WHERE day BETWEEN 0 AND 364)
    {SELECT_HISTORY_FEATURES}
"""

FEATURE_PREVIEW = f"""
    SELECT (row_number() OVER (ORDER BY patient_id))::INTEGER AS row_no, *
    FROM ({PATIENT_FEATURES}) QUALIFY row_no <= 50
"""

MISSING_PROFILE = f"""
    WITH counts AS (
        SELECT unnest(['sex', 'age_at_dx', 'value_max', 'value_min', 'n_readings', 'slope', 'n_events']) AS feature,
               count(*) AS n_cells,
               count(*) - unnest([count(sex), count(age_at_dx), count(value_max), count(value_min),
                                  count(n_readings), count(slope), count(n_events)]) AS n_missing
        FROM ({PATIENT_FEATURES})
    )
    FROM counts
    UNION ALL
    SELECT 'total', sum(n_cells)::BIGINT, sum(n_missing)::BIGINT FROM counts
"""

CUSTOMER_ORDER_FEATURES = f"""
    WITH ordered AS (SELECT o_custkey, count(*) AS n, min(o_orderdate) AS first_order FROM orders GROUP BY o_custkey),
    readings AS (
        SELECT o_custkey, l_quantity AS value, floor((epoch_us(l_shipdate) - epoch_us(first_order)) / 86400e6) AS day
        FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN ordered USING (o_custkey)
        WHERE l_returnflag = 'R' AND isfinite(l_quantity)
    ),
    returned AS (
        SELECT o_custkey, max(value) AS value_max, min(value) AS value_min, count(*) AS n, {SLOPE} AS slope
        FROM readings GROUP BY o_custkey
    )
    SELECT c_custkey, c_mktsegment, value_max, value_min, coalesce(returned.n, 0) AS n_readings, slope,
           coalesce(ordered.n, 0) AS n_events
    FROM customer
    LEFT JOIN ordered ON ordered.o_custkey = c_custkey
    LEFT JOIN returned ON returned.o_custkey = c_custkey
"""
