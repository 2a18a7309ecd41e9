"""DuckDB SQL equivalents of the trajectory jobs."""

from cohortkit.plans.clinical_sql import ALC_POINTS, QUARTILES

ALC_TREND = "UNION ALL".join(
    f"""
    SELECT '{scope}' AS scope, count(*) AS n_points,
           CASE WHEN min(day) < max(day) THEN regr_slope(value, day) END AS slope,
           CASE WHEN min(day) < max(day) THEN regr_intercept(value, day) END AS intercept,
           CASE WHEN min(day) < max(day) THEN if(min(value) = max(value), 1, corr(value, day) ** 2) END AS r2
    FROM ({ALC_POINTS}) WHERE {condition}
    """
    for scope, condition in (
        ("all", "true"),
        ("stable", "label = 0"),
        ("fast", "label = 1"),
    )
)

ALC_ALIGNED_SERIES = f"""
    SELECT patient_id, label, day AS days_since_dx, value,
           CASE WHEN min(day) OVER () < max(day) OVER ()
                THEN regr_intercept(value, day) OVER () + regr_slope(value, day) OVER () * day END AS fitted
    FROM ({ALC_POINTS})
"""

ALC_DENSITY_GRID = f"""
    SELECT 30 * floor(day / 30)::BIGINT AS day_start, 5 * floor(value / 5) + 0 AS value_start, count(*) AS n_points,
           count(*) FILTER (label = 0) AS n_stable, count(*) FILTER (label = 1) AS n_fast
    FROM ({ALC_POINTS}) GROUP BY ALL
"""

ALC_TRAJECTORY_BANDS = f"""
    SELECT label, day // 90 * 90 AS day_start, count(*) AS n, count(DISTINCT patient_id) AS n_patients, {QUARTILES}
    FROM ({ALC_POINTS}) WHERE label IN (0, 1) AND day >= 0 GROUP BY label, day_start
"""
