"""DuckDB reference queries for the experiment jobs."""

from cohortkit.plans.clinical_sql import NUMBER_PATTERN

_LATEST_METRICS = """
    SELECT run_id, metric, value FROM run_metrics WHERE isfinite(value)
    QUALIFY row_number() OVER (PARTITION BY run_id, metric ORDER BY step DESC, ts DESC, value DESC) = 1
"""

HOLDOUT_ACCURACY = """
    SELECT run_id, count(label = prediction) AS n_judged, count(*) - n_judged AS n_skipped,
           count(*) FILTER (label = prediction) AS n_correct, n_correct / nullif(n_judged, 0) AS accuracy
    FROM holdout_scores GROUP BY run_id
"""

CONFUSION_MATRIX = """
    SELECT run_id, label, prediction, count(*) AS n_cases
    FROM holdout_scores WHERE label IS NOT NULL AND prediction IS NOT NULL GROUP BY ALL
"""

CLASS_REPORT = """
    WITH judged AS (FROM holdout_scores WHERE label IS NOT NULL AND prediction IS NOT NULL),
    classes AS (
        SELECT run_id, class, count(*) FILTER (label = class) AS support,
               coalesce(avg((label = class)::INTEGER) FILTER (prediction = class), 0) AS p,
               coalesce(avg((prediction = class)::INTEGER) FILTER (label = class), 0) AS r,
               coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
        FROM (SELECT DISTINCT run_id, unnest([label, prediction]) AS class FROM judged) JOIN judged USING (run_id)
        GROUP BY run_id, class
    )
    SELECT run_id, class::VARCHAR AS entry, p AS precision, r AS recall, f AS f1, support FROM classes
    UNION ALL
    SELECT run_id, 'macro', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM classes GROUP BY run_id
    UNION ALL
    SELECT run_id, 'weighted', weighted_avg(p, support), weighted_avg(r, support), weighted_avg(f, support),
           sum(support)::BIGINT
    FROM classes GROUP BY run_id
    UNION ALL
    SELECT run_id, 'accuracy', avg((label = prediction)::INTEGER) AS a, a, a, count(*) FROM judged GROUP BY run_id
"""

ROC_AUC = """
    WITH ranked AS (
        SELECT run_id, label, (rank() OVER by_score + count(*) OVER by_score) / 2 AS midrank
        FROM holdout_scores WHERE label IN (0, 1) AND isfinite(score)
        WINDOW by_score AS (PARTITION BY run_id ORDER BY score)
    )
    SELECT run_id, count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative,
           (sum(midrank * label) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc
    FROM (SELECT DISTINCT run_id FROM holdout_scores) LEFT JOIN ranked USING (run_id) GROUP BY run_id
"""

RECORD_HOLDOUT_METRICS = f"""
    SELECT DISTINCT run_id, metric, ts, value, step, false AS is_new FROM run_metrics
    UNION ALL
    SELECT run_id, 'accuracy', TIMESTAMP '2026-04-01', accuracy,
           (SELECT coalesce(max(step) + 1, 0) FROM run_metrics m WHERE m.run_id = a.run_id AND metric = 'accuracy'),
           true
    FROM ({HOLDOUT_ACCURACY}) a SEMI JOIN experiment_runs USING (run_id) WHERE n_judged > 0
"""

RUN_OVERVIEW = f"""
    WITH params AS (SELECT run_id, map(list(param), list(value)) AS p FROM run_params GROUP BY run_id),
         metrics AS (SELECT run_id, map(list(metric), list(value)) AS m FROM ({_LATEST_METRICS}) GROUP BY run_id)
    SELECT run_id, experiment, run_name, status, (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS seconds,
           p['n_estimators'] AS n_estimators, p['max_depth'] AS max_depth, p['min_samples_split'] AS min_samples_split,
           p['C'] AS c, p['test_size'] AS test_size, m['accuracy'] AS accuracy, m['cv_best_score'] AS cv_best_score
    FROM experiment_runs LEFT JOIN params USING (run_id) LEFT JOIN metrics USING (run_id)
"""

BEST_RUN_PER_EXPERIMENT = f"""
    SELECT experiment, count(*) OVER (PARTITION BY experiment) AS n_runs, run_id, run_name, model_path,
           value AS accuracy
    FROM experiment_runs JOIN ({_LATEST_METRICS}) USING (run_id) WHERE status = 'FINISHED' AND metric = 'accuracy'
    QUALIFY row_number() OVER (PARTITION BY experiment ORDER BY value DESC, start_time, run_id) = 1
"""

CV_WINNER = """
    WITH folds AS (
        FROM run_metrics WHERE metric = 'fold_accuracy' AND isfinite(value) AND step BETWEEN 0 AND 4
        QUALIFY row_number() OVER (PARTITION BY run_id, step ORDER BY ts DESC, value DESC) = 1
    ),
    candidates AS (
        SELECT *, count(*) OVER rivals AS n_candidates, max(cv_score) OVER rivals AS best_score
        FROM experiment_runs
        JOIN (SELECT run_id, avg(value) AS cv_score FROM folds GROUP BY run_id HAVING count(*) = 5) USING (run_id)
        WHERE status = 'FINISHED' AND run_name IS NOT NULL
        WINDOW rivals AS (PARTITION BY experiment, run_name)
    )
    SELECT experiment, run_name, n_candidates, run_id, cv_score FROM candidates WHERE cv_score >= best_score - 1e-9
    QUALIFY row_number() OVER (PARTITION BY experiment, run_name ORDER BY start_time, run_id) = 1
"""

RUN_PARAM_CHECKS = f"""
    WITH judged AS (
        SELECT *, trim(value, ' ') AS bare, TRY_CAST(bare AS DOUBLE) AS x,
               if(param IN ('test_size', 'C'), regexp_full_match(bare, {NUMBER_PATTERN}) AND isfinite(x) IS TRUE,
                  regexp_full_match(bare, '[+-]?[0-9]+')) AS well_formed,
               CASE param WHEN 'test_size' THEN x > 0 AND x < 1 WHEN 'C' THEN x > 0
                          WHEN 'n_estimators' THEN x BETWEEN 10 AND 500 WHEN 'max_iter' THEN x >= 100
                          WHEN 'max_depth' THEN x >= 1 ELSE true END AS in_bounds
        FROM run_params WHERE param IN ('test_size', 'C', 'n_estimators', 'max_iter', 'max_depth', 'random_state')
    )
    SELECT run_id, param, value, if(well_formed, 'range', 'type') AS rule
    FROM judged WHERE NOT (well_formed AND in_bounds) AND NOT (param = 'max_depth' AND bare = 'None')
"""
