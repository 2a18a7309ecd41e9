"""DuckDB reference queries for the biopsy preprocessing jobs."""

from cohortkit.sources.catalog import BIOPSY_FEATURES


def _for_each_feature(template: str) -> str:
    return ", ".join(
        f"{template.format(name=name, position=position)} AS {name}"
        for position, name in enumerate(BIOPSY_FEATURES, start=1)
    )


_ELEMENT = "CASE WHEN len(measurements) = 30 AND isfinite(measurements[{position}]) THEN measurements[{position}] END"
_MATRIX = f"SELECT biopsy_id, {_for_each_feature(_ELEMENT)}, target FROM biopsies"
_TRAINING_VALUE = "if(target IN (0, 1), m.{name}, NULL)"

BIOPSY_MATRIX = f"""
    SELECT *, (30 - list_count([{", ".join(BIOPSY_FEATURES)}]))::INTEGER AS n_missing,
           (n_missing = 0 AND target IN (0, 1)) IS TRUE AS trainable
    FROM ({_MATRIX})
"""

STRATIFIED_FOLDS = f"""
    WITH placed AS (
        SELECT biopsy_id, target, (row_number() OVER (ORDER BY target, biopsy_id) - 1) % 5 AS dealt_to
        FROM ({BIOPSY_MATRIX}) WHERE trainable
    )
    SELECT unnest(list_sort(list(biopsy_id))) AS biopsy_id, target, unnest(list_sort(list(dealt_to)))::INTEGER AS fold
    FROM placed GROUP BY target
"""

_IMPUTED = f"coalesce(m.{{name}}, median({_TRAINING_VALUE}) OVER ())"
IMPUTE_MEDIAN = (
    f"SELECT biopsy_id, target, {_for_each_feature(_IMPUTED)} FROM ({_MATRIX}) m"
)

_SCALED = f"""
    (m.{{name}} - avg({_TRAINING_VALUE}) OVER ()) / coalesce(nullif(stddev_pop({_TRAINING_VALUE}) OVER (), 0), 1)
"""
STANDARDIZE_BIOPSIES = (
    f"SELECT biopsy_id, target, {_for_each_feature(_SCALED)} FROM ({_MATRIX}) m"
)
