"""DuckDB SQL for the reports on the training matrix."""

from loanloom.plans.matrix_sql import SCORING_MATRIX, TRAINING_MATRIX
from loanloom.sources.tables_sql import TEXT

MATRIX_PROFILE = f"""
    SELECT feature, count(value) AS n_values, count(*) - count(value) AS n_missing,
           min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
    FROM ({TRAINING_MATRIX}) GROUP BY feature"""

FEATURE_LABEL_CONTRAST = f"""
    SELECT feature,
           count(value) FILTER (target = 0) AS n_repaid,
           count(value) FILTER (target = 1) AS n_default,
           avg(value) FILTER (target = 0) AS mean_repaid,
           avg(value) FILTER (target = 1) AS mean_default,
           CASE WHEN n_repaid > 0 AND n_default > 0
                     AND count(DISTINCT value) FILTER (target IN (0, 1)) > 1
                THEN corr(value, target) FILTER (target IN (0, 1)) END AS correlation
    FROM ({TRAINING_MATRIX})
    WHERE feature NOT IN {tuple(TEXT["application_train"])} GROUP BY feature"""

FEATURE_CORRELATIONS = f"""
    WITH cells AS MATERIALIZED (
        FROM ({TRAINING_MATRIX}) WHERE feature NOT IN {tuple(TEXT["application_train"])})
    SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.value + b.value) AS n_both,
           CASE WHEN n_both >= 2
                     AND stddev_pop(a.value + 0 * b.value) > 1e-6 * abs(avg(a.value + 0 * b.value))
                     AND stddev_pop(b.value + 0 * a.value) > 1e-6 * abs(avg(b.value + 0 * a.value))
                THEN corr(a.value, b.value) END AS correlation
    FROM cells AS a JOIN cells AS b ON a.sk_id_curr = b.sk_id_curr AND a.feature < b.feature
    GROUP BY a.feature, b.feature"""

MATRIX_DRIFT = f"""
    WITH cells AS MATERIALIZED (
        SELECT feature, value, false AS is_new FROM ({TRAINING_MATRIX})
        UNION ALL SELECT feature, value, true FROM ({SCORING_MATRIX})),
    deciles AS (
        SELECT feature, [known[(k * len(known) + 9) // 10] FOR k IN range(1, 10)] AS edges
        FROM (SELECT feature, list(value ORDER BY value) AS known FROM cells
              WHERE NOT is_new AND value IS NOT NULL GROUP BY feature)),
    bins AS (
        SELECT feature,
               CASE WHEN value IS NULL OR feature IN {tuple(TEXT["application_train"])} THEN value
                    ELSE coalesce(len([e FOR e IN edges IF value - e > 1e-9 * greatest(1, abs(e))]),
                                  0) END AS bin,
               count(*) FILTER (NOT is_new) AS n_train, count(*) FILTER (is_new) AS n_new
        FROM cells LEFT JOIN deciles USING (feature) GROUP BY feature, bin),
    shares AS (
        SELECT *, (n_train + 0.5) / sum(n_train + 0.5) OVER (PARTITION BY feature) AS p,
               (n_new + 0.5) / sum(n_new + 0.5) OVER (PARTITION BY feature) AS q
        FROM bins)
    SELECT feature, coalesce(max(n_train) FILTER (bin IS NULL), 0) AS n_missing_train,
           coalesce(max(n_new) FILTER (bin IS NULL), 0) AS n_missing_new, count(*) AS n_bins,
           CASE WHEN sum(n_train) > 0 AND sum(n_new) > 0 THEN sum((q - p) * ln(q / p)) END AS psi
    FROM shares GROUP BY feature"""
