"""DuckDB reference queries for the evaluation jobs. Tests compare each job with its query."""

_MODEL = "run_id, task, model"
_IS_CLASSIFIER = "task IN ('clasificacion_binario', 'clasificacion_ordinal', 'pi2')"
_IS_COMPLETE = "isfinite(y_test) AND isfinite(y_pred)"
_CASES = f"SELECT * FROM saved_predictions WHERE {_IS_CLASSIFIER} AND {_IS_COMPLETE}"
_LABELS = f"SELECT DISTINCT {_MODEL}, unnest([y_test, y_pred]) AS label FROM ({_CASES})"


def _class_name(label: str) -> str:
    return f"""CASE WHEN {label} IN (0, 1, 2, 3) THEN (CASE task
        WHEN 'clasificacion_binario' THEN ['no_aprueba', 'aprueba']
        WHEN 'clasificacion_ordinal' THEN ['Withdrawn', 'Fail', 'Pass', 'Distinction']
    END)[{label}::INT + 1] END"""


def _rounded_ratio(numerator: str, denominator: str) -> str:
    return f"if({denominator} = 0, 0, round_even(10000 * {numerator} / ({denominator}), 0) / 10000)"


CONFUSION_MATRIX = f"""
WITH labels AS ({_LABELS})
SELECT {_MODEL}, y_test, y_pred, {_class_name("y_test")} AS true_name,
       {_class_name("y_pred")} AS predicted_name, coalesce(n, 0) AS n
FROM (SELECT {_MODEL}, a.label AS y_test, b.label AS y_pred
      FROM labels a JOIN labels b USING ({_MODEL}))
LEFT JOIN (SELECT {_MODEL}, y_test, y_pred, count(*) AS n FROM ({_CASES}) GROUP BY ALL)
USING ({_MODEL}, y_test, y_pred)
"""

BINARY_F1 = f"""
SELECT {_MODEL}, positive_label,
       count(*) FILTER (y_test = positive_label AND y_pred = positive_label) AS tp,
       count(*) FILTER (y_test <> positive_label AND y_pred = positive_label) AS fp,
       count(*) FILTER (y_test <> positive_label AND y_pred <> positive_label) AS tn,
       count(*) FILTER (y_test = positive_label AND y_pred <> positive_label) AS fn,
       {_rounded_ratio("tp", "tp + fp")} AS precision, {_rounded_ratio("tp", "tp + fn")} AS recall,
       {_rounded_ratio("2 * tp", "2 * tp + fp + fn")} AS f1_score
FROM (SELECT *, unnest(if(task = 'clasificacion_ordinal', [0, 1, 2, 3], [1])) AS positive_label
      FROM ({_CASES}))
GROUP BY {_MODEL}, positive_label
"""

MACRO_METRICS = f"""
SELECT {_MODEL}, max(n_cases) AS n, avg(p) AS precision_macro, avg(r) AS recall_macro,
       avg(if(p + r = 0, 0, 2 * p * r / (p + r))) AS f1_macro, max(accuracy) AS accuracy
FROM (
    SELECT {_MODEL}, label, count(*) AS n_cases, avg((y_test = y_pred)::INT) AS accuracy,
           coalesce(avg((y_test = label)::INT) FILTER (y_pred = label), 0) AS p,
           coalesce(avg((y_pred = label)::INT) FILTER (y_test = label), 0) AS r
    FROM ({_CASES}) JOIN ({_LABELS}) USING ({_MODEL}) GROUP BY ALL
) GROUP BY ALL
"""

ROC_AUC = f"""
WITH ranked AS (
    SELECT *, y_test = max(y_test) OVER (PARTITION BY {_MODEL}) AS positive,
           rank() OVER (PARTITION BY {_MODEL} ORDER BY y_score)
               + (count(*) OVER (PARTITION BY {_MODEL}, y_score) - 1) / 2 AS mid_rank
    FROM saved_predictions WHERE isfinite(y_test) AND isfinite(y_score)
), areas AS (
    SELECT {_MODEL}, count(*) AS n, count(*) FILTER (positive) AS p,
           CASE WHEN count(DISTINCT y_test) = 2
                THEN (sum(mid_rank) FILTER (positive) - p * (p + 1) / 2) / (p * (n - p))
           END AS roc_auc
    FROM ranked GROUP BY {_MODEL}
)
SELECT {_MODEL}, coalesce(n, 0) AS n_scored, roc_auc
FROM (SELECT DISTINCT {_MODEL} FROM saved_predictions WHERE {_IS_CLASSIFIER})
LEFT JOIN areas USING ({_MODEL})
"""

ERROR_METRICS = f"""
SELECT {_MODEL}, count(*) AS n, avg(pow(y_test - y_pred, 2)) AS mse, sqrt(mse) AS rmse,
       CASE WHEN n = 1 THEN NULL WHEN count(DISTINCT y_test) = 1 THEN (mse = 0)::DOUBLE
            ELSE 1 - mse / var_pop(y_test) END AS r2
FROM saved_predictions
WHERE task IN ('regresion_score', 'clasificacion_binario', 'pi2') AND {_IS_COMPLETE}
GROUP BY {_MODEL}
"""

BEST_MODEL = f"""
SELECT run_id, task, metric, n_models, model, value FROM (
    SELECT *, (count(*) OVER contest)::INT AS n_models, max(value) OVER contest AS highest FROM (
        SELECT {_MODEL}, 'f1_macro' AS metric, f1_macro AS value FROM ({MACRO_METRICS})
        UNION ALL SELECT {_MODEL}, 'r2', r2 FROM ({ERROR_METRICS})
        WHERE task = 'regresion_score' AND r2 IS NOT NULL
    ) WINDOW contest AS (PARTITION BY run_id, task)
) WHERE highest - value <= 1e-12
QUALIFY row_number() OVER (PARTITION BY run_id, task ORDER BY list_position(
    ['logistic_regression', 'linear_regression', 'random_forest', 'gradient_boosting'], model
) NULLS LAST, model) = 1
"""

METRICS_REPORT = f"""
SELECT run_id, task AS tarea, model AS modelo,
       unnest(['precision_macro', 'recall_macro', 'f1_macro', 'accuracy', 'roc_auc']) AS metrica,
       unnest([precision_macro, recall_macro, f1_macro, accuracy, roc_auc]) AS valor
FROM ({MACRO_METRICS}) JOIN ({ROC_AUC}) USING ({_MODEL})
UNION ALL SELECT {_MODEL}, unnest(if(task = 'pi2', ['msePI2', 'r2PI2'], ['mse', 'r2'])),
                 unnest([mse, r2])
FROM ({ERROR_METRICS})
UNION ALL SELECT {_MODEL}, 'rmse', rmse FROM ({ERROR_METRICS}) WHERE task = 'regresion_score'
"""

PREDICTIONS_EXPORT = f"""
SELECT 'pred_' || short_name || '_' || model AS output_name,
       if(task = 'pi2', 'run_id,y_research_test,y_research_pred', 'run_id,y_test,y_pred') AS header,
       count(*) AS n_rows, count(*) FILTER ({_IS_COMPLETE}) AS n_complete,
       sum(y_test) FILTER (isfinite(y_test)) AS sum_test,
       sum(y_pred) FILTER (isfinite(y_pred)) AS sum_pred
FROM saved_predictions
JOIN (VALUES ('clasificacion_binario', 'binario'), ('clasificacion_ordinal', 'ordinal'),
             ('regresion_score', 'regresion'), ('pi2', 'pi2')) AS tasks(task, short_name)
USING (task) GROUP BY ALL
"""
