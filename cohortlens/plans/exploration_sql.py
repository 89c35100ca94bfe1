"""DuckDB reference queries for the exploration jobs. Tests compare each job with its query."""

from cohortlens.domain import STUDY_VARIABLES
from cohortlens.plans.enrolments_sql import ANALYTIC_TABLE, KEY

_UNPIVOTED_VALUES = f"""
SELECT {KEY}, target_bin, unnest({list(STUDY_VARIABLES)}) AS variable,
       unnest([{", ".join(STUDY_VARIABLES)}]::DOUBLE[]) AS value
FROM ({ANALYTIC_TABLE})
"""

_QUARTILES = """quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75"""

_STATISTICS = f"""count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min_value, {_QUARTILES}, max(value) AS max_value"""


def _correlation(x: str, y: str) -> str:
    return f"CASE WHEN isfinite(corr({x}, {y})) THEN corr({x}, {y}) END"


VALUE_FREQUENCIES = f"""
SELECT variable, value, count(*) AS n FROM (
    UNPIVOT ({ANALYTIC_TABLE})
    ON final_result, gender, region, highest_education, disability, imd_band, age_band
    INTO NAME variable VALUE value
) GROUP BY ALL
"""

OUTCOME_ASSOCIATION = f"""
WITH cases AS (
    UNPIVOT (SELECT final_result, target_bin, gender, region, highest_education, disability,
                    imd_ord::VARCHAR AS imd_ord, age_ord::VARCHAR AS age_ord
             FROM ({ANALYTIC_TABLE}))
    ON COLUMNS(* EXCLUDE (final_result, target_bin)) INTO NAME variable VALUE level
), levels AS (
    SELECT variable, level, count(*) AS n,
           count(*) FILTER (final_result = 'Withdrawn') AS n_withdrawn,
           count(*) FILTER (final_result = 'Fail') AS n_fail,
           count(*) FILTER (final_result = 'Pass') AS n_pass,
           count(*) FILTER (final_result = 'Distinction') AS n_distinction,
           avg(target_bin) AS pass_rate
    FROM cases GROUP BY ALL
), cells AS (
    SELECT variable, level, final_result, total, coalesce(seen, 0) AS seen,
           n * m / total AS expected
    FROM levels
    JOIN (SELECT variable, final_result, count(*) AS m FROM cases GROUP BY ALL) USING (variable)
    JOIN (SELECT variable, count(*) AS total FROM cases GROUP BY ALL) USING (variable)
    LEFT JOIN (SELECT variable, level, final_result, count(*) AS seen FROM cases GROUP BY ALL)
    USING (variable, level, final_result)
), tests AS (
    SELECT variable, total, sum((seen - expected) ** 2 / expected) AS chi_square,
           count(DISTINCT level) - 1 AS l, count(DISTINCT final_result) - 1 AS c
    FROM cells GROUP BY ALL
)
SELECT levels.*, chi_square, (l * c)::INT AS dof,
       sqrt(chi_square / nullif(total * least(l, c), 0)) AS cramers_v
FROM levels JOIN tests USING (variable)
"""

DESCRIBE_STATISTICS = (
    f"SELECT variable, {_STATISTICS} FROM ({_UNPIVOTED_VALUES}) GROUP BY ALL"
)

COURSE_DESCRIBE = f"""
SELECT code_module, code_presentation, variable, {_STATISTICS},
       {_correlation("value", "target_bin")} AS r_pass
FROM ({_UNPIVOTED_VALUES}) GROUP BY ALL
"""

SHAPE_REPORT = f"""
SELECT variable, count(value) AS n,
       CASE WHEN n < 4 THEN NULL WHEN min(value) = max(value) THEN 0
            ELSE kurtosis(value) END AS kurtosis,
       CASE WHEN n < 3 THEN NULL WHEN min(value) = max(value) THEN 0
            ELSE skewness(value) END AS skew
FROM ({_UNPIVOTED_VALUES}) GROUP BY variable
"""

CORRELATION_MATRIX = f"""
WITH cells AS ({_UNPIVOTED_VALUES})
SELECT a.variable AS x, b.variable AS y, count(a.value + b.value) AS n,
       {_correlation("a.value", "b.value")} AS r
FROM cells a JOIN cells b USING ({KEY}) GROUP BY ALL
"""

_SCORES = f"""
scores AS (
    SELECT score_medio AS value, count(*) OVER () AS n_scores, min(value) OVER () AS low,
           max(value) OVER () - low AS span, stddev_samp(value) OVER () * n_scores ** -0.2 AS h,
           quantile_cont(value, 0.75) OVER () - quantile_cont(value, 0.25) OVER () AS iqr
    FROM ({ANALYTIC_TABLE}) WHERE score_medio IS NOT NULL
), binned AS (
    SELECT *, least(span / (log2(n_scores) + 1),
                    greatest(2 * iqr / cbrt(n_scores), span / (2 * sqrt(n_scores)))) AS w,
           if(span = 0, 1, ceil(span / w))::INT AS n_bins,
           if(span = 0, 1, span / n_bins) AS width, if(span = 0, low - 0.5, low) AS origin
    FROM scores
)"""

SCORE_HISTOGRAM = f"""
WITH {_SCORES}
SELECT bin::INT AS bin, origin + bin * width AS bin_low, origin + (bin + 1) * width AS bin_high,
       count(value) AS n
FROM (SELECT *, unnest(range(n_bins)) AS bin
      FROM (SELECT DISTINCT n_bins, origin, width FROM binned))
LEFT JOIN (SELECT value, least(floor((value - origin + 1e-9) / width)::INT, n_bins - 1) AS bin
           FROM binned) USING (bin)
GROUP BY ALL
"""

SCORE_DENSITY = f"""
WITH {_SCORES}
SELECT point::INT AS point, x, avg(kernel) AS density, sum(kernel * width) AS scaled_count
FROM (
    SELECT *, low + point * span / 199 AS x,
           exp(-pow((x - value) / h, 2) / 2) / (h * sqrt(2 * pi())) AS kernel
    FROM (SELECT *, unnest(range(200)) AS point FROM binned WHERE span > 0)
) GROUP BY ALL
"""

_CLICKS_WITH_FENCES = f"""
WITH clicks AS (SELECT *, vle_total_clics::DOUBLE AS value FROM ({ANALYTIC_TABLE}))
SELECT *, q25 - 1.5 * (q75 - q25) AS low, q75 + 1.5 * (q75 - q25) AS high
FROM clicks JOIN (SELECT final_result, {_QUARTILES} FROM clicks GROUP BY ALL) USING (final_result)
"""

CLICKS_BOX_SUMMARY = f"""
SELECT final_result, target_ord AS position, count(*) AS n, q25, q50, q75,
       least(min(value) FILTER (value >= low), q25) AS whisker_low,
       greatest(max(value) FILTER (value <= high), q75) AS whisker_high,
       count(*) FILTER (value < low OR value > high) AS n_outliers
FROM ({_CLICKS_WITH_FENCES}) GROUP BY final_result, target_ord, q25, q50, q75
"""

CLICKS_OUTLIERS = f"""
SELECT {KEY}, final_result, vle_total_clics, if(value < low, 'low', 'high') AS side,
       if(value < low, low, high) AS fence
FROM ({_CLICKS_WITH_FENCES}) WHERE value < low OR value > high
"""

SCATTER_POINTS = f"""
SELECT {KEY}, vle_total_clics, score_medio, target_bin
FROM ({ANALYTIC_TABLE}) WHERE score_medio IS NOT NULL
"""

SCATTER_GRID = f"""
SELECT floor(vle_total_clics / 50)::BIGINT AS clicks_bin,
       floor((score_medio + 1e-9) / 5)::BIGINT AS score_bin, target_bin, count(*) AS n
FROM ({SCATTER_POINTS}) GROUP BY ALL
"""

COURSE_SUMMARY = f"""
SELECT code_module, code_presentation, module_presentation_length,
       count(id_student) AS n_enrolments,
       count(*) FILTER (target_ord = 0) AS n_withdrawn,
       count(*) FILTER (target_ord = 1) AS n_fail,
       count(*) FILTER (target_ord = 2) AS n_pass,
       count(*) FILTER (target_ord = 3) AS n_distinction,
       avg(target_bin) AS pass_rate, avg(score_medio) AS mean_score,
       median(vle_total_clics::DOUBLE) AS median_clicks
FROM courses FULL JOIN ({ANALYTIC_TABLE}) USING (code_module, code_presentation) GROUP BY ALL
"""


def _section(section: str, query: str, id_column: str, value_columns: str) -> str:
    return f"""
        SELECT '{section}', {id_column}, unnest(string_split('{value_columns}', ', ')),
               unnest([{value_columns}]::DOUBLE[]) FROM ({query})
    """


_DESCRIBE_COLUMNS = "n, mean, std, min_value, q25, q50, q75, max_value"
_BOX_PLOT_COLUMNS = "q25, q50, q75, whisker_low, whisker_high, n_outliers"

EXPLORATION_REPORT = f"""
SELECT 'outcomes' AS section, final_result AS name, 'n' AS item, count(*)::DOUBLE AS value
FROM ({ANALYTIC_TABLE}) GROUP BY final_result
UNION ALL {_section("describe", DESCRIBE_STATISTICS, "variable", _DESCRIBE_COLUMNS)}
UNION ALL {_section("shape", SHAPE_REPORT, "variable", "kurtosis, skew")}
UNION ALL {_section("box", CLICKS_BOX_SUMMARY, "final_result", _BOX_PLOT_COLUMNS)}
UNION ALL SELECT 'correlation', x, y, r FROM ({CORRELATION_MATRIX})
UNION ALL SELECT 'histogram', 'score_medio', bin::VARCHAR, n FROM ({SCORE_HISTOGRAM})
UNION ALL SELECT 'density', 'score_medio', point::VARCHAR, scaled_count FROM ({SCORE_DENSITY})
"""
