"""Reference SQL (DuckDB dialect) for the coffee study over the view ``coffee_grades``.

Each constant states what one coffee query returns; ``tests/`` compares them with the
Spark plans on small tables. The regressions are checked against NumPy instead.
"""

from __future__ import annotations

from lumenstat.plans.split_sql import three_way

_TEXT = ("owner", "country_of_origin", "farm_name", "lot_number", "mill", "company", "region", "producer",
         "owner_1", "variety", "processing_method", "color", "unit_of_measurement")
_CLEAN_COLS = ("x", "owner", "country_of_origin", "farm_name", "lot_number", "mill", "company", "region", "producer",
               "harvest_year", "grading_date", "owner_1", "variety", "processing_method", "aroma", "flavor",
               "aftertaste", "acidity", "body", "balance", "uniformity", "clean_cup", "sweetness", "cupper_points",
               "total_cup_points", "moisture", "category_one_defects", "quakers", "color", "category_two_defects",
               "unit_of_measurement", "altitude_low_meters", "altitude_high_meters", "altitude_mean_meters")
_NUMERIC = ("harvest_year", "aroma", "flavor", "aftertaste", "acidity", "body", "balance", "uniformity", "clean_cup",
            "sweetness", "cupper_points", "total_cup_points", "moisture", "category_one_defects", "quakers",
            "category_two_defects", "altitude_low_meters", "altitude_high_meters", "altitude_mean_meters")
_KEYS = ("owner", "country_of_origin", "region", "farm_name", "lot_number", "mill", "company", "producer")


def _blank(c: str) -> str:
    return f"CASE WHEN {c} IN ('', ' ') THEN NULL ELSE {c} END"


def _feet(c: str) -> str:
    return f"CASE WHEN unit_of_measurement = 'ft' THEN {c} * 0.3048 ELSE {c} END AS {c}"


CLEAN_CTES = rf"""
c_blank AS (
  SELECT * REPLACE ({', '.join(f'{_blank(c)} AS {c}' for c in _TEXT + ('harvest_year', 'grading_date'))})
  FROM coffee_grades
), clean AS (
  SELECT x, owner, country_of_origin, farm_name, lot_number, mill, company, region, producer,
         TRY_CAST(regexp_replace(right(harvest_year, 5), '^\s+|\s+$', '', 'g') AS DOUBLE) AS harvest_year,
         CAST(try_strptime(regexp_replace(regexp_replace(grading_date, '^\s+|\s+$', '', 'g'),
                                          '(\d)(st|nd|rd|th)\b', '\1', 'gi'), '%B %d, %Y') AS DATE) AS grading_date,
         owner_1, variety, processing_method, aroma, flavor, aftertaste, acidity, body, balance, uniformity,
         clean_cup, sweetness, cupper_points, total_cup_points, moisture, category_one_defects, quakers, color,
         category_two_defects, CASE WHEN unit_of_measurement = 'ft' THEN 'm' ELSE unit_of_measurement END
         AS unit_of_measurement, {', '.join(_feet(c) for c in ('altitude_low_meters', 'altitude_high_meters',
                                                                  'altitude_mean_meters'))}
  FROM c_blank
)"""

SPLIT_CTES = CLEAN_CTES + "," + three_way("clean", "total_cup_points", "CAST(x AS VARCHAR)") + """,
modelling AS (SELECT * FROM split3 WHERE split IN ('train', 'test'))"""

_KEEP = " AND ".join(f"EXISTS (SELECT 1 FROM split3 t WHERE t.split = 'train' AND t.{k} IS NOT DISTINCT FROM h.{k})"
                     for k in _KEYS)
KEEP_CTES = SPLIT_CTES + f""",
heldout AS (SELECT * FROM split3 WHERE split IN ('test', 'validation')),
kept AS (SELECT * FROM heldout h WHERE {_KEEP})"""

COFFEE_INGEST = "WITH " + CLEAN_CTES + "\nSELECT * FROM clean"

COFFEE_SPLIT = "WITH " + SPLIT_CTES + "\nSELECT x, split FROM split3"

COFFEE_KEEP_SEEN = "WITH " + KEEP_CTES + "\nSELECT x, split FROM kept"

COFFEE_ROWS_NOT_IN = "WITH " + KEEP_CTES + "\nSELECT x, split FROM heldout h WHERE NOT EXISTS (SELECT 1 FROM kept k WHERE " + \
    " AND ".join(f"k.{c} IS NOT DISTINCT FROM h.{c}" for c in _CLEAN_COLS) + ")"

COFFEE_PROFILE = "WITH " + CLEAN_CTES + "\n" + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS n_distinct, "
    f"count({c}) / count(*) AS completeness, count({c}) / count(*) >= 0.9 AS complete FROM clean" for c in _CLEAN_COLS)

COFFEE_CORRELATIONS = "WITH " + CLEAN_CTES + ",\ncomplete_rows AS (SELECT * FROM clean WHERE " + \
    " AND ".join(f"{c} IS NOT NULL" for c in _NUMERIC) + ")\n" + " UNION ALL ".join(
        f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN stddev_samp({a}) = 0 OR stddev_samp({b}) = 0 THEN NULL "
        f"ELSE round(corr({a}, {b}), 2) END AS r, count(*) AS n FROM complete_rows" for a in _NUMERIC for b in _NUMERIC)

COFFEE_PAIR_CORRELATION = "WITH " + SPLIT_CTES + """
SELECT 'moisture' AS col, count(*) AS n,
       CASE WHEN count(*) < 2 OR stddev_samp(moisture) = 0 OR stddev_samp(total_cup_points) = 0 THEN NULL
            ELSE corr(moisture, total_cup_points) END AS r
FROM modelling WHERE moisture IS NOT NULL AND total_cup_points IS NOT NULL"""

COFFEE_BOX_STATS = "WITH " + SPLIT_CTES + ",\nstacked AS (" + " UNION ALL ".join(
    f"SELECT '{b}' AS \"by\", CAST({b} AS DOUBLE) AS value, total_cup_points AS y FROM modelling"
    for b in ("category_one_defects", "category_two_defects", "quakers", "moisture")) + """),
q AS (SELECT "by", value, count(*) AS n, quantile_cont(y, 0.25) AS q1, quantile_cont(y, 0.5) AS median,
             quantile_cont(y, 0.75) AS q3 FROM stacked GROUP BY "by", value)
SELECT q."by", q.value, q.n, q.q1, q.median, q.q3,
       min(y) FILTER (WHERE y >= q1 - 1.5 * (q3 - q1)) AS lower, max(y) FILTER (WHERE y <= q3 + 1.5 * (q3 - q1)) AS upper,
       count_if(y < q1 - 1.5 * (q3 - q1) OR y > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM q JOIN stacked s ON s."by" = q."by" AND s.value IS NOT DISTINCT FROM q.value
GROUP BY q."by", q.value, q.n, q.q1, q.median, q.q3"""

COFFEE_SCATTER_FIT = "WITH " + SPLIT_CTES + "\n" + " UNION ALL ".join(
    f"SELECT '{x}' AS x_col, regr_slope(total_cup_points, {x}) AS slope, "
    f"regr_intercept(total_cup_points, {x}) AS intercept, regr_r2(total_cup_points, {x}) AS r2, "
    f"regr_count(total_cup_points, {x}) AS n, "
    f"count_if({x} IS NOT NULL AND total_cup_points IS NOT NULL{' AND ' + x + ' < 5000' if x.startswith('alt') else ''})"
    f" AS n_shown FROM modelling" for x in ("cupper_points", "moisture", "altitude_mean_meters"))

COFFEE_EFFECTS_LEADERBOARD = "WITH " + SPLIT_CTES + """,
train AS (SELECT * FROM split3 WHERE split = 'train'),
test AS (SELECT * FROM split3 WHERE split = 'test'),
mu AS (SELECT avg(total_cup_points) AS mu FROM train),
b_c AS (SELECT country_of_origin, avg(total_cup_points - mu.mu) AS b FROM train, mu
        WHERE country_of_origin IS NOT NULL GROUP BY country_of_origin),
b_p AS (SELECT cupper_points, avg(total_cup_points - mu.mu) AS b FROM train, mu GROUP BY cupper_points)
SELECT 1 AS seq, 'mean' AS model, sqrt(avg((total_cup_points - mu.mu) ^ 2)) AS rmse, count(*) AS n, 0 AS n_fallback
FROM test, mu
UNION ALL
SELECT 2, 'country', sqrt(avg((total_cup_points - coalesce(mu.mu + b_c.b, mu.mu)) ^ 2)), count(*), count_if(b_c.b IS NULL)
FROM test t LEFT JOIN b_c USING (country_of_origin), mu
UNION ALL
SELECT 3, 'cupper_points', sqrt(avg((total_cup_points - coalesce(mu.mu + b_p.b, mu.mu)) ^ 2)), count(*),
       count_if(b_p.b IS NULL)
FROM test t LEFT JOIN b_p USING (cupper_points), mu"""

COFFEE_SPLIT_SUMMARY = "WITH " + SPLIT_CTES + """
SELECT split, count(*) AS n,
       count(DISTINCT country_of_origin) + max(CASE WHEN country_of_origin IS NULL THEN 1 ELSE 0 END) AS n_countries,
       avg(total_cup_points) AS mean, stddev_samp(total_cup_points) AS sd, quantile_cont(total_cup_points, 0.5) AS median,
       min(total_cup_points) AS min, max(total_cup_points) AS max, max(grading_date) AS latest_grading
FROM split3 GROUP BY split"""

QUERIES = {
    "coffee_ingest": COFFEE_INGEST,
    "coffee_split": COFFEE_SPLIT,
    "coffee_keep_seen": COFFEE_KEEP_SEEN,
    "coffee_rows_not_in": COFFEE_ROWS_NOT_IN,
    "coffee_profile": COFFEE_PROFILE,
    "coffee_correlations": COFFEE_CORRELATIONS,
    "coffee_pair_correlation": COFFEE_PAIR_CORRELATION,
    "coffee_box_stats": COFFEE_BOX_STATS,
    "coffee_scatter_fit": COFFEE_SCATTER_FIT,
    "coffee_effects_leaderboard": COFFEE_EFFECTS_LEADERBOARD,
    "coffee_split_summary": COFFEE_SPLIT_SUMMARY,
}
