"""Reference SQL (DuckDB dialect) for the games study over the view ``game_rows``.

Each constant states what one games query returns; ``tests/`` compares them with the
Spark plans on small tables. The regressions are checked against NumPy instead.
"""

from __future__ import annotations

from lumenstat.plans.split_sql import three_way

_TEXT_COLS = ("name", "platform", "genre", "publisher", "developer", "rating")
_NUMERIC = ("year_of_release", "na_sales", "eu_sales", "jp_sales", "other_sales", "global_sales", "critic_score",
            "critic_count", "user_score", "user_count", "n_platforms", "top_pub", "top_dev")
_RAW_COLS = ("game_row", "name", "platform", "year_of_release", "genre", "publisher", "na_sales", "eu_sales",
             "jp_sales", "other_sales", "global_sales", "critic_score", "critic_count", "user_score", "user_count",
             "developer", "rating")


def _blank(c: str) -> str:
    return f"CASE WHEN {c} IN ('', ' ') THEN NULL ELSE {c} END"


CLEAN_CTES = f"""
g_typed AS (
  SELECT game_row, {_blank('name')} AS name, {_blank('platform')} AS platform,
         TRY_CAST({_blank('year_of_release')} AS INTEGER) AS year_of_release, {_blank('genre')} AS genre,
         {_blank('publisher')} AS publisher, na_sales, eu_sales, jp_sales, other_sales, global_sales,
         critic_score, critic_count, CAST(trunc(TRY_CAST({_blank('user_score')} AS DOUBLE) * 10) AS INTEGER) AS user_score,
         user_count, {_blank('developer')} AS developer, {_blank('rating')} AS rating
  FROM game_rows
), g_complete AS (
  SELECT * FROM g_typed WHERE {' AND '.join(f'{c} IS NOT NULL' for c in _RAW_COLS)}
), top_pub AS (
  SELECT publisher FROM (SELECT publisher, rank() OVER (ORDER BY round(sum(global_sales), 6) DESC) AS r
                         FROM g_complete GROUP BY publisher) WHERE r <= 10
), top_dev AS (
  SELECT developer FROM (SELECT developer, rank() OVER (ORDER BY round(sum(global_sales), 6) DESC) AS r
                         FROM g_complete GROUP BY developer) WHERE r <= 10
), clean AS (
  SELECT game_row, name, platform, year_of_release, genre, publisher, na_sales, eu_sales, jp_sales, other_sales,
         global_sales, critic_score, critic_count, user_score, user_count, developer,
         CASE WHEN rating IN ('E', 'E10+', 'M', 'T') THEN rating ELSE 'Other' END AS rating,
         count(*) OVER (PARTITION BY name) AS n_platforms,
         CAST(publisher IN (SELECT publisher FROM top_pub) AS INTEGER) AS top_pub,
         CAST(developer IN (SELECT developer FROM top_dev) AS INTEGER) AS top_dev
  FROM g_complete
)"""

SPLIT_CTES = CLEAN_CTES + "," + three_way("clean", "global_sales", "CAST(game_row AS VARCHAR)")

GAMES_INGEST = "WITH " + CLEAN_CTES + "\nSELECT * FROM clean"

GAMES_THREE_WAY_SPLIT = "WITH " + SPLIT_CTES + "\nSELECT game_row, split FROM split3"

GAMES_SHARED_LEVELS = "WITH " + SPLIT_CTES + ",\nlv AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", {c} AS level, bool_or(split = 'train') AS in_train FROM split3 "
    f"WHERE {c} IS NOT NULL GROUP BY {c}" for c in ("genre", "platform", "rating")) + """)
SELECT "column", level, in_train,
       CAST(row_number() OVER (PARTITION BY "column" ORDER BY level) - 1 AS INTEGER) AS level_index FROM lv"""

GAMES_MEAN_BASELINE = "WITH " + SPLIT_CTES + """,
mu AS (SELECT avg(global_sales) AS mu FROM split3 WHERE split = 'train')
SELECT mu.mu, sqrt(avg((global_sales - mu.mu) ^ 2)) AS rmse, count(*) AS n
FROM split3, mu WHERE split = 'test' GROUP BY mu.mu"""

def _present(c: str) -> str:
    """A cell counts as present unless null or, for text columns, one of the null tokens."""
    text = c in _TEXT_COLS or c in ("year_of_release", "user_score")
    return f"{c} IS NOT NULL AND {c} NOT IN ('', ' ')" if text else f"{c} IS NOT NULL"


GAMES_COMPLETENESS = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(*) AS n_rows, count_if({_present(c)}) AS n_present, "
    f"count_if({_present(c)}) / count(*) AS completeness FROM game_rows" for c in _RAW_COLS) + ")"

GAMES_COMPLETE_COLUMNS = f"SELECT \"column\", completeness FROM ({GAMES_COMPLETENESS}) WHERE completeness >= 0.9"

GAMES_CARDINALITY = "WITH " + CLEAN_CTES + "\n" + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS n_distinct "
    f"FROM clean" for c in _TEXT_COLS)

GAMES_CORRELATIONS = "WITH " + CLEAN_CTES + "\n" + " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, "
    f"CASE WHEN stddev_samp({a}) = 0 OR stddev_samp({b}) = 0 THEN NULL ELSE round(corr({a}, {b}), 2) END AS r FROM clean"
    for a in _NUMERIC for b in _NUMERIC)

GAMES_REPEATED_NAMES = "WITH " + CLEAN_CTES + """
SELECT name, count(*) AS n, count(DISTINCT platform) AS n_platforms FROM clean GROUP BY name HAVING count(*) > 1"""

GAMES_MULTI_VALUED_NAMES = "WITH " + CLEAN_CTES + """
SELECT 'developer' AS attribute, name, count(DISTINCT developer) AS n_values FROM clean GROUP BY name
HAVING count(DISTINCT developer) > 1
UNION ALL
SELECT 'publisher', name, count(DISTINCT publisher) FROM clean GROUP BY name HAVING count(DISTINCT publisher) > 1"""

GAMES_YEAR_SPAN = "WITH " + CLEAN_CTES + """
SELECT name, count(DISTINCT year_of_release) AS n_years, CAST(max(year_of_release) - min(year_of_release) AS INTEGER) AS span
FROM clean GROUP BY name HAVING count(DISTINCT year_of_release) > 1"""

GAMES_NAME_DRILLDOWN = "WITH " + CLEAN_CTES + """
SELECT game_row, name, platform, developer, publisher, year_of_release FROM clean
WHERE name IN (SELECT name FROM clean GROUP BY name HAVING count(DISTINCT developer) > 1)"""

TOP_SALES_GROUPS = "WITH " + CLEAN_CTES + "\n" + " UNION ALL ".join(
    f"SELECT * FROM (SELECT '{k}' AS kind, {k} AS value, round(sum(global_sales), 6) AS total, "
    f"CAST(rank() OVER (ORDER BY round(sum(global_sales), 6) DESC) AS INTEGER) AS rank FROM clean GROUP BY {k}) "
    f"WHERE rank <= 10" for k in ("publisher", "developer"))

GAMES_SALES_BY_CATEGORY = "WITH " + CLEAN_CTES + "\n" + " UNION ALL ".join(
    f"SELECT '{k}' AS kind, {k} AS value, count(*) AS n, sum(global_sales) AS total FROM clean GROUP BY {k}"
    for k in ("platform", "genre", "rating"))

GAMES_RATING_LUMPING = "WITH " + CLEAN_CTES + """
SELECT 'before' AS stage, rating, count(*) AS n FROM g_complete GROUP BY rating
UNION ALL SELECT 'after', rating, count(*) FROM clean GROUP BY rating"""

GAMES_PERIOD_TOTALS = "WITH " + CLEAN_CTES + """
SELECT year_of_release, count(*) AS n, sum(global_sales) AS total FROM clean GROUP BY year_of_release"""


def _scale_histogram(scale: str, x_sql: str, bins: int = 30) -> str:
    return f"""SELECT * FROM (WITH vals AS (SELECT {x_sql} AS x FROM clean WHERE {x_sql} IS NOT NULL),
edges AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / {bins - 1}.0 AS w FROM vals),
origin AS (SELECT lo, hi, w, CASE WHEN hi > lo THEN w / 2 + floor((lo - w / 2) / w) * w ELSE lo END AS o FROM edges),
binned AS (SELECT CASE WHEN hi > lo THEN greatest(ceil((x - o) / w - 1e-8) - 1, 0) ELSE 0 END AS bin FROM vals, origin),
all_bins AS (SELECT CAST(b.i AS INTEGER) AS bin, o, w, hi FROM origin,
             range(0, CAST(CASE WHEN hi > lo THEN greatest(ceil((hi - o) / w - 1e-8) - 1, 0) ELSE 0 END AS BIGINT) + 1) b(i))
SELECT '{scale}' AS scale, a.bin, CASE WHEN a.w > 0 THEN a.o + a.bin * a.w ELSE a.o END AS lower,
       CASE WHEN a.w > 0 THEN a.o + a.bin * a.w + a.w ELSE a.hi END AS upper, count(binned.bin) AS n
FROM all_bins a LEFT JOIN binned ON binned.bin = a.bin GROUP BY a.bin, a.o, a.w, a.hi)"""


GAMES_SALES_HISTOGRAMS = ("WITH " + CLEAN_CTES + "\n" + _scale_histogram("raw", "global_sales") + "\nUNION ALL\n"
                          + _scale_histogram("log10", "CASE WHEN global_sales > 0 THEN log10(global_sales) END"))

QUERIES = {
    "games_ingest": GAMES_INGEST,
    "games_three_way_split": GAMES_THREE_WAY_SPLIT,
    "games_shared_levels": GAMES_SHARED_LEVELS,
    "games_mean_baseline": GAMES_MEAN_BASELINE,
    "games_completeness": GAMES_COMPLETENESS,
    "games_complete_columns": GAMES_COMPLETE_COLUMNS,
    "games_cardinality": GAMES_CARDINALITY,
    "games_correlations": GAMES_CORRELATIONS,
    "games_repeated_names": GAMES_REPEATED_NAMES,
    "games_multi_valued_names": GAMES_MULTI_VALUED_NAMES,
    "games_year_span": GAMES_YEAR_SPAN,
    "games_name_drilldown": GAMES_NAME_DRILLDOWN,
    "top_sales_groups": TOP_SALES_GROUPS,
    "games_sales_by_category": GAMES_SALES_BY_CATEGORY,
    "games_rating_lumping": GAMES_RATING_LUMPING,
    "games_period_totals": GAMES_PERIOD_TOTALS,
    "games_sales_histograms": GAMES_SALES_HISTOGRAMS,
}
