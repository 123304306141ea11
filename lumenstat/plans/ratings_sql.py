"""Reference SQL (DuckDB dialect) for the ratings study, written the direct way: whole
windows per stratum, one fit per penalty value. Views ``movie_ratings`` and ``film_lines``.

Each constant states what one ratings query returns; ``tests/`` compares them with the
Spark plans on small tables.
"""

from __future__ import annotations

from lumenstat.plans.split_sql import stratified_cut, three_way

CATALOG_CTES = r"""
catalog_lines AS (
  SELECT line_no, regexp_replace(line, '^\s+|\s+$', '', 'g') AS s FROM film_lines
), catalog_fields AS (
  SELECT line_no,
         CASE WHEN instr(s, '::') = 0 THEN s ELSE substr(s, 1, instr(s, '::') - 1) END AS id_text,
         CASE WHEN instr(s, '::') = 0 THEN NULL ELSE substr(s, instr(s, '::') + 2) END AS rest
  FROM catalog_lines
), catalog_parsed AS (
  SELECT line_no, id_text,
         CASE WHEN regexp_full_match(id_text, '[+-]?[0-9]+') THEN TRY_CAST(id_text AS BIGINT) END AS movie_id,
         CASE WHEN rest IS NULL THEN '' WHEN instr(rest, '::') = 0 THEN rest
              ELSE substr(rest, 1, instr(rest, '::') - 1) END AS title,
         CASE WHEN rest IS NULL OR instr(rest, '::') = 0 THEN '' ELSE substr(rest, instr(rest, '::') + 2) END AS genres
  FROM catalog_fields
), catalog AS (
  SELECT movie_id,
         regexp_replace(arg_min(title, line_no), '^\s+|\s+$', '', 'g') AS title,
         regexp_replace(arg_min(genres, line_no), '^\s+|\s+$', '', 'g') AS genres
  FROM catalog_parsed WHERE movie_id IS NOT NULL GROUP BY movie_id
), enriched_base AS (
  SELECT r.user_id, r.movie_id, r.rating, r.epoch_s, c.title, c.genres,
         regexp_extract(c.genres, '^\p{L}+') AS pri_genre,
         TRY_CAST(CASE WHEN length(c.title) >= 5 THEN substr(c.title, length(c.title) - 4, 4)
                       ELSE substr(c.title, 1, length(c.title) - 1) END AS INTEGER) AS release_year,
         make_timestamp(r.epoch_s * 1000000) AS ts,
         CAST(DATE '1970-01-01' + CAST(r.epoch_s // 86400 AS INTEGER) AS DATE) AS rating_date
  FROM movie_ratings r LEFT JOIN catalog c ON r.movie_id = c.movie_id
), enriched AS (
  SELECT *, CAST(year(rating_date) AS INTEGER) AS rating_year,
         CAST(2019 - year(rating_date) AS INTEGER) AS rating_age_yr,
         CAST(2019 - release_year AS INTEGER) AS movie_age_yr
  FROM enriched_base
)"""


_TEXT = ("concat_ws('|', CAST(user_id AS VARCHAR), CAST(movie_id AS VARCHAR), CAST(rating AS VARCHAR), "
         "CAST(epoch_s AS VARCHAR))")
_COVER = ("user_id", "movie_id")


HOLDOUT_CTES = stratified_cut("holdout", "rated", "rating", _TEXT, 1, "test", "train", _COVER) + r""",
train AS (SELECT * FROM holdout WHERE split = 'train'),
test AS (SELECT * FROM holdout WHERE split = 'test'),
mu AS (SELECT avg(rating) AS mu FROM train)"""

THREE_WAY_CTES = three_way("rated", "rating", _TEXT, _COVER)

RAW_RATED = "rated AS (SELECT * FROM movie_ratings WHERE rating IS NOT NULL)"
ENRICHED_RATED = "rated AS (SELECT * FROM enriched WHERE rating IS NOT NULL)"

FILM_CATALOG_PARSE = "WITH " + CATALOG_CTES + r"""
SELECT line_no, movie_id, id_text, title, genres, string_split(genres, '|') AS genre_list FROM catalog_parsed"""

RATINGS_INGEST = "WITH " + CATALOG_CTES + """
SELECT user_id, movie_id, rating, epoch_s, title, genres, pri_genre, release_year, ts, rating_date, rating_year,
       rating_age_yr, movie_age_yr FROM enriched"""

RATINGS_NULL_AUDIT = "WITH " + CATALOG_CTES + """
SELECT column_name AS "column", CAST(n_null AS BIGINT) AS n_null, CAST((SELECT count(*) FROM enriched) AS BIGINT) AS n_rows
FROM (SELECT
  count_if(user_id IS NULL) AS user_id, count_if(movie_id IS NULL) AS movie_id, count_if(rating IS NULL) AS rating,
  count_if(epoch_s IS NULL) AS epoch_s, count_if(title IS NULL) AS title, count_if(genres IS NULL) AS genres,
  count_if(pri_genre IS NULL) AS pri_genre, count_if(release_year IS NULL) AS release_year, count_if(ts IS NULL) AS ts,
  count_if(rating_date IS NULL) AS rating_date, count_if(rating_year IS NULL) AS rating_year,
  count_if(rating_age_yr IS NULL) AS rating_age_yr, count_if(movie_age_yr IS NULL) AS movie_age_yr
  FROM enriched) UNPIVOT (n_null FOR column_name IN (user_id, movie_id, rating, epoch_s, title, genres, pri_genre,
  release_year, ts, rating_date, rating_year, rating_age_yr, movie_age_yr))"""

RATINGS_HOLDOUT_SPLIT = "WITH " + RAW_RATED + "," + HOLDOUT_CTES + """
SELECT user_id, movie_id, rating, epoch_s, split FROM holdout"""

RATINGS_THREE_WAY_SPLIT = "WITH " + RAW_RATED + "," + THREE_WAY_CTES + """
SELECT user_id, movie_id, rating, epoch_s, split FROM split3"""

MEAN_BASELINE_RMSE = "WITH " + RAW_RATED + "," + HOLDOUT_CTES + """
SELECT mu.mu, sqrt(avg((rating - mu.mu) * (rating - mu.mu))) AS rmse, count(*) AS n FROM test, mu GROUP BY mu.mu"""

_FILM_USER_CTES = """,
b_i AS (SELECT movie_id, count(*) AS n, avg(rating - mu.mu) AS b_i FROM train, mu GROUP BY movie_id),
b_u AS (SELECT t.user_id, count(*) AS n, avg(t.rating - mu.mu - b_i.b_i) AS b_u
        FROM train t JOIN b_i USING (movie_id), mu GROUP BY t.user_id),
pred AS (SELECT t.*, coalesce(mu.mu + b_i.b_i + b_u.b_u, mu.mu) AS prediction,
                (b_i.b_i IS NULL OR b_u.b_u IS NULL) AS fallback
         FROM test t LEFT JOIN b_i USING (movie_id) LEFT JOIN b_u USING (user_id), mu)"""

FILM_EFFECTS = "WITH " + RAW_RATED + "," + HOLDOUT_CTES + _FILM_USER_CTES + """
SELECT movie_id, n, b_i AS effect FROM b_i"""

USER_EFFECTS_AFTER_FILM = "WITH " + RAW_RATED + "," + HOLDOUT_CTES + _FILM_USER_CTES + """
SELECT user_id, n, b_u AS effect FROM b_u"""

PREDICT_EFFECTS = "WITH " + RAW_RATED + "," + HOLDOUT_CTES + _FILM_USER_CTES + """
SELECT user_id, movie_id, rating, epoch_s, prediction, fallback FROM pred"""

RATINGS_ITEM_USER_SLICE = "WITH " + RAW_RATED + "," + HOLDOUT_CTES + _FILM_USER_CTES + """
SELECT 1 AS seq, 'mean' AS model, sqrt(avg((rating - mu.mu) ^ 2)) AS rmse, count(*) AS n FROM test, mu
UNION ALL
SELECT 2, 'item + user', sqrt(avg((rating - prediction) ^ 2)), count(*) FROM pred"""

RMSE_BY_GROUP = "WITH " + RAW_RATED + "," + HOLDOUT_CTES + _FILM_USER_CTES + """
SELECT CAST(year(DATE '1970-01-01' + CAST(epoch_s // 86400 AS INTEGER)) AS INTEGER) AS rating_year,
       count_if(rating IS NOT NULL AND prediction IS NOT NULL) AS n,
       count_if(rating IS NULL OR prediction IS NULL) AS n_missing, count_if(fallback) AS n_fallback,
       sqrt(avg((rating - prediction) ^ 2)) AS rmse
FROM pred GROUP BY 1"""

_SWEEP_CTES = """,
grid AS (SELECT i * 0.25 AS lam FROM range(41) r(i)),
s_i AS (SELECT g.lam, movie_id, count(*) AS n, sum(rating - mu.mu) / (count(*) + g.lam) AS b_i
        FROM train, mu, grid g GROUP BY g.lam, movie_id),
s_u AS (SELECT s_i.lam, t.user_id, count(*) AS n, sum(t.rating - mu.mu - s_i.b_i) / (count(*) + s_i.lam) AS b_u
        FROM train t JOIN s_i USING (movie_id), mu GROUP BY s_i.lam, t.user_id),
curve AS (SELECT g.lam, sqrt(avg((t.rating - coalesce(mu.mu + s_i.b_i + s_u.b_u, mu.mu)) ^ 2)) AS rmse, count(*) AS n
          FROM test t CROSS JOIN grid g LEFT JOIN s_i ON s_i.lam = g.lam AND s_i.movie_id = t.movie_id
               LEFT JOIN s_u ON s_u.lam = g.lam AND s_u.user_id = t.user_id, mu
          GROUP BY g.lam),
best AS (SELECT lam AS best_lam, rmse AS best_rmse FROM curve WHERE rmse IS NOT NULL ORDER BY rmse, lam LIMIT 1)"""

LAMBDA_SWEEP = "WITH " + RAW_RATED + "," + HOLDOUT_CTES + _SWEEP_CTES + """
SELECT lam, rmse, n FROM curve"""

TUNE_EFFECTS = "WITH " + RAW_RATED + "," + HOLDOUT_CTES + _SWEEP_CTES + """
SELECT 'movie_id' AS factor, movie_id AS "key", n, b_i AS effect, best_lam, best_rmse
FROM s_i JOIN best ON s_i.lam = best.best_lam
UNION ALL
SELECT 'user_id', user_id, n, b_u, best_lam, best_rmse FROM s_u JOIN best ON s_u.lam = best.best_lam"""

REGULARIZED_EFFECTS = "WITH " + RAW_RATED + "," + HOLDOUT_CTES + """,
r_i AS (SELECT movie_id, count(*) AS n, sum(rating - mu.mu) / (count(*) + 3) AS b_i FROM train, mu GROUP BY movie_id),
r_u AS (SELECT t.user_id, count(*) AS n, sum(t.rating - mu.mu - r_i.b_i) / (count(*) + 3) AS b_u
        FROM train t JOIN r_i USING (movie_id), mu GROUP BY t.user_id)
SELECT 'movie_id' AS factor, movie_id AS "key", n, b_i AS effect FROM r_i
UNION ALL SELECT 'user_id', user_id, n, b_u FROM r_u"""

GENRE_EFFECTS_CHAIN = "WITH " + CATALOG_CTES + "," + ENRICHED_RATED + "," + HOLDOUT_CTES + _FILM_USER_CTES + """,
b_g AS (SELECT t.genres, count(*) AS n, avg(t.rating - mu.mu - b_i.b_i - b_u.b_u) AS b_g
        FROM train t JOIN b_i USING (movie_id) JOIN b_u USING (user_id), mu GROUP BY t.genres),
pred3 AS (SELECT t.rating, coalesce(mu.mu + b_i.b_i + b_u.b_u + b_g.b_g, mu.mu) AS p
          FROM test t LEFT JOIN b_i USING (movie_id) LEFT JOIN b_u USING (user_id)
               LEFT JOIN b_g ON t.genres = b_g.genres, mu)
SELECT 'movie_id' AS factor, CAST(movie_id AS VARCHAR) AS "key", n, b_i AS effect FROM b_i
UNION ALL SELECT 'user_id', CAST(user_id AS VARCHAR), n, b_u FROM b_u
UNION ALL SELECT 'genres', genres, n, b_g FROM b_g
UNION ALL SELECT 'rmse', NULL, count(*), sqrt(avg((rating - p) ^ 2)) FROM pred3"""


def _histogram(values_sql: str, bins: int, extra: str = "") -> str:
    return f"""
vals AS ({values_sql}),
edges AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / {bins - 1}.0 AS w FROM vals),
origin AS (SELECT lo, hi, w, CASE WHEN hi > lo THEN w / 2 + floor((lo - w / 2) / w) * w ELSE lo END AS o FROM edges),
binned AS (SELECT CASE WHEN hi > lo THEN greatest(ceil((x - o) / w - 1e-8) - 1, 0) ELSE 0 END AS bin
           FROM vals, origin),
all_bins AS (SELECT CAST(b.i AS INTEGER) AS bin, o, w, hi FROM origin,
             range(0, CAST(CASE WHEN hi > lo THEN greatest(ceil((hi - o) / w - 1e-8) - 1, 0) ELSE 0 END AS BIGINT) + 1) b(i))
SELECT a.bin, CASE WHEN a.w > 0 THEN a.o + a.bin * a.w ELSE a.o END AS lower,
       CASE WHEN a.w > 0 THEN a.o + a.bin * a.w + a.w ELSE a.hi END AS upper,
       count(binned.bin) AS n {extra}
FROM all_bins a LEFT JOIN binned ON binned.bin = a.bin GROUP BY a.bin, a.o, a.w, a.hi"""


RATING_HISTOGRAM_ANNOTATED = "WITH " + RAW_RATED + "," + HOLDOUT_CTES + "," + _histogram(
    "SELECT rating AS x FROM train", 10,
    ", (SELECT round(avg(rating), 3) FROM train) AS mean, (SELECT round(quantile_cont(rating, 0.5), 3) FROM train) AS median")

FILM_MEAN_HISTOGRAM = "WITH " + RAW_RATED + "," + HOLDOUT_CTES + "," + _histogram(
    "SELECT avg(rating) AS x FROM train GROUP BY movie_id", 10)

USER_MEAN_HISTOGRAM = "WITH " + RAW_RATED + "," + HOLDOUT_CTES + "," + _histogram(
    "SELECT avg(rating) AS x FROM train GROUP BY user_id HAVING count(*) >= 10", 30)

PRIMARY_GENRE_RANKED_COUNTS = "WITH " + CATALOG_CTES + "," + ENRICHED_RATED + "," + HOLDOUT_CTES + """
SELECT pri_genre, count(*) AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, pri_genre ASC NULLS LAST) AS INTEGER) AS display_rank
FROM train GROUP BY pri_genre"""

RATING_YEAR_HISTOGRAM = "WITH " + CATALOG_CTES + "," + ENRICHED_RATED + "," + HOLDOUT_CTES + """
SELECT 'rating_year' AS kind, rating_year AS "year", count(*) AS n FROM train GROUP BY rating_year
UNION ALL SELECT 'release_year', release_year, count(*) FROM train GROUP BY release_year"""

SPLIT_PROFILE = "WITH " + CATALOG_CTES + "," + ENRICHED_RATED + "," + THREE_WAY_CTES + """
SELECT split, count(*) AS n_rows,
       count(DISTINCT user_id) + max(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END) AS n_users,
       count(DISTINCT movie_id) + max(CASE WHEN movie_id IS NULL THEN 1 ELSE 0 END) AS n_films,
       count(DISTINCT genres) + max(CASE WHEN genres IS NULL THEN 1 ELSE 0 END) AS n_genres,
       avg(rating) AS mean_rating, stddev_samp(rating) AS sd_rating, quantile_cont(rating, 0.5) AS median_rating,
       min(rating) AS min_rating, max(rating) AS max_rating, max(rating_date) AS latest_date
FROM split3 GROUP BY split"""

FILM_MEAN_RATING = """
SELECT movie_id, count(*) AS n, count(rating) AS n_rated, avg(rating) AS mean FROM movie_ratings GROUP BY movie_id"""

USER_MEAN_RATING = """
SELECT user_id, count(*) AS n, count(rating) AS n_rated, avg(rating) AS mean FROM movie_ratings GROUP BY user_id"""

RATING_VALUE_COUNTS = """
SELECT rating, count(*) AS n, CAST(dense_rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS rank,
       rating <> floor(rating) AS half_star
FROM movie_ratings GROUP BY rating"""

RATINGS_QUIZ_COUNTS = "WITH " + CATALOG_CTES + """
SELECT count(*) AS n_rows, 13 AS n_cols, count_if(rating = 0) AS n_zero, count_if(rating = 3) AS n_three,
       count(DISTINCT movie_id) AS n_films, count(DISTINCT user_id) AS n_users,
       count_if(contains(genres, 'Drama')) AS n_drama, count_if(contains(genres, 'Comedy')) AS n_comedy,
       count_if(contains(genres, 'Thriller')) AS n_thriller, count_if(contains(genres, 'Romance')) AS n_romance
FROM enriched"""

GENRE_PATTERN_FILTER = "WITH " + CATALOG_CTES + """
SELECT user_id, movie_id, rating, epoch_s, title, genres FROM enriched
WHERE regexp_matches(genres, 'Sci-Fi|Film-Noir')"""

MOST_RATED_TITLES = "WITH " + CATALOG_CTES + """,
counts AS (SELECT title, count(*) AS n, CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS rank
           FROM enriched GROUP BY title)
SELECT title, n, rank FROM counts WHERE rank <= 10"""

GENRE_TAG_STATS = "WITH " + CATALOG_CTES + "," + ENRICHED_RATED + r""",
tags AS (SELECT CASE WHEN genres IS NULL THEN [NULL] ELSE string_split(genres, '|') END AS tag_list, rating FROM rated)
SELECT tag, count(*) AS n, avg(rating) AS mean FROM (SELECT unnest(tag_list) AS tag, rating FROM tags) GROUP BY tag"""

TAGS_PER_FILM = "WITH " + CATALOG_CTES + """
SELECT DISTINCT movie_id,
       CAST(CASE WHEN genres IS NULL THEN 0 ELSE len(list_distinct(string_split(genres, '|'))) END AS INTEGER) AS n_tags
FROM enriched"""

FILM_MEAN_BY_TAG_COUNT = "WITH " + CATALOG_CTES + """,
tpf AS (SELECT DISTINCT movie_id,
               CAST(CASE WHEN genres IS NULL THEN 0 ELSE len(list_distinct(string_split(genres, '|'))) END AS INTEGER)
               AS n_tags FROM enriched),
means AS (SELECT movie_id, avg(rating) AS m FROM movie_ratings GROUP BY movie_id HAVING avg(rating) IS NOT NULL),
j AS (SELECT n_tags, m FROM means JOIN tpf USING (movie_id)),
q AS (SELECT n_tags, count(*) AS n_films, quantile_cont(m, 0.25) AS q1, quantile_cont(m, 0.5) AS median,
             quantile_cont(m, 0.75) AS q3 FROM j GROUP BY n_tags)
SELECT q.n_tags, q.n_films, q.q1, q.median, q.q3,
       min(m) FILTER (WHERE m >= q1 - 1.5 * (q3 - q1)) AS lower,
       max(m) FILTER (WHERE m <= q3 + 1.5 * (q3 - q1)) AS upper,
       count_if(m < q1 - 1.5 * (q3 - q1) OR m > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM q JOIN j USING (n_tags) GROUP BY q.n_tags, q.n_films, q.q1, q.median, q.q3"""

QUERIES = {
    "film_catalog_parse": FILM_CATALOG_PARSE,
    "ratings_ingest": RATINGS_INGEST,
    "ratings_null_audit": RATINGS_NULL_AUDIT,
    "ratings_holdout_split": RATINGS_HOLDOUT_SPLIT,
    "ratings_three_way_split": RATINGS_THREE_WAY_SPLIT,
    "mean_baseline_rmse": MEAN_BASELINE_RMSE,
    "film_effects": FILM_EFFECTS,
    "user_effects_after_film": USER_EFFECTS_AFTER_FILM,
    "predict_effects": PREDICT_EFFECTS,
    "ratings_item_user_slice": RATINGS_ITEM_USER_SLICE,
    "rmse_by_group": RMSE_BY_GROUP,
    "lambda_sweep": LAMBDA_SWEEP,
    "tune_effects": TUNE_EFFECTS,
    "regularized_effects": REGULARIZED_EFFECTS,
    "genre_effects_chain": GENRE_EFFECTS_CHAIN,
    "rating_histogram_annotated": RATING_HISTOGRAM_ANNOTATED,
    "film_mean_histogram": FILM_MEAN_HISTOGRAM,
    "user_mean_histogram": USER_MEAN_HISTOGRAM,
    "primary_genre_ranked_counts": PRIMARY_GENRE_RANKED_COUNTS,
    "rating_year_histogram": RATING_YEAR_HISTOGRAM,
    "split_profile": SPLIT_PROFILE,
    "film_mean_rating": FILM_MEAN_RATING,
    "user_mean_rating": USER_MEAN_RATING,
    "rating_value_counts": RATING_VALUE_COUNTS,
    "ratings_quiz_counts": RATINGS_QUIZ_COUNTS,
    "genre_pattern_filter": GENRE_PATTERN_FILTER,
    "most_rated_titles": MOST_RATED_TITLES,
    "genre_tag_stats": GENRE_TAG_STATS,
    "tags_per_film": TAGS_PER_FILM,
    "film_mean_by_tag_count": FILM_MEAN_BY_TAG_COUNT,
}
