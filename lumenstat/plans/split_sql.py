"""Reference SQL (DuckDB dialect) for one stratified cut, shared by the studies' SQL."""

from __future__ import annotations


def stratified_cut(prefix: str, source: str, target: str, text_sql: str, seed: int, held: str, rest: str,
                   cover=()) -> str:
    """CTEs ending in ``{prefix}``: the rows of ``source`` with ``split`` = held or rest.

    Strata are the right-closed intervals between the distinct type-7 quantiles of
    ``target``; the first ceil(0.1 n) rows of each by md5 of seed and text are held out,
    then moved back when a ``cover`` key is absent from the rows kept.
    """
    moved = "".join(f" AND {k} IN (SELECT {k} FROM {prefix}_kept)" for k in cover)
    return rf"""
{prefix}_text AS (
  SELECT *, {text_sql} AS t FROM {source}
), {prefix}_breaks AS (
  SELECT list_sort(list_distinct(quantile_cont({target}, [0.0, 0.25, 0.5, 0.75, 1.0]))) AS b FROM {prefix}_text
), {prefix}_strata AS (
  SELECT x.*, len(list_filter(k.b[2:len(k.b) - 1], lambda v: x.{target} > v)) AS stratum
  FROM {prefix}_text x, {prefix}_breaks k
), {prefix}_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY stratum ORDER BY md5('{seed}:' || t), t) AS rn,
         count(*) OVER (PARTITION BY stratum) AS n_stratum
  FROM {prefix}_strata
), {prefix}_marked AS (
  SELECT *, rn <= ceil(0.1 * n_stratum) AS held FROM {prefix}_ranked
), {prefix}_kept AS (
  SELECT * FROM {prefix}_marked WHERE NOT held
), {prefix} AS (
  SELECT * EXCLUDE (t, stratum, rn, n_stratum, held),
         CASE WHEN held{moved} THEN '{held}' ELSE '{rest}' END AS split
  FROM {prefix}_marked
)"""


def three_way(source: str, target: str, text_sql: str, cover=()) -> str:
    """CTEs ending in ``split3``: validation from seed 1, then test from seed 2 over the rest."""
    return (stratified_cut("cut1", source, target, text_sql, 1, "validation", "rest", cover)
            + ",\nrest AS (SELECT * EXCLUDE (split) FROM cut1 WHERE split = 'rest'),"
            + stratified_cut("cut2", "rest", target, text_sql, 2, "test", "train", cover)
            + ",\nsplit3 AS (SELECT * FROM cut1 WHERE split = 'validation' UNION ALL SELECT * FROM cut2)")
