"""Additive-effects models: a train mean plus one offset per factor level.

With train mean ``mu``, factors ``k1 .. km`` and penalty ``lam``::

    b_j(v)     = sum over train rows with k_j = v of (y - mu - b_1 - ... - b_(j-1)) / (n_v + lam)
    prediction = mu + b_1 + ... + b_m, or mu when any effect is missing

Fitting is one forward pass per factor. A whole grid of penalties is fitted in the same
passes: each effect table holds an array with one effect per grid value, so a 41-point
sweep costs as many scans as a single fit instead of 41 times as many, and the fact
table is never crossed with the grid. The effects of a first factor follow from one total
for each level, so only that travels with the rows; later joins then move narrow rows.

Effect tables are aggregates keyed by the factor. Stored ones are counted: small ones are
broadcast, and rows meet the others from the narrowest to the widest, so that the effects of
a whole grid never travel with the rows. Joins to large tables are left to adaptive execution.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LAMBDA_GRID = tuple(i * 0.25 for i in range(41))
#: Tables of at most so many numbers are broadcast.
_SMALL = 2_000_000


@dataclass(frozen=True)
class Factor:
    """One fitted factor: a table ``(key, n, effect array)`` and its join semantics.

    With ``lams``, the table also has the ``total`` that each effect is ``total / (n + lam)`` of.
    """

    key: str
    table: DataFrame
    null_safe: bool = False
    index: int | None = None  # when set, use only this grid position of the array
    lams: tuple[float, ...] | None = None
    levels: int | None = None  # rows of the table, if counted
    width: int = 1  # numbers that each of them adds to a row

    @property
    def small(self) -> bool:
        return self.levels is not None and self.levels * self.width <= _SMALL

    def effect(self, alias: str, i: int) -> str:
        """The effect at a grid position as SQL, from what ``_join_factor`` added as ``alias``."""
        i = i if self.index is None else self.index
        return f"{alias}[{i}]" if self.lams is None else f"{alias}.total / ({alias}.n + {_double(self.lams[i])})"

    def narrow(self) -> Factor:
        """The same factor without the grid positions that it doesn't use."""
        if self.index is None or self.lams is not None:
            return self
        used = F.array(F.col("effect")[self.index]).alias("effect")
        return replace(self, table=self.table.select(self.key, "n", used), index=0, width=1)


@dataclass(frozen=True)
class EffectsModel:
    target: str
    mu: float
    lams: tuple[float, ...]
    factors: tuple[Factor, ...] = ()

    def at(self, index: int) -> "EffectsModel":
        """The model at one grid position, as a single-penalty model."""
        fs = tuple(replace(f, index=index if f.index is None else f.index) for f in self.factors)
        return EffectsModel(self.target, self.mu, (self.lams[index],), fs)

    def plus(self, factor: Factor) -> "EffectsModel":
        return replace(self, factors=self.factors + (factor,))

    @property
    def keys(self) -> tuple[str, ...]:
        return tuple(f.key for f in self.factors)


def train_mean(train: DataFrame, target: str) -> float:
    v = train.agg(F.avg(target)).first()[0]
    return float(v) if v is not None else float("nan")


def _join_factor(df: DataFrame, f: Factor, alias: str) -> DataFrame:
    effect = F.col("effect") if f.lams is None else F.struct("n", "total")
    t = f.table.select(F.col(f.key).alias("_k_" + alias), effect.alias(alias))
    if not f.null_safe:
        t = t.where(F.col("_k_" + alias).isNotNull())
        cond = df[f.key] == t["_k_" + alias]
    else:
        cond = df[f.key].eqNullSafe(t["_k_" + alias])
    return df.join(F.broadcast(t) if f.small else t, cond, "left").drop("_k_" + alias)


def _join_order(factors: Iterable[tuple[Factor, str]]) -> list[tuple[Factor, str]]:
    """Factors and their aliases as rows should meet them: large tables first, by key, the widest last."""
    factors = list(factors)
    widest = {f.key: max(g.width for g, _ in factors if g.key == f.key and g.small == f.small) for f, _ in factors if not f.small}
    return sorted(factors, key=lambda fa: (fa[0].small, widest.get(fa[0].key, 0), fa[0].key, fa[0].width))


def _double(value: float) -> str:
    return f"double('{float(value)!r}')"


def _totals(model: EffectsModel, aliases: list[str]) -> list[str]:
    """Per grid position, the sum of the model's effects as SQL; null when any one is missing.

    A grid has hundreds of such sums. As text they reach Spark in one call.
    """
    return [" + ".join(["0D", *[f.effect(a, i) for f, a in zip(model.factors, aliases)]])
            for i in range(len(model.lams))]


def _join_all(df: DataFrame, model: EffectsModel) -> tuple[DataFrame, list[str], list[str]]:
    """``df`` with the effects of each factor, the names of these columns, and the model's totals."""
    model = replace(model, factors=tuple(f.narrow() for f in model.factors))
    aliases = [f"_e{i}" for i in range(len(model.factors))]
    for f, a in _join_order(zip(model.factors, aliases)):
        df = _join_factor(df, f, a)
    return df, aliases, _totals(model, aliases)


def materialize(table: DataFrame) -> DataFrame:
    """Store a fitted effect table once below ``spark.checkpoint.dir``, so models that share
    it, and every scoring pass, read it instead of refitting it."""
    from lumenstat.sources.persist import stored

    return stored(table, "effects")


def add_factor(model: EffectsModel, train: DataFrame, key: str, null_safe: bool = False,
               store=materialize) -> EffectsModel:
    """Fit the next factor on the residual left by the model's earlier factors."""
    base = train.select(model.target, key, *[f.key for f in model.factors if f.key != key])
    base, _, totals = _join_all(base, model)
    if len(totals) > 1 and model.factors and all(f.lams for f in model.factors):
        # Sums for a whole grid are much wider than rows: bring the rows of a level together first.
        base = base.hint("rebalance", key)
    sums = [f"sum(`{model.target}` - {_double(model.mu)} - ({t}))" for t in totals]
    level, n = base.groupBy(key), F.count(F.lit(1)).alias("n")
    effects = lambda sums, n: F.expr(f"array({', '.join(f'{s} / ({n} + {_double(lam)})' for s, lam in zip(sums, model.lams))})").alias("effect")
    if model.factors:
        table = level.agg(n, effects(sums, "count(1)"))
        table = store(table) if store else table
        return model.plus(Factor(key, table, null_safe, levels=table.count() if store else None, width=len(model.lams)))
    table = level.agg(n, F.expr(sums[0]).alias("total"))
    table = store(table) if store else table
    levels, table = table.count() if store else None, table.select(key, "n", "total", effects(["total"] * len(sums), "n"))
    return model.plus(Factor(key, table, null_safe, lams=model.lams, levels=levels, width=2))


def fit_effects(train: DataFrame, target: str, keys: Sequence[str], lams=(0.0,),
                null_safe: Sequence[bool] | None = None, mu: float | None = None) -> EffectsModel:
    """Sequential regularised effects for ``keys`` in order, at every penalty in ``lams``."""
    model = EffectsModel(target, train_mean(train, target) if mu is None else mu, tuple(float(v) for v in lams))
    null_safe = null_safe or [False] * len(keys)
    for key, ns in zip(keys, null_safe):
        model = add_factor(model, train, key, ns)
    return model


def effect_rows(model: EffectsModel, index: int = 0, key_type: str = "long") -> DataFrame:
    """Long table ``(factor, key, n, effect)`` of a model's effects at one grid position."""
    out = None
    for f in model.factors:
        i = f.index if f.index is not None else index
        part = f.table.select(F.lit(f.key).alias("factor"), F.col(f.key).cast(key_type).alias("key"),
                              F.col("n").cast("long").alias("n"), F.col("effect")[i].alias("effect"))
        out = part if out is None else out.unionByName(part)
    return out


def predict_effects(model: EffectsModel, df: DataFrame, out: str = "prediction",
                    fallback: str | None = "fallback") -> DataFrame:
    """Predictions at the model's first grid position; the mean when any effect is missing."""
    scored, aliases, totals = _join_all(df, model)
    first = F.expr(totals[0])
    cols = {out: F.coalesce(F.lit(model.mu) + first, F.lit(model.mu))}
    if fallback:
        cols[fallback] = first.isNull()
    return scored.withColumns(cols).drop(*aliases)


def score_models(df: DataFrame, models: Mapping[str, EffectsModel], target: str,
                 by: Sequence[str] = ()) -> DataFrame:
    """RMSE of many effects models in one pass over ``df``.

    Every distinct effect table is joined once, however many models share it. Returns one
    row per (by, model, grid position): ``model, lam_index, lam, rmse, n, n_fallback``.
    """
    factors: dict[int, Factor] = {}
    for m in models.values():
        for f in m.factors:
            factors.setdefault(id(f.table), replace(f, index=None))
    tables = {table: f"_t{i}" for i, table in enumerate(factors)}
    scored = df
    for f, alias in _join_order((f, tables[table]) for table, f in factors.items()):
        scored = _join_factor(scored, f, alias)
    y, rows = f"`{target}`", []
    for name, m in models.items():
        totals = _totals(m, [tables[id(f.table)] for f in m.factors])
        for i, (lam, t) in enumerate(zip(m.lams, totals)):
            error = f"({y} - coalesce({_double(m.mu)} + {t}, {_double(m.mu)}))"
            rows.append(f"named_struct('model', '{name}', 'lam_index', {i}, 'lam', {_double(lam)}, "
                        f"'rmse', sqrt(try_divide(sum({error} * {error}), count({y}))), 'n', count({y}), "
                        f"'n_fallback', count_if({y} is not null and {totals[0]} is null))")
    return scored.groupBy(*by).agg(F.expr(f"array({', '.join(rows)})").alias("_rows")).select(*by, F.expr("inline(_rows)"))
