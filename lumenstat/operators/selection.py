"""Choose the factors of an effects model one by one, each time the one that predicts best."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from lumenstat.operators.effects import EffectsModel, add_factor, score_models, train_mean


def forward_selection(train: DataFrame, held_out: DataFrame, target: str, keys: Sequence[str], choose_on: str,
                      split: str = "split") -> list[tuple[int, str, dict[str, float | None]]]:
    """``(step, key, RMSE by split)`` for each of ``keys`` in the order of choice.

    A step fits every key left on what the chosen ones leave, and scores all of them in one pass over
    ``held_out``. The least RMSE on the split ``choose_on`` decides, to nine places; then the order of ``keys``.
    Null is a level in training and matches nothing when predicting. Without rows to score, RMSEs are
    null and the order of ``keys`` decides.
    """
    chosen, steps = EffectsModel(target, train_mean(train, target), (0.0,)), []
    for step in range(1, len(keys) + 1):
        tried = {k: add_factor(chosen, train, k, null_safe=True) for k in keys if k not in chosen.keys}
        strict = {k: replace(m, factors=tuple(replace(f, null_safe=False) for f in m.factors)) for k, m in tried.items()}
        scores = {(r["model"], r[split]): r["rmse"] for r in score_models(held_out, strict, target, by=(split,)).collect()}

        def error(key: str) -> float:
            rmse = scores.get((key, choose_on))
            return math.inf if rmse is None else round(rmse, 9)

        best = min(tried, key=error)
        chosen = tried[best]
        steps.append((step, best, {s: rmse for (k, s), rmse in scores.items() if k == best}))
    return steps
