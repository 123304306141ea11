"""The studies leave their tables for a report, and single results agree with pandas."""

import os

import numpy as np
import pytest

from lumenstat.plans import coffee, games
from lumenstat.sources.artifacts import load_artifacts


@pytest.mark.parametrize("plan, study", [(games, games.games_study), (coffee, coffee.coffee_study)])
def test_report_tables_load_again(spark, data_root, tmp_path, plan, study):
    source = os.path.join(data_root, "odd")
    assert study(spark, source, str(tmp_path)).count() > 0
    names = [table.__name__ for table in plan.REPORT]
    loaded = load_artifacts(spark, str(tmp_path), names)
    assert all(loaded[n].columns for n in names)
    last = plan.REPORT[-1]
    assert loaded[last.__name__].count() == last(spark, source).count() > 0


def test_category_strength(spark, data_root):
    source = os.path.join(data_root, "odd")
    rows = coffee.CoffeeStudy(spark, source).modelling.toPandas()
    found = coffee.coffee_category_strength(spark, source).toPandas().set_index("column")
    assert "unit_of_measurement" in found.index
    for column, got in found.iterrows():
        used = rows[rows[column].notna()]
        y, groups = used.total_cup_points, used.groupby(column).total_cup_points
        assert (got.n, got.n_levels) == (len(used), groups.ngroups)
        total = ((y - y.mean()) ** 2).sum()
        if total > 0:
            r2 = (groups.size() * (groups.mean() - y.mean()) ** 2).sum() / total
            assert got.r2 == pytest.approx(r2, abs=2e-6)
            if len(used) > groups.ngroups:
                assert got.adj_r2 == pytest.approx(1 - (1 - r2) * (len(used) - 1) / (len(used) - groups.ngroups), abs=2e-6)
            else:
                assert np.isnan(got.adj_r2)
