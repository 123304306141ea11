"""Search, URL and archive operators against plain versions, on rows made up for the tests."""

import numpy as np
import pytest

from lumenstat.llm.fixity import audit_copies
from lumenstat.llm.topk import exact_top_k, quantize
from lumenstat.llm.url_rules import filter_urls, host_reputation, registered_parts
from pyspark.sql import functions as F


def test_top_k_equals_full_scan(spark):
    rng = np.random.default_rng(3)
    vectors = np.repeat(rng.normal(size=(300, 6)), 2, axis=0).round(2)
    vectors[:40] = vectors[0]  # many ties
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [1.0, None] * 3), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (904, []), (905, [1.0]), (None, [1.0] * 6)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").select("vec_id", quantize(F.col("embedding")).alias("vector"))
    found = {}
    for r in exact_top_k(table.where("vec_id % 20 = 0 or vec_id > 899"), table, block_rows=150, block_queries=8).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    whole = np.floor(256 * vectors.astype(np.float32).astype(float)).astype(int)
    for q in range(0, 600, 20):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(600), -scores)) if i != q][:5]
        assert sorted(found.pop(q)) == [(n + 1, i, scores[i]) for n, i in enumerate(best)]
    assert not found


RULES = (("allow", "org/"), ("block", "bad.org/es/"), ("block", "com/de/"), ("block", "spam.net/x"))


@pytest.mark.parametrize("url, host, path, rule, verdict", [
    ("https://WWW.Bad.org/es/1?q#f", "www.bad.org", "/es/1", "bad.org/es/", "block"),
    ("http://bad.org/en", "bad.org", "/en", "org/", "allow"),
    ("http://notbad.org/es/", "notbad.org", "/es/", "org/", "allow"),
    ("http://bad.org", "bad.org", "", None, "allow"),
    ("http://a.com/de/?u=http://b.org/", "a.com", "/de/", "com/de/", "block"),
    ("http://a.spam.net/y", "a.spam.net", "/y", None, "block"),
    ("http://fine.net/y", "fine.net", "/y", None, "allow"),
    ("no scheme", "", "", None, "allow"), (None, "", "", None, "allow"), ("", "", "", None, "allow"),
])
def test_url_rules(spark, url, host, path, rule, verdict):
    labelled = [(i, "http://a.spam.net/x") for i in range(60)] + [(i, f"http://h{i}.org/") for i in range(60)]
    pages = spark.createDataFrame([*labelled, (100, url), (100, url)], "page_id long, url string").withColumn("host", F.lit(1))
    found = filter_urls(pages, RULES).where("page_id = 100").select("host", "path", "rule", "verdict").collect()
    assert [tuple(r) for r in found] == [(host, path, rule, verdict)] * 2


def test_reputation_shrinks_towards_fitted_priors(spark):
    # bad and all labelled pages of each host
    counts = {"a.x.co.uk": (9, 10), "b.x.co.uk": (0, 0), "y.co.uk": (1, 10), "z.com": (0, 40), "w.z.com": (3, 4), "new.org": (0, 0)}
    rows = [(h, i < bad) for h, (bad, n) in counts.items() for i in range(n)] + [(h, None) for h in counts]
    found = {r.host: r for r in host_reputation(spark.createDataFrame(rows, "host string, bad boolean")).collect()}
    domain = {h: ".".join(h.split(".")[-3 if h.endswith("co.uk") else -2:]) for h in counts}
    suffix = {d: d.split(".", 1)[1] for d in domain.values()}
    total = lambda keep: tuple(map(sum, zip(*[c for h, c in counts.items() if keep(h)])))

    def shrink(groups, priors):
        known = [(bad / n, n, priors[g]) for g, (bad, n) in groups.items() if n]
        spread = np.mean([(r - p) ** 2 - p * (1 - p) / n for r, n, p in known])
        strength = min(max(np.mean([p * (1 - p) for _, _, p in known]) / spread - 1, 2), 1000) if spread > 0 else 1000
        return {g: (bad + strength * priors[g]) / (n + strength) for g, (bad, n) in groups.items()}

    suffixes = {s: total(lambda h: suffix[domain[h]] == s) for s in set(suffix.values())}
    all_bad, all_n = total(lambda h: True)
    rates = shrink(suffixes, dict.fromkeys(suffixes, (all_bad + 1) / (all_n + 2)))
    rates = shrink({d: total(lambda h: domain[h] == d) for d in suffix}, {d: rates[s] for d, s in suffix.items()})
    rates = shrink(counts, {h: rates[d] for h, d in domain.items()})
    assert {h: r.bad_rate for h, r in found.items()} == pytest.approx(rates)
    assert found["new.org"].bad_rate_low == 0 and 0 < found["b.x.co.uk"].bad_rate_low < found["b.x.co.uk"].bad_rate
    assert filter_urls(spark.createDataFrame([], "page_id long, url string"), RULES).count() == 0


def test_registered_parts(spark):
    hosts = spark.createDataFrame([("a.b.co.uk",), ("co.uk",), ("a.b.com",), ("localhost",), ("",)], "host string")
    found = [tuple(r) for r in hosts.select(*registered_parts(F.col("host"))).collect()]
    assert found == [("b.co.uk", "co.uk"), ("co.uk", "co.uk"), ("b.com", "com"), ("localhost", "localhost"), ("", "")]


def test_audit_finds_every_difference(spark):
    rows = [(a, 100 * i, f"{a} record {i}") for a in ("x", "y", None) for i in range(400)]
    master = spark.createDataFrame(rows + [("x", None, "lost place"), ("x", 0, None)], "archive string, offset long, payload string")
    changed = [(a, o, p + "!" if (a, o) in {("x", 1200), (None, 39900)} else p) for a, o, p in rows if (a, o) != ("y", 500)]
    copy = spark.createDataFrame(changed + [("x", None, "lost place"), ("x", 0, None), ("z", 7, "new")], "archive string, offset long, payload string")
    found = {tuple(r)[:3] for r in audit_copies(master, copy, leaf_bytes=1000, fan_out=3).collect()}
    assert found == {("x", 1200, "changed"), (None, 39900, "changed"), ("y", 500, "missing"), ("z", 7, "extra")}
    assert audit_copies(master, master, leaf_bytes=1000, fan_out=3).count() == 0
    assert audit_copies(master.where("false"), master.where("false")).count() == 0
