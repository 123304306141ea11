"""URL filter: explicit host and path rules first, the reputation of the host otherwise.

Pages that a rule decides are labelled outcomes. Each host's rate of blocked pages is shrunk
towards its registered domain's, that one towards its suffix's, and that one towards the rate of
all pages, each step as the mean of a beta-binomial model. A host is blocked only when the lower
bound of its posterior rate is high, and never when its registered domain has no labelled page.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumenstat.llm.common import broadcast_if_few
from lumenstat.sources.persist import stored

#: Suffixes of two labels, below which domains are registered.
DOUBLE_SUFFIXES = ("ac.uk", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.ar", "com.au", "com.br", "com.cn", "com.mx",
                   "com.sg", "com.tr", "com.tw", "gov.au", "gov.uk", "ne.jp", "net.au", "or.jp", "org.au", "org.br", "org.uk")
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty if it is null or has no ``://``."""
    url = F.coalesce(url, F.lit(""))
    return (F.translate(F.regexp_extract(url, URL, 1), ascii_uppercase, ascii_lowercase),
            F.regexp_extract(url, URL, 2))


def rules_by_host(hosts: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """For each distinct ``host`` the rules that fit it or a parent domain: ``host, rules``.

    A host is looked up once for each number of labels that rules have, not compared with every rule.
    """
    spark = hosts.sparkSession
    parsed = [(rule.partition("/")[0], "/" + rule.partition("/")[2], rule, verdict) for verdict, rule in rules]
    table = spark.createDataFrame(parsed, "rule_host string, rule_path string, rule string, rule_verdict string")
    depths = sorted({host.count(".") + 1 for host, *_ in parsed})
    tail = F.array_distinct(F.array(*[F.substring_index("host", ".", -n) for n in depths]))
    return (hosts.select("host").distinct().withColumn("rule_host", F.explode(tail))
            .join(table, "rule_host")
            .groupBy("host").agg(F.collect_list(F.struct(
                F.length("rule").alias("size"), (F.col("rule_verdict") == "block").alias("block"),
                "rule", "rule_path", "rule_verdict")).alias("rules")))


def prior_strength(groups: DataFrame, prior: str) -> float:
    """How many pages the rate in column ``prior`` counts for, by moments, from ``n`` and ``bad`` of each group.

    The more the groups' rates differ from it than chance explains, the less it counts.
    """
    rate, chance = F.col("bad") / F.col("n"), F.col(prior) * (1 - F.col(prior))
    found = groups.where("n > 0").agg(F.avg(F.pow(rate - F.col(prior), 2) - chance / F.col("n")).alias("spread"),
                                      F.avg(chance).alias("chance")).first()
    if not found["spread"] or found["spread"] <= 0:
        return 1000.0
    return min(max(found["chance"] / found["spread"] - 1, 2.0), 1000.0)


def registered_parts(host: Column, double_suffixes: Sequence[str] = DOUBLE_SUFFIXES) -> tuple[Column, Column]:
    """Registered domain and suffix of a host: ``example.co.uk`` and ``co.uk``."""
    last = lambda n: F.substring_index(host, ".", -n)
    double = last(2).isin(*double_suffixes)
    return F.when(double, last(3)).otherwise(last(2)), F.when(double, last(2)).otherwise(last(1))


def host_reputation(outcomes: DataFrame, deviations: float = 1.64) -> DataFrame:
    """Posterior rate of bad pages by ``host``, with its lower bound, from labelled pages.

    ``outcomes`` has ``host`` and ``bad`` (boolean, null where the page has no label). How much a
    parent's rate counts is fitted at each level. Without a labelled page in the registered domain
    the bound is 0.
    """
    domain, suffix = registered_parts(F.col("host"))
    hosts = stored(outcomes.groupBy("host").agg(F.count("bad").alias("n"), F.count_if("bad").alias("bad"))
                   .withColumn("domain", domain).withColumn("suffix", suffix), "url-hosts")
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    total = suffixes.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).first()
    level = suffixes.withColumn("prior", F.lit(((total["bad"] or 0) + 1) / ((total["n"] or 0) + 2)))

    def shrunk(groups: DataFrame) -> tuple[Column, float]:
        strength = prior_strength(groups, "prior")
        return (F.col("bad") + strength * F.col("prior")) / (F.col("n") + strength), strength

    level = domains.join(level.select("suffix", shrunk(level)[0].alias("prior")), "suffix")
    level = hosts.join(level.select("domain", F.col("n").alias("domain_n"), shrunk(level)[0].alias("prior")), "domain")
    rate, strength = shrunk(level)
    error = deviations * F.sqrt(F.col("bad_rate") * (1 - F.col("bad_rate")) / (F.col("n") + strength + 1))
    return level.withColumn("bad_rate", rate).select(
        "host", "bad_rate", F.when(F.col("domain_n") == 0, 0.0).otherwise(F.col("bad_rate") - error).alias("bad_rate_low"))


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], key: str = "page_id", url: str = "url",
                block_above: float = 0.5) -> DataFrame:
    """One row per page: ``key, host, path, rule, verdict, bad_rate, bad_rate_low``.

    ``rules`` are ``(verdict, "host/path")``. A rule fits its host and all subdomains if the page's
    path starts with the rule's; the longest rule wins, of equally long ones a blocking one.
    Without a fitting rule the host's reputation decides. Null URLs and those without ``://`` have
    an empty host and are judged as one host; repeated rows are all returned; an empty table gives
    no rows; other columns are not read.
    """
    host, path = split_url(F.col(url))
    pages = pages.select(F.col(key).alias("key"), host.alias("host"), path.alias("path"))
    fits = F.filter("rules", lambda r: F.startswith(F.col("path"), r["rule_path"]))
    fitting = stored(rules_by_host(pages, rules), "url-rules")
    ruled = (pages.join(broadcast_if_few(fitting), "host", "left")
             .withColumn("best", F.array_max(fits))
             .select("key", "host", "path", F.col("best.rule").alias("rule"), F.col("best.rule_verdict").alias("ruled")))
    known = stored(host_reputation(ruled.select("host", (F.col("ruled") == "block").alias("bad"))), "url-reputation")
    return ruled.join(broadcast_if_few(known), "host").select(
        F.col("key").alias(key), "host", "path", "rule",
        F.coalesce("ruled", F.when(F.col("bad_rate_low") > block_above, "block").otherwise("allow")).alias("verdict"),
        "bad_rate", "bad_rate_low")
