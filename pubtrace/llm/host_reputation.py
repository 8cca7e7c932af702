"""URL filters: explicit rules first, then the reputation of the host.

Reputation comes from labelled page outcomes. Few labels say little about a host, so its rate of bad pages has a
beta prior from its neighbours: the other hosts of its registered domain, the other domains of its suffix, and all
other pages, each level shrunk towards the next. How sure the prior is comes from the data: the less the rates under
one parent differ beyond chance, and the more labels the neighbours have, the surer. The host's own labels count once,
in the posterior. A page is blocked only if the lower bound of that posterior is above the limit. Everything is
aggregation and joins on one row per host.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pubtrace.operators.skew import hot_keys, salted_join
from pubtrace.session import materialize

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Public suffixes of more than one part under which names are registered.
LONG_SUFFIXES = ("ac.uk", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.ar", "com.au", "com.br", "com.cn", "com.mx", "com.tr", "gov.uk", "org.au", "org.uk")
#: (verdict, host and path prefix).
DEFAULT_RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"))


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in small letters; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), CAPITALS, SMALL), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]], values: Sequence[str]) -> Column:
    """The entry of ``values`` for the longest rule that fits, else null.

    A rule fits its host and all subdomains of it, where the path starts with the rule's path.
    """
    tried = []
    for (_, rule), value in sorted(zip(rules, values, strict=True), key=lambda x: -len(x[0][1])):
        name, slash, rest = rule.partition("/")
        tried.append(F.when(((host == name) | host.endswith("." + name)) & path.startswith(slash + rest), F.lit(value)))
    return F.coalesce(*tried, F.lit(None).cast("string"))


def with_parents(hosts: DataFrame) -> DataFrame:
    """Add the registered ``domain`` and the ``suffix`` of each ``host``."""
    two, three = F.substring_index("host", ".", -2), F.substring_index("host", ".", -3)
    long = two.isin(*LONG_SUFFIXES)
    return hosts.withColumn("suffix", F.when(long, two).otherwise(F.substring_index("host", ".", -1))).withColumn("domain", F.when(long, three).otherwise(two))


def _prior_weight(children: DataFrame, parent: str, most: float = 1000.0) -> float:
    """How many labels a parent's rate counts for: from the spread of the children's rates, by moments."""
    parents = children.filter("labelled > 0").groupBy(parent).agg(
        F.sum("bad").alias("x"), F.sum("labelled").alias("n"), F.count("*").alias("k"), F.sum(F.col("labelled") * F.col("labelled")).alias("nn"),
        F.sum(F.col("bad") * F.col("bad") / F.col("labelled")).alias("xx"))
    chance = F.col("x") / F.col("n") * (1 - F.col("x") / F.col("n"))
    spread = F.col("xx") - F.col("x") * F.col("x") / F.col("n") - chance * (F.col("k") - 1)
    room = chance * (F.col("n") - F.col("nn") / F.col("n") - (F.col("k") - 1))
    total = parents.agg(F.sum(spread).alias("spread"), F.sum(room).alias("room")).first()
    if not total["room"] or total["room"] <= 0 or total["spread"] <= 0:
        return most
    return min(most, max(1.0, total["room"] / total["spread"] - 1))


def _with(value: Column, result: Callable[[Column], Column]) -> Column:
    """``result`` of ``value``, which is worked out once however often ``result`` uses it."""
    return F.get(F.transform(F.array(value), result), F.lit(0))


def beta_quantile(a: Column, b: Column, share: float, points: int = 200) -> Column:
    """The value below which a Beta(a, b) variable lies with probability ``share``, to about two digits or better.

    The density is summed over the variable's log-odds, where it has one smooth peak for any a and b.
    """
    def spread(x: Column) -> Column:  # variance of the log of a gamma variable
        return 1 / x + 1 / (2 * x * x) + 1 / (6 * x * x * x)

    def summed(grid: Column) -> Column:
        def mass(i: Column) -> Column:
            return _with(grid["low"] + i * grid["step"], lambda t: F.exp(
                -grid["a"] * F.log1p(F.exp(-t)) - grid["b"] * F.log1p(F.exp(t)) - grid["peak"]))

        return _with(F.transform(F.sequence(F.lit(0), F.lit(points)), mass), lambda masses: 1 / (1 + F.exp(
            -(grid["low"] + (reached(masses) - 0.5) * grid["step"]))))

    def reached(masses: Column) -> Column:
        """How many masses, the last one in part, make up ``share`` of all."""
        def advance(state: Column, m: Column) -> Column:
            taken = F.least(m, state["left"])
            return F.struct((state["left"] - taken).alias("left"), (state["at"] + F.when(state["left"] > 0, taken / F.greatest(m, F.lit(1e-300))).otherwise(0.0)).alias("at"))

        total = F.aggregate(masses, F.lit(0.0), lambda so_far, m: so_far + m)
        return F.aggregate(masses, F.struct((total * share).alias("left"), F.lit(0.0).alias("at")), advance)["at"]

    width = 16 * F.sqrt(spread(a) + spread(b))
    peak = a * F.log(a / (a + b)) + b * F.log(b / (a + b))
    return _with(F.struct(a.alias("a"), b.alias("b"), (F.log(a / b) - width / 2).alias("low"), (width / points).alias("step"), peak.alias("peak")), summed)


def host_reputations(pages: DataFrame, outcomes: DataFrame, share: float = 0.05) -> DataFrame:
    """One row per host of ``pages`` (page_id, host): posterior rate of bad pages and the bound it exceeds but for ``share``.

    ``outcomes`` has page_id and bad (0 or 1); rows with nulls and pages without outcome count for no one.
    """
    known = outcomes.dropna().groupBy("page_id").agg(F.count("*").alias("labelled"), F.sum("bad").alias("bad"))
    hosts = materialize(with_parents(pages.join(known, "page_id", "left").groupBy("host").agg(
        F.coalesce(F.sum("labelled"), F.lit(0)).alias("labelled"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))), "hosts", columnar=False)
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad"))
    suffixes = domains.groupBy("suffix").agg(F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad"))
    total = suffixes.agg(F.sum("bad").alias("bad"), F.sum("labelled").alias("labelled")).first()
    by_domain, by_suffix, by_all = (_prior_weight(hosts, "domain"), _prior_weight(domains, "suffix"),
                                    _prior_weight(suffixes.withColumn("all", F.lit(1)), "all"))

    def named(level: DataFrame, prefix: str) -> DataFrame:
        return level.withColumnsRenamed({"labelled": f"{prefix}_labelled", "bad": f"{prefix}_bad"})

    rows = hosts.join(named(domains, "domain").drop("suffix"), "domain").join(named(suffixes, "suffix"), "suffix")
    # Each level without what belongs to the level below; all other pages count one page half bad, for lack of labels.
    rate = (F.lit(total["bad"] or 0) - F.col("suffix_bad") + 0.5) / (F.lit(total["labelled"] or 0) - F.col("suffix_labelled") + 1)
    doubt = F.lit(0.0)
    for weight, upper, lower in ((by_all, "suffix_", "domain_"), (by_suffix, "domain_", "")):
        labelled, bad = (F.col(upper + c) - F.col(lower + c) for c in ("labelled", "bad"))
        rate = (bad + weight * rate) / (labelled + weight)
        doubt = doubt * weight / (labelled + weight) + 1 / (labelled + weight + 1)
    # A beta prior with this mean and the summed variance of all levels.
    strength = F.greatest(1 / (doubt + 1 / (by_domain + 1)) - 1, F.lit(0.5))
    a = F.col("bad") + strength * rate
    b = F.col("labelled") - F.col("bad") + strength * (1 - rate)
    shaped = rows.select("host", "labelled", "bad", a.alias("_a"), b.alias("_b"))
    return shaped.select("host", "labelled", "bad", (F.col("_a") / (F.col("_a") + F.col("_b"))).alias("bad_rate"),
                         beta_quantile(F.col("_a"), F.col("_b"), share).alias("bad_rate_low"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str]] = DEFAULT_RULES, limit: float = 0.5, share: float = 0.05) -> DataFrame:
    """Verdict on each row of ``pages`` (page_id, url; other columns are ignored).

    The longest fitting rule decides. Elsewhere the host's reputation does: block if the lower bound of
    its rate of bad pages is above ``limit``. A null url has an empty host and path and is judged by the
    reputation of all such pages.
    """
    split = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    host, path = F.col("host"), F.col("path")
    reputations = host_reputations(split, outcomes, share).withColumnRenamed("host", "_host")
    return salted_join(split, reputations, "host", "_host", "left", hot_keys(split.select("host"), "host")).select(
        "page_id", "host", "path", fitting_rule(host, path, rules, [r for _, r in rules]).alias("rule"),
        F.coalesce(fitting_rule(host, path, rules, [v for v, _ in rules]), F.when(F.col("bad_rate_low") > limit, "block").otherwise("allow")).alias("verdict"),
        "bad_rate", "bad_rate_low")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every url of ``pages``; a page's outcome is the row of ``labels`` with its number, bad if of low quality or toxic."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    bad = F.greatest(1 - F.col("quality"), F.col("toxic"))
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), labels.select(F.col("doc_id").alias("page_id"), bad.cast("long").alias("bad")))
