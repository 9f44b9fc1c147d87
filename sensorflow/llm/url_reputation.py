"""Verdicts on page addresses from rules and from the labelled pages of their hosts.

A rule decides where one fits.  Elsewhere the share of bad pages is estimated for the
host: labelled pages update a beta prior that comes from its registered domain, whose
own prior comes from its suffix, whose prior comes from all labelled pages.  The more the
rates within a level differ, the less its priors count.  No page counts twice: a prior
leaves out the pages of the site that it is for.  A host
with few labels thus stays near its domain, one with many follows its own record.  It is
blocked when even the lower bound of its estimate lies above a limit.  A host without
labels is judged by its domain's bound, or by its suffix's if the domain has none either.

Everything is made of Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.session import cut_lineage

#: Verdict and address of each rule; it fits the host, its subdomains, and paths that begin alike.
RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
LEVELS = ("suffix", "domain", "host")
#: Common public suffixes of two labels, under which anyone can register a domain.
TWO_LABEL_SUFFIXES = (
    "ac.jp", "ac.kr", "ac.nz", "ac.uk", "ac.za", "co.id", "co.il", "co.in", "co.jp", "co.ke", "co.kr", "co.nz", "co.th", "co.uk", "co.za",
    "com.ar", "com.au", "com.br", "com.cn", "com.co", "com.hk", "com.mx", "com.my", "com.ng", "com.pe", "com.ph", "com.pk", "com.pl", "com.sg",
    "com.tr", "com.tw", "com.ua", "com.vn", "edu.au", "edu.cn", "gov.au", "gov.br", "gov.cn", "gov.in", "gov.uk", "ne.jp", "net.au", "net.br",
    "net.cn", "net.nz", "or.jp", "or.kr", "org.au", "org.br", "org.cn", "org.in", "org.nz", "org.tw", "org.uk", "org.za")


def url_host(url: Column) -> Column:
    """Lower-cased (A-Z) text between ``://`` and the next ``/``, ``?`` or ``#``; else empty."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def first_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...] = RULES) -> Column:
    """The longest fitting rule as a struct of ``rule`` and ``verdict``, or null.

    The rules become one expression: meant for lists that people write, up to some hundreds."""
    tests = []
    for verdict, rule in sorted(rules, key=lambda r: (-len(r[1]), r[1])):
        site, _, start = rule.partition("/")
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(f"/{start}")
        tests.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*tests, F.lit(None).cast("struct<rule:string,verdict:string>"))


def host_levels(host: Column, two_label_suffixes: tuple[str, ...] = TWO_LABEL_SUFFIXES) -> dict[str, Column]:
    """``suffix`` (the last label, or the last two if listed), ``domain`` (one label more) and ``host``
    itself, all without a port; all three are the same for an IPv4 address."""
    site = F.regexp_replace(host, ":[0-9]*$", "")
    last = lambda labels: F.substring_index(site, ".", -labels)
    by_labels = lambda one, two: F.when(site.rlike("^[0-9.]+$"), site).when(last(2).isin(*two_label_suffixes), last(two)).otherwise(last(one))
    return {"suffix": by_labels(1, 2), "domain": by_labels(2, 3), "host": site}


def prior_weight(rows: DataFrame, level: str, parent: list[str], most: float) -> DataFrame:
    """One row with ``{level}_weight``: how many labelled pages a prior of this level counts like.

    Fits beta-binomial moments: the spread of the rates of sites with the same ``parent``,
    beyond what chance gives, is compared with the chance spread of single pages.  At least
    2, as a uniform prior; ``most`` if rates don't differ or there is nothing to compare.  The
    upper limit keeps a rare bad site among many good ones from being taken for chance.
    """
    n, bad = F.col(f"{level}_n"), F.col(f"{level}_bad")
    sums = rows.groupBy(*parent).agg(F.count("*").alias("sites"), F.sum(n).alias("n"), F.sum(bad).alias("bad"), F.sum(n * n / F.lit(1.0)).alias("squares"),
                                     F.sum(bad * bad / n).alias("between"), F.sum(bad * (n - bad) / n).alias("within"))
    page = F.col("within") / (F.col("n") - F.col("sites"))
    excess = F.col("between") - F.col("bad") * F.col("bad") / F.col("n") - (F.col("sites") - 1) * page
    total = sums.where("sites > 1 and n > sites").agg(F.sum(page * (F.col("n") - F.col("squares") / F.col("n"))).alias("page"), F.sum(excess).alias("excess"))
    fitted = F.when(F.col("excess") > 1e-9, F.least(F.greatest(F.col("page") / F.col("excess"), F.lit(2.0)), F.lit(most)))
    return total.select(F.coalesce(fitted, F.lit(most)).alias(f"{level}_weight"))


def host_reputation(outcomes: DataFrame, host: str = "host", bad: str = "bad", most_weight: float = 20.0,
                    deviations: float = 1.645, two_label_suffixes: tuple[str, ...] = TWO_LABEL_SUFFIXES) -> DataFrame:
    """One row per ``level`` and labelled ``site`` (a suffix, domain or host): ``labelled`` pages,
    ``expected`` share of bad ones and its lower bound ``low``.

    ``bad`` is 1 or 0; null outcomes are left out.  Each level's prior counts like
    as many labelled pages as :func:`prior_weight` finds, ``most_weight`` at most.  ``low`` lies ``deviations`` standard deviations below the
    mean of the posterior beta distribution.
    """
    levels = host_levels(F.col(host), two_label_suffixes)
    counts = cut_lineage(outcomes.where(F.col(bad).isNotNull()).select(*[c.alias(k) for k, c in levels.items()], F.col(bad).alias("bad"))
                         .groupBy(*LEVELS).agg(F.count("*").alias("host_n"), F.sum("bad").alias("host_bad")))
    domains = counts.groupBy("suffix", "domain").agg(F.sum("host_n").alias("domain_n"), F.sum("host_bad").alias("domain_bad"))
    suffixes = domains.groupBy("suffix").agg(F.sum("domain_n").alias("suffix_n"), F.sum("domain_bad").alias("suffix_bad"))
    overall = suffixes.agg(F.sum("suffix_n").alias("all_n"), F.sum("suffix_bad").alias("all_bad"))
    for level, rows, parent in (("suffix", suffixes, []), ("domain", domains, ["suffix"]), ("host", counts, ["suffix", "domain"])):
        overall = overall.crossJoin(prior_weight(rows, level, parent, most_weight))
    others = lambda above, level: [F.col(f"{above}_{c}") - F.col(f"{level}_{c}") for c in ("bad", "n")]
    shrunk = lambda bad, n, level, prior: (bad + F.col(f"{level}_weight") * F.col(prior)) / (n + F.col(f"{level}_weight"))
    rated = lambda rows, level: rows.withColumn(f"{level}_rate", shrunk(F.col(f"{level}_bad"), F.col(f"{level}_n"), level, f"{level}_prior"))
    other_bad, other_n = others("all", "suffix")
    suffixes = rated(suffixes.crossJoin(F.broadcast(overall)).withColumn("suffix_prior", (other_bad + 1) / (other_n + 2)), "suffix")  # one row
    domains = rated(domains.join(suffixes, "suffix").withColumn("domain_prior", shrunk(*others("suffix", "domain"), "suffix", "suffix_prior")), "domain")
    hosts = rated(counts.join(domains, ["suffix", "domain"]).withColumn("host_prior", shrunk(*others("domain", "host"), "domain", "domain_prior")), "host")

    def bounded(rows: DataFrame, level: str) -> DataFrame:
        n, rate = F.col(f"{level}_n"), F.col(f"{level}_rate")
        low = F.greatest(rate - deviations * F.sqrt(rate * (1 - rate) / (n + F.col(f"{level}_weight") + 1)), F.lit(0.0))
        return rows.select(F.lit(level).alias("level"), F.col(level).alias("site"), n.alias("labelled"), rate.alias("expected"), low.alias("low"))

    return bounded(suffixes, "suffix").union(bounded(domains, "domain")).union(bounded(hosts, "host"))


def judge_urls(pages: DataFrame, reputation: DataFrame, key: str = "page_id", url: str = "url",
               rules: tuple[tuple[str, str], ...] = RULES, limit: float = 0.5,
               two_label_suffixes: tuple[str, ...] = TWO_LABEL_SUFFIXES) -> DataFrame:
    """``key``, ``host``, ``path``, ``rule``, ``verdict`` and the reputation used for every page:
    that of the nearest ``level`` with labels.

    Hosts without labels at any level are allowed, as are null addresses and those without ``://``.
    """
    host, path = url_host(F.col(url)), url_path(F.col(url))
    judged = pages.select(F.col(key), host.alias("host"), path.alias("path")).withColumn(
        "found", first_rule(F.col("host"), F.col("path"), rules))
    blocked = F.coalesce(F.col("low") > limit, F.lit(False))
    levels = host_levels(F.col("host"), two_label_suffixes)
    sites = F.array(*[F.struct(F.lit(n).alias("near"), F.lit(k).alias("level"), levels[k].alias("site")) for n, k in enumerate(LEVELS)])
    nearest = (judged.where("host != ''").select("host").distinct().select("host", F.inline(sites)).join(reputation, ["level", "site"])
               .groupBy("host").agg(F.max(F.struct("near", "level", "labelled", "expected", "low")).alias("r")).select("host", "r.*"))
    return (judged.join(nearest, "host", "left")
            .select(key, "host", "path", F.col("found.rule").alias("rule"),
                    F.coalesce("found.verdict", F.when(blocked, "block").otherwise("allow")).alias("verdict"),
                    "level", "labelled", "expected", "low"))


def url_verdicts_report(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict for every page of ``folder``.  The last number in a page's path names the
    document it shows; that document's labels are the page's outcome: bad if toxic or of
    low quality."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    labels = (spark.read.parquet(f"{folder}/labels.parquet").groupBy("doc_id")
              .agg(F.max(F.greatest(1 - F.col("quality"), F.col("toxic"))).alias("bad")))
    shown = F.expr("try_cast(regexp_extract(path, '([0-9]+)[^0-9]*$', 1) as bigint)")
    outcomes = (pages.select(url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
                .select("host", shown.alias("doc_id")).join(labels, "doc_id").select("host", "bad"))
    return judge_urls(pages, host_reputation(outcomes))
