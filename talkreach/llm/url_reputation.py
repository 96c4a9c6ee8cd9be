"""URL filter: explicit rules first, then the reputation of the host.

A rule names a host and the beginning of a path and allows or blocks what it
fits; the longest fitting rule decides. Pages without a rule are judged by how
labelled pages of their host turned out. Few labels say little about a host, so
its share of bad pages is drawn towards that of its registered domain, the
domain's towards that of its suffix, and the suffix's towards that of all
pages. How strongly is learned from the data: the more hosts of one domain
differ, the less the domain says about a host. A host is blocked only if even
the lower bound of its bad share is too high.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talkreach.llm.storage import documents, table, written

RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
# Suffixes under which anyone can register a site, beside the top-level domains.
SHARED_SUFFIXES = ("example.com", "example.net", "example.org", "co.uk", "com.au", "co.jp")
LEVELS = ("host", "domain", "suffix")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty if it is null or has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def fitting_rule(host: Column, path: Column, rules) -> Column:
    """The longest rule for a host or a domain above it whose path begins the URL's, as (length, rule, action)."""
    by_host = {}
    for action, rule in rules:
        name, _, start = rule.partition("/")
        by_host.setdefault(name, []).append(F.struct(
            F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(action).alias("action"), F.lit("/" + start).alias("start")))
    if not by_host:
        return F.lit(None).cast("struct<length: int, rule: string, action: string, start: string>")
    known = F.create_map(*[x for name, held in by_host.items() for x in (F.lit(name), F.array(*held))])
    labels = F.split(host, r"\.")
    above = F.transform(labels, lambda _, k: F.array_join(F.slice(labels, k + 1, F.size(labels)), "."))
    held = F.flatten(F.filter(F.transform(above, lambda name: F.try_element_at(known, name)), lambda x: x.isNotNull()))
    return F.array_max(F.filter(held, lambda r: F.startswith(path, r["start"])))


def site_levels(host: Column) -> tuple[Column, Column]:
    """Registered domain and suffix of a host."""
    labels = F.split(host, r"\.")
    last_two = F.array_join(F.slice(labels, F.greatest(F.size(labels) - 1, F.lit(1)), 2), ".")
    shared = last_two.isin(*SHARED_SUFFIXES)
    length = F.when(shared, 3).otherwise(2)
    domain = F.array_join(F.slice(labels, F.greatest(F.size(labels) - length + 1, F.lit(1)), length), ".")
    return domain, F.when(shared, last_two).otherwise(F.element_at(labels, -1))


def host_reputation(outcomes: DataFrame) -> dict[str, DataFrame]:
    """For each level, (name, n, bad_share, weight): the shrunk share of bad pages.

    ``outcomes`` has the host of each labelled page and whether it was bad.
    ``weight`` is the number of pages that the share rests on, the prior's
    included.
    """
    domain, suffix = site_levels(F.col("host"))
    hosts = written(
        outcomes.groupBy("host").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("bad").cast("long")).alias("k"))
        .select("host", domain.alias("domain"), suffix.alias("suffix"), "n", "k"), "host-outcomes")
    total = hosts.agg(F.sum("n"), F.sum("k")).first()
    overall = ((total[1] or 0) + 0.5) / ((total[0] or 0) + 1)
    above, found = None, {}
    for k in range(len(LEVELS) - 1, -1, -1):
        level, upper = LEVELS[k], LEVELS[k + 1:k + 2]
        own = hosts.groupBy(level, *upper).agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
        if above is None:
            own = own.withColumn("prior", F.lit(overall))
        else:
            own = own.join(above.select(F.col("name").alias(upper[0]), F.col("bad_share").alias("prior")), upper[0])
        # Variance of the shares beyond what chance explains, as a correlation within a name.
        chance = F.col("prior") * (1 - F.col("prior"))
        spread = own.agg(F.sum(F.col("n") * F.pow(F.col("k") / F.col("n") - F.col("prior"), 2) - chance), F.sum((F.col("n") - 1) * chance)).first()
        alike = min(0.5, max(0.01, (spread[0] or 0) / spread[1])) if spread[1] else 0.5
        strength = 1 / alike - 1
        above = own.select(
            F.col(level).alias("name"), "n", ((F.col("k") + strength * F.col("prior")) / (F.col("n") + strength)).alias("bad_share"),
            (F.col("n") + strength).alias("weight"))
        above = found[level] = written(above, f"reputation-{level}")
    found["all"] = overall
    return found


def judged_urls(pages: DataFrame, outcomes: DataFrame, rules=RULES, most_bad: float = 0.5, deviations: float = 1.64) -> DataFrame:
    """(page_id, host, path, rule, verdict, bad_share, bad_bound) for every page.

    ``outcomes`` has page_id and ``bad`` for labelled pages. Without a rule, a
    page is blocked if the lower bound of its host's bad share, ``deviations``
    standard deviations below the mean, exceeds ``most_bad``. A host without
    labels is judged by its domain, then its suffix, then all pages. Null URLs
    have an empty host. Repeated rows are judged alike; other columns are ignored.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    labelled = outcomes.where("bad is not null").select(F.col("page_id").alias("labelled"), "bad").dropDuplicates(["labelled"])
    known = host_reputation(parts.join(labelled, F.col("page_id") == F.col("labelled")).select("host", "bad"))
    domain, suffix = site_levels(F.col("host"))
    # Reputation is looked up for each host once; pages then share it.
    hosts = parts.select("host").distinct().select("host", domain.alias("domain"), suffix.alias("suffix"))
    for level in LEVELS:
        hosts = hosts.join(known[level].select(F.col("name").alias(level), F.struct("bad_share", "weight").alias(f"_{level}")), level, "left")
    nothing = F.struct(F.lit(known["all"]).alias("bad_share"), F.lit(1.0).alias("weight"))
    best = F.coalesce(*[F.col(f"_{level}") for level in LEVELS], nothing)
    share, weight = best["bad_share"], best["weight"]
    bound = share - deviations * F.sqrt(share * (1 - share) / (weight + 1))
    judged = parts.join(hosts.select("host", share.alias("bad_share"), bound.alias("bad_bound")), "host")
    rule = fitting_rule(F.col("host"), F.col("path"), rules)
    return judged.withColumn("_rule", rule).select(
        "page_id", "host", "path", F.col("_rule.rule").alias("rule"),
        F.coalesce("_rule.action", F.when(F.col("bad_bound") > most_bad, "block").otherwise("allow")).alias("verdict"),
        "bad_share", "bad_bound")


def page_outcomes(pages: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(page_id, bad) of pages that show paragraphs of labelled documents.

    A page is bad if its paragraphs come, on average, rather from documents of
    low than of high quality.
    """
    lines = docs.select("doc_id", F.explode(F.split("text", "\n")).alias("line")).where("length(line) >= 40")
    known = labels.where("quality is not null").select("doc_id", "quality")
    rated = lines.select("doc_id", F.xxhash64("line").alias("line")).join(known, "doc_id").groupBy("line").agg(F.avg("quality").alias("quality"))
    plain = F.col("html")
    for sign, name in (("<br>", "\n"), ("<b>", ""), ("</b>", "")):
        plain = F.replace(plain, F.lit(sign), F.lit(name))
    shown = pages.select("page_id", F.explode(F.regexp_extract_all(plain, F.lit(r"<p>([^<]{40,})"), F.lit(1))).alias("line"))
    for name, sign in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&amp;", "&")):
        shown = shown.withColumn("line", F.replace("line", F.lit(name), F.lit(sign)))
    shown = shown.select("page_id", F.explode(F.split("line", "\n")).alias("line")).select("page_id", F.xxhash64("line").alias("line"))
    return shown.join(rated, "line").groupBy("page_id").agg((F.avg("quality") < 0.5).alias("bad"))


def run_judged_urls(spark: SparkSession, tables: str) -> DataFrame:
    pages = table(spark, tables, "pages")
    outcomes = page_outcomes(pages, documents(spark, tables), table(spark, tables, "labels"))
    return judged_urls(pages, written(outcomes, "page-outcomes"))
