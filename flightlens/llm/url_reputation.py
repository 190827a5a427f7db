"""URL filter by rules and by the reputation of hosts, shrunk with beta-binomial priors.

Pages with a known outcome (bad or not) give each host a record. A host with few of them
says little, so its bad share is drawn towards its registered domain's, that one towards its
suffix's, and that one towards the whole crawl's. Each step treats the parent's share as a
beta prior whose weight is measured from how much the children really differ. A host is
blocked only if even the lower bound of its posterior is far above the share of bad pages in
the whole crawl. Explicit rules come first.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from html import unescape
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.llm.common import map_rows, stored
from flightlens.llm.quality_classifier import looks_bad, prior_strength

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UNSEEN = ("script", "style")


def host_of(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, A-Z lower-cased; empty without ://."""
    host = F.coalesce(F.regexp_extract(url, _URL, 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to ? or #; empty without ://."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as struct(rule, verdict), or null.

    A rule (verdict, ``host/path``) fits its host and all subdomains if the path starts with the rule's.
    """
    fits = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        name, slash, below = rule.partition("/")
        same = (host == name) | host.endswith(f".{name}")
        fits.append(
            F.when(same & path.startswith(slash + below), F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")))
        )
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def public_suffixes(path: str | None = None) -> frozenset[str]:
    """The rules of a list in the format of publicsuffix.org, by default the one beside this module.

    Rules with other letters than a-z are held in their ASCII form (``xn--``) too.
    """
    with open(path or Path(__file__).with_name("public_suffix_list.dat"), encoding="utf-8") as lines:
        rules = {line.split()[0] for line in lines if line.strip() and not line.startswith("//")}
    return frozenset(rules | {rule.encode("idna").decode() for rule in rules if not rule.isascii()})


def domain_and_suffix(host: str, rules: frozenset[str]) -> tuple[str, str]:
    """The registered domain of a host, and the public suffix that it ends in.

    An unlisted suffix has one label. An IP address, or a host that is itself a suffix, is both.
    """
    name = host.rpartition("@")[2]
    if name.startswith("["):
        return name, name
    name = name.partition(":")[0].rstrip(".")
    labels = name.rsplit(".", 9)  # more than any rule has
    if labels[-1].isdecimal():
        return name, name
    start = len(labels) - 1
    for i in range(len(labels)):
        tail, above = ".".join(labels[i:]), ".".join(labels[i + 1 :])
        if f"!{tail}" in rules:
            start = i + 1
            break
        if tail in rules or f"*.{above}" in rules:
            start = i
            break
    return ".".join(labels[max(start - 1, 0) :]), ".".join(labels[start:])


def visible_text(html: str | None) -> str:
    """What a page shows: its text without tags, scripts and styles. One pass, however the tags are broken.

    A script or style that is never closed hides the rest of the page, as it does in a browser.
    """
    first, *parts = (html or "").split("<")
    shown, inside = [first], None
    for part in parts:
        start = part[:7].lower()
        if inside and not start.startswith("/" + inside):
            continue
        inside = next((name for name in _UNSEEN if start.startswith(name)), None)
        if not inside:
            shown.append(part.partition(">")[2])
    return unescape(" ".join(shown))


def page_outcomes(pages: DataFrame, weights: list[float] | None) -> DataFrame:
    """host and bad (0 or 1) of every page: whether its visible text is likelier bad than good.

    ``pages`` has url and html; ``weights`` come from ``fit_text_quality``. Without them no page is bad.
    """

    def work(rows):
        for host, html in rows:
            yield host, int(weights is not None and looks_bad(visible_text(html), weights))

    return map_rows(pages.select(host_of(F.col("url")).alias("host"), "html"), ["host", "html"], "host string, bad int", work)


def host_reputation(outcomes: DataFrame, certainty: float = 1.64, suffix_list: str | None = None) -> DataFrame:
    """Posterior of each host's share of bad pages, from rows (host, bad: 0 or 1).

    Columns: host, pages, bad, expected (posterior mean), at_least (its lower bound,
    ``certainty`` standard deviations below) and overall (the share in all rows).
    ``suffix_list`` is the path of another public suffix list than the one of this module.
    """
    counted = outcomes.groupBy("host").agg(F.count(F.lit(1)).alias("n"), F.sum("bad").cast("double").alias("good"))
    rules = public_suffixes(suffix_list)

    def name(rows):
        for host, n, good in rows:
            yield host, *domain_and_suffix(host or "", rules), n, good

    named = map_rows(counted, ["host", "n", "good"], "host string, domain string, suffix string, n long, good double", name)
    hosts = stored(named, "host-records")
    total, bad = hosts.agg(F.sum("n"), F.sum("good")).first()
    overall = F.lit(((bad or 0) + 1) / ((total or 0) + 2))
    level = hosts.select("suffix").distinct().withColumn("mean", overall)
    above = ["suffix"]
    for keys in (["suffix"], ["suffix", "domain"], ["suffix", "domain", "host"]):
        groups = hosts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("good").alias("good")).join(level, above)
        weight = prior_strength(groups, "mean")
        a = F.col("good") + weight * F.col("mean")
        b = F.col("n") - F.col("good") + weight * (1 - F.col("mean"))
        level = groups.select(*keys, F.col("n").alias("pages"), F.col("good").alias("bad"), a.alias("a"), b.alias("b"))
        level = level.withColumn("mean", F.col("a") / (F.col("a") + F.col("b")))
        above, posterior = keys, level
        level = level.select(*keys, "mean")
    spread = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("a") + F.col("b") + 1))
    return posterior.select(
        "host", "pages", F.col("bad").cast("long").alias("bad"), F.col("mean").alias("expected"),
        F.greatest(F.lit(0.0), F.col("mean") - certainty * spread).alias("at_least"), overall.alias("overall"),
    )


def judge_urls(
    pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str]], *, worse: float = 3.0,
    suffix_list: str | None = None,
) -> DataFrame:
    """Allow or block every page: page_id, host, path, rule, verdict, expected and at_least.

    ``pages`` has page_id and url; ``outcomes`` has host and bad (0 or 1) of the pages whose
    outcome is known. Where no rule fits, a page is blocked if the odds of ``at_least`` exceed
    ``worse`` times the odds of a bad page in all ``outcomes``. A null url, or one without ://, has an empty host, which is judged like any
    other. A host without a record is allowed.
    """
    named = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    named = named.withColumn("_fit", fitting_rule(F.col("host"), F.col("path"), rules))
    known = host_reputation(outcomes, suffix_list=suffix_list).withColumnRenamed("host", "_host")
    share, overall = F.col("at_least"), F.col("overall")
    far_above = share * (1 - overall) > worse * overall * (1 - share)
    by_record = F.when(far_above, "block").otherwise("allow")
    return named.join(known, named["host"] == known["_host"], "left").select(
        "page_id", "host", "path", F.col("_fit.rule").alias("rule"),
        F.coalesce(F.col("_fit.verdict"), by_record).alias("verdict"), "expected", "at_least",
    )
