"""Quality rules whose cutoffs are chosen for a guaranteed limit on false rejection.

A rule rejects a document when one of its text measures lies above a cutoff. A setting
gives all rules their cutoffs at once. Each is a hypothesis: "in this stratum the rules
together reject more than the allowed share of good documents". Labelled good documents
are the holdout. With ``k`` of ``n`` of them rejected, the exact binomial tail
P(X <= k | n, limit) is the p-value.

Settings are tried from the loosest on, each one cutoff stricter than the last, up to the
first that is not proven. Such a fixed order needs no correction for the number of
settings, so about 150 good documents prove the first ones at a limit of 3 % in four
strata. A rule that does not suit a language would stop the others too, so every subset of
the rules is tried as well, on a small part of the error. With the chosen confidence all
proven settings keep the limit at once, which leaves the choice among them free: the one
that catches most labelled bad documents is taken. Where the labels cannot prove even the
loosest setting, the rules stay silent.

Everything here is DataFrame functions: the measures are array expressions over one
document, the tests are expressions over one small row per stratum, rule and cutoff.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlens.llm.common import let, stored, without, words_of

# Measures (shares from 0 to 1, and characters per word) and their candidate cutoffs.
CUTOFFS = {
    "symbol_share": (0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.5),
    "capital_share": (0.15, 0.2, 0.3, 0.4, 0.5, 0.7),
    "repeat_share": (0.1, 0.15, 0.2, 0.25, 0.3, 0.4),
    "dup_line_share": (0.1, 0.2, 0.3, 0.5, 0.7),
    "word_length": (9.0, 10.0, 12.0, 15.0, 20.0),
}
# (rule, cutoff): the loosest of each rule, then stricter ones, the rules in turn. Setting t holds
# the cutoffs up to place t, so the first setting is that of place LOOSEST.
STEPS = [(rule, cuts[-1]) for rule, cuts in CUTOFFS.items()] + [
    (rule, cuts[i])
    for i in reversed(range(max(map(len, CUTOFFS.values()))))
    for rule, cuts in CUTOFFS.items()
    if i < len(cuts) - 1
]
LOOSEST = len(CUTOFFS) - 1
# All rules, then every smaller subset.
RULE_SETS = [rules for size in range(len(CUTOFFS), 0, -1) for rules in combinations(CUTOFFS, size)]
BASE = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")


def repeated_words(words: Column) -> Column:
    """Words that lie in a 3-word window found twice or more in ``words``, every occurrence counted.

    Windows are compared by a 64-bit hash. Sorting (hash, position) pairs puts
    equal windows side by side, so the cost is n log n for any amount of repetition.
    """

    def covered(pairs: Column) -> Column:
        """Length of the union of [p, p + 3) over the starts p of repeated windows."""
        n = F.size(pairs)
        hash_at = lambda i: F.get(pairs, i)["h"]
        repeated = F.filter(
            F.transform(
                pairs,
                lambda x, j: F.when((hash_at(j - 1) == x["h"]) | (hash_at(j + 1) == x["h"]), x["p"]),
            ),
            lambda p: p.isNotNull(),
        )
        zero = F.struct(F.lit(0).alias("total"), F.lit(-3).alias("last"))
        return F.when(n == 0, 0).otherwise(
            F.aggregate(
                F.sort_array(repeated),
                zero,
                lambda a, p: F.struct(
                    (a["total"] + F.least(p - a["last"], F.lit(3))).alias("total"), p.alias("last")
                ),
                lambda a: a["total"],
            )
        )

    def windows(w: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))
        )

    def count(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("p"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(pairs, covered))

    return let(words, lambda w: F.when(F.size(w) < 3, 0).otherwise(let(windows(w), count))).cast("long")


def measures(docs: DataFrame, stratum: str) -> DataFrame:
    """One row per document: its doc_id, stratum, base counts and the measures the rules use."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = docs.select(
        "doc_id", F.col(stratum).cast("string").alias("stratum"), text.alias("text"), words_of(text).alias("words"),
        lines.alias("lines"),
    ).select(
        "doc_id",
        "stratum",
        F.size("words").cast("long").alias("n_words"),
        (F.length("text") - F.regexp_count("text", F.lit(r"[\x20\x09-\x0D]"))).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        F.size("lines").alias("n_lines"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).alias("n_capitals"),
    )
    share = lambda a, b: F.coalesce(F.try_divide(F.col(a).cast("double"), F.col(b)), F.lit(0.0))
    return counted.select(
        "doc_id",
        "stratum",
        *BASE[:-1],
        ((F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))).alias("base_failed"),
        share("n_symbols", "word_chars").alias("symbol_share"),
        share("n_capitals", "word_chars").alias("capital_share"),
        share("n_repeat_words", "n_words").alias("repeat_share"),
        share("n_dup_lines", "n_lines").alias("dup_line_share"),
        share("word_chars", "n_words").alias("word_length"),
    )


def log_factorial(n: Column) -> Column:
    """ln(n!) by Stirling's series at n + 9, brought back by the exact factors; error below 1e-12."""
    x = n.cast("double") + 9.0
    series = (x - 0.5) * F.log(x) - x + 0.9189385332046727 + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)
    factors = sum((F.log(n.cast("double") + i) for i in range(2, 9)), F.log(n.cast("double") + 1))
    return series - factors


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X binomial(n, p) where k < n p, else 1.

    The terms are summed from k downwards, each from the one before. Terms more
    than forty standard deviations below k are zero in double precision.
    """
    first = F.exp(
        log_factorial(n) - log_factorial(k) - log_factorial(n - k)
        + k * F.log(F.lit(p)) + (n - k) * F.log(F.lit(1 - p))
    )
    reach = F.least(k, F.ceil(40 * F.sqrt(n * p) + 40)).cast("long")
    total = F.aggregate(
        F.sequence(F.lit(0).cast("long"), reach),
        F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("sum")),
        lambda a, j: F.struct(
            (a["term"] * (k - j) * (1 - p) / ((n - k + j + 1) * p)).alias("term"), (a["sum"] + a["term"]).alias("sum")
        ),
        lambda a: a["sum"],
    )
    return F.when(k >= n * p, 1.0).otherwise(F.least(F.lit(1.0), first * total))


def choose_cutoffs(measured: DataFrame, labels: DataFrame, limit: float, error: float) -> DataFrame:
    """One row per stratum with a proven setting: the cutoff of each rule, null where a rule takes no part.

    ``labels`` has doc_id and quality (1 for good). ``limit`` is the share of good documents
    that all rules together may reject in a stratum. ``error`` is the chance that any
    stratum exceeds it; four fifths of it go to the set of all rules, the rest to the others.
    """
    known = labels.where("quality IS NOT NULL").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"))
    # The first setting in which each rule rejects the document; null if it never does.
    first = [
        F.coalesce(*[F.when(F.col(rule) > cut, t) for t, (name, cut) in enumerate(STEPS) if name == rule]).alias(f"_{rule}")
        for rule in CUTOFFS
    ]
    kinds = measured.where(~F.col("base_failed")).join(known, "doc_id").groupBy("stratum", "good", *first).count()
    sets = [
        F.struct(F.lit(i).alias("rules"), F.array_min(F.array(*[f"_{rule}" for rule in rules])).alias("first"))
        for i, rules in enumerate(RULE_SETS)
    ]
    rejected = lambda good, t: F.sum(F.when((F.col("good") == good) & (F.col("first") <= t), F.col("count")).otherwise(0))
    tests = (
        kinds.select("stratum", "good", "count", F.inline(F.array(*sets)))
        .groupBy("stratum", "rules")
        .agg(
            F.sum(F.when(F.col("good"), F.col("count")).otherwise(0)).alias("n"),
            F.array(
                *[
                    F.struct(F.lit(t).alias("step"), rejected(True, t).alias("k"), rejected(False, t).alias("caught"))
                    for t in range(LOOSEST, len(STEPS))
                ]
            ).alias("settings"),
        )
    )
    # Strata with too few good documents to prove anything take no part of the error.
    provable = (F.col("rules") == 0) & (F.pow(F.lit(1 - limit), F.col("n")) <= error)
    strata = F.greatest(F.count_if(provable).over(Window.partitionBy(F.lit(1))), F.lit(1))
    part = F.when(F.col("rules") == 0, 0.8 * error).otherwise(0.2 * error / (len(RULE_SETS) - 1))
    proven = binomial_tail(F.col("k"), F.col("n"), limit) <= F.col("allowed")
    so_far = Window.partitionBy("stratum", "rules").orderBy("step")
    settings = (
        tests.withColumn("allowed", part / strata)
        .select("stratum", "rules", "n", "allowed", F.inline("settings"))
        .withColumn("proven", F.min(proven).over(so_far))
        .where("proven")
    )
    # Most bad ones caught, then most rules; then the loosest, or the strictest if no bad one tells.
    size = F.get(F.array(*[F.lit(len(rules)) for rules in RULE_SETS]), F.col("rules"))
    strict = F.when(F.col("caught") > 0, -F.col("step")).otherwise(F.col("step"))
    best = settings.groupBy("stratum").agg(
        F.max_by(F.struct("rules", "step"), F.struct("caught", size, strict, -F.col("rules"))).alias("best")
    )

    def cutoff(rule: str) -> Column:
        takes_part = F.array(*[F.lit(rule in rules) for rules in RULE_SETS])
        reached = [min(cut for name, cut in STEPS[: t + 1] if name == rule) for t in range(LOOSEST, len(STEPS))]
        at_step = F.get(F.array(*map(F.lit, reached)), F.col("best.step") - LOOSEST)
        return F.when(F.get(takes_part, F.col("best.rules")), at_step)

    return best.select("stratum", *[cutoff(rule).alias(f"{rule}_cutoff") for rule in CUTOFFS])


def judge(
    docs: DataFrame, labels: DataFrame, *, stratum: str = "lang", limit: float = 0.03, error: float = 0.05
) -> DataFrame:
    """Judge every document; returns one row for each with its measures, cutoffs' verdict and reasons.

    ``docs`` has doc_id, text and the ``stratum`` column; ``labels`` has doc_id and
    quality (1 for good). ``kept`` is false if the base test fails (under 50 words, or
    over half the words in repeated 3-word windows) or a proven rule rejects;
    ``reasons`` lists those rules. A null text counts as empty. A null stratum is a
    stratum of its own. Repeated rows are judged alike. Without labels only the base
    test rejects.
    """
    measured = stored(measures(docs, stratum), "quality-measures")
    cutoffs = choose_cutoffs(measured, labels, limit, error)
    cutoffs = cutoffs.withColumnRenamed("stratum", "_stratum")
    judged = measured.join(cutoffs, measured["stratum"].eqNullSafe(cutoffs["_stratum"]), "left")
    reasons = F.array_compact(
        F.array(*[F.when(F.col(rule) > F.col(f"{rule}_cutoff"), F.lit(rule)) for rule in CUTOFFS])
    )
    return judged.select(
        "doc_id", *BASE, (~F.col("base_failed") & (F.size(reasons) == 0)).alias("kept"), reasons.alias("reasons"),
        "stratum", *CUTOFFS,
    )


def keep_good(docs: DataFrame, labels: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns."""
    return without(docs, judge(docs, labels, **settings).where(~F.col("kept")))
