"""Quality classifier that combines a document's own evidence with the record of its site.

Evidence comes at three levels. A logistic model over simple text measures judges the document
itself. Grouped aggregation then gives each host, and each path below it, a record: how
many good documents are expected there by the model, labelled ones counted by their label.
Those records are shrunk by empirical Bayes: a path towards its host, a host towards the
whole corpus, the more so the fewer documents it has. How strongly follows from how much
sites really differ, beyond what chance would give. In log odds, the site's record shifts
the document's own evidence.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.llm.common import map_rows, stored, without
from flightlens.llm.samples import sample_with_labels

MEASURES = ("length", "symbols", "capitals", "bars", "distinct", "doubled", "word_length", "line_words")
_SYMBOLS = b"#*$%&|<>"


def text_measures(text: str | None) -> list[float]:
    """Simple measures of one whole text, each about 0 to 1."""
    text = text or ""
    words, data = text.split(), text.encode("utf-8", "surrogatepass")
    n, size = max(len(words), 1), max(len(data), 1)
    return [
        min(float(np.log1p(len(words))) / 10, 1.0),
        (size - len(data.translate(None, _SYMBOLS))) / size,
        (size - len(data.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))) / size,
        min(data.count(b"|") / n, 1.0),
        len(set(words)) / n,
        sum(map(str.__eq__, words, words[1:])) / n,
        min(len(text) / n / 20, 1.0),
        min(n / (text.count("\n") + 1) / 100, 1.0),
    ]


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-5) -> np.ndarray:
    """Weights of a logistic model (the last is the intercept), by Newton steps."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    penalty = ridge * np.eye(len(w))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x / len(x) + penalty, x.T @ (y - p) / len(x) - penalty @ w)
        w += step
        if abs(step).max() < 1e-6:
            break
    return w


def fit_text_quality(docs: DataFrame, labels: DataFrame, characters: int = 2_500_000) -> list[float] | None:
    """Weights by which ``looks_bad`` judges a text, or None without labels of both kinds.

    Fitted on about ``characters`` bytes of labelled text of each kind; ``labels`` has doc_id and quality (0 or 1).
    """
    rows, _ = sample_with_labels(docs, labels.where("quality in (0, 1)"), "quality", ["text"], characters)
    if len({label for _, label in rows}) < 2:
        return None
    measured = np.array([text_measures(text) for text, _ in rows])
    return fit_logistic(measured, np.array([label for _, label in rows], float)).tolist()


def looks_bad(text: str | None, weights: list[float]) -> bool:
    """Whether a text on its own is likelier bad than good."""
    return sum(w * x for w, x in zip(weights, [*text_measures(text), 1.0])) < 0


def _log_odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def prior_strength(groups: DataFrame, parent: str) -> float:
    """How many documents the parent's mean is worth, from rows (n, good, parent mean).

    The method of moments: groups' means spread around their parents' by chance alone, or
    more. The less they spread beyond chance, the stronger the prior.
    """
    mean = F.col(parent)
    spread, chance, total = groups.agg(
        F.sum(F.col("n") * (F.col("good") / F.col("n") - mean) ** 2), F.sum(mean * (1 - mean)), F.sum("n")
    ).first()
    if not total:
        return 1.0
    within = groups.agg(F.sum(F.col("n") * mean * (1 - mean))).first()[0] / total
    between = max((spread - chance) / total, 1e-6)
    return float(np.clip(within / between - 1, 1.0, 1e6))


def classify(
    docs: DataFrame,
    labels: DataFrame,
    *,
    host: Column | str = "source",
    path: Column | str = "lang",
    threshold: float = 0.5,
    most_labelled: int = 200_000,
    seed: int = 7,
) -> DataFrame:
    """The chance that each document is good, and whether to keep it.

    ``docs`` has doc_id, text and the columns behind ``host`` and ``path``; ``labels`` has
    doc_id and quality (1 good, 0 bad). Columns: doc_id, own (chance from the text alone),
    site (shrunk share of good documents at its host and path), quality (both combined) and
    kept. The text model is fitted on at most about ``most_labelled`` labelled documents;
    site records cover every document. A null text is measured as an empty one; a null host
    or path is a site of its own. Without labels of both kinds every document is kept.
    """
    name = lambda c: (F.col(c) if isinstance(c, str) else c).cast("string")
    sited = docs.select("doc_id", "text", name(host).alias("host"), name(path).alias("path"))

    def work(rows):
        for doc_id, site, below, text in rows:
            yield doc_id, site, below, text_measures(text)

    schema = "doc_id long, host string, path string, x array<double>"
    measured = stored(map_rows(sited, ["doc_id", "host", "path", "text"], schema, work), "quality-evidence")
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("label"))
    labelled = measured.join(known, "doc_id")
    share = min(1.0, most_labelled / max(labelled.count(), 1))
    sample = labelled.where(F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 20)) < int(share * (1 << 20)))
    rows = sample.select("x", "label").toPandas()
    if rows["label"].nunique() < 2:
        return measured.select(
            "doc_id", F.lit(1.0).alias("own"), F.lit(1.0).alias("site"), F.lit(1.0).alias("quality"), F.lit(True).alias("kept")
        )
    weights = fit_logistic(np.stack(rows["x"]), rows["label"].to_numpy(float)).tolist()
    value = sum((F.col("x")[i] * w for i, w in enumerate(weights[:-1])), F.lit(weights[-1]))
    own = 1 / (1 + F.exp(-F.greatest(F.lit(-12.0), F.least(F.lit(12.0), value))))
    judged = measured.join(known, "doc_id", "left").select(
        "doc_id", "host", "path", own.alias("own"), F.coalesce(F.col("label").cast("double"), own).alias("good")
    )

    counted = judged.groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"), F.sum("good").alias("good"))
    paths = stored(counted, "quality-sites")
    total, good = paths.agg(F.sum("n"), F.sum("good")).first()
    overall = (good + 1) / (total + 2)
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    hosts = hosts.withColumn("parent", F.lit(overall))
    strength = prior_strength(hosts, "parent")
    hosts = hosts.select(
        F.col("host").alias("_host"), ((F.col("good") + strength * overall) / (F.col("n") + strength)).alias("host_mean")
    )
    below = paths.join(hosts, paths["host"].eqNullSafe(hosts["_host"]))
    strength = prior_strength(below, "host_mean")
    site = (F.col("good") + strength * F.col("host_mean")) / (F.col("n") + strength)
    sites = below.select(F.col("host").alias("_host"), F.col("path").alias("_path"), site.alias("site"))

    same = judged["host"].eqNullSafe(sites["_host"]) & judged["path"].eqNullSafe(sites["_path"])
    shifted = _log_odds(F.col("own")) + _log_odds(F.col("site")) - _log_odds(F.lit(overall))
    quality = 1 / (1 + F.exp(-shifted))
    return judged.join(sites, same).select(
        "doc_id", "own", "site", quality.alias("quality"), (quality >= threshold).alias("kept")
    )


def keep_good(docs: DataFrame, labels: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs`` that the classifier keeps, with all their columns."""
    return without(docs, classify(docs, labels, **settings).where(~F.col("kept")))
