"""Mixing documents so that domains reach target weights, with soft domain membership.

A naive Bayes classifier learned from the labels table gives every document a
probability for each domain: good, poor and toxic text.  Non-negative rates per
document are then fitted by projected-gradient least squares, so that the
expected tokens of each domain match the targets.  Documents with equal
probabilities get equal rates, so the fit runs over sums by feature values.
Everything is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from math import log

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapflat.llm.links import saved
from snapflat.sources.tables import read_table

DOMAINS = ("good", "poor", "toxic")
TARGETS = {"good": 0.95, "poor": 0.03, "toxic": 0.02}
#: The classifier learns from at most this many labelled documents.
LABELLED_ROWS = 5000
TELLING_WORDS = 20
LEAST_DOCUMENTS = 5
#: Log of how much likelier a telling word is in its domain than elsewhere.
LEAST_WEIGHT = 3.0
BINS = 4
ROUNDS = 50
#: Damps the steps of the fit, which has no effect on where it ends.
DAMPING = 1e-4
TOLERANCE = 1e-4


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` evaluated once however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}]+"), lambda w: w != "")


def _step(value: Column, *edges: float) -> Column:
    """How many of the edges ``value`` exceeds."""
    return reduce(lambda a, b: a + b, [(value > e).cast("int") for e in edges])


def _features(text: Column, telling: Mapping[str, list[str]]) -> Column:
    """``n_tokens`` (words) and ``bins``: telling words by domain, symbols and variety, each from 0 to 3."""
    plain = F.coalesce(text, F.lit(""))
    symbols = F.regexp_count(plain, F.lit(r"[#*$%&|<>!]")) / F.greatest(F.length(plain), F.lit(1))

    def bins(distinct: Column, tokens: Column) -> Column:
        found = [F.least(F.size(F.array_intersect(distinct, F.array(*map(F.lit, telling[d])).cast("array<string>"))),
                         F.lit(BINS - 1)) for d in DOMAINS[1:]]
        return F.array(*found, _step(symbols, 0.002, 0.02, 0.08), _step(F.size(distinct) / F.greatest(tokens, F.lit(1)), 0.1, 0.3, 0.6))

    return _once(_words(text), lambda words: F.struct(
        F.size(words).cast("long").alias("n_tokens"),
        _once(F.array_distinct(words), lambda distinct: bins(distinct, F.size(words))).alias("bins")))


def _telling_words(labelled: DataFrame) -> dict[str, list[str]]:
    """The words whose presence speaks most for each domain."""
    sizes = {r["domain"]: r["count"] for r in labelled.groupBy("domain").count().collect()}
    seen = labelled.select("domain", F.explode(F.array_distinct(_words(F.col("text")))).alias("word"))
    counts = seen.groupBy("word").agg(*[F.count(F.when(F.col("domain") == d, 1)).alias(d) for d in DOMAINS])
    out = {}
    for d in DOMAINS[1:]:
        others = [o for o in DOMAINS if o != d]
        inside, outside = sizes.get(d, 0) + 1, sum(sizes.get(o, 0) for o in others) + 1
        weight = F.log((F.col(d) + 0.5) / inside) - F.log((sum(F.col(o) for o in others) + 0.5) / outside)
        top = counts.where((F.col(d) >= LEAST_DOCUMENTS) & (weight > LEAST_WEIGHT)).select("word", (weight * F.sqrt(d)).alias("weight"))
        out[d] = [r["word"] for r in top.orderBy(F.desc("weight"), "word").limit(TELLING_WORDS).collect()]
    return out


class DomainClassifier:
    """Naive Bayes over :func:`_features`, as column expressions."""

    def __init__(self, docs: DataFrame, labels: DataFrame):
        domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").otherwise("good")
        chosen = labels.where("doc_id is not null and (quality is not null or toxic is not null)").select(
            "doc_id", domain.alias("domain")).orderBy(F.xxhash64("doc_id"), "domain").limit(LABELLED_ROWS)
        labelled = saved(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "domain"))
        self.telling = _telling_words(labelled)
        places = F.posexplode(_features(F.col("text"), self.telling)["bins"]).alias("feature", "bin")
        counts = {(r["domain"], r["feature"], r["bin"]): r["count"]
                  for r in labelled.select("domain", places).groupBy("domain", "feature", "bin").count().collect()}
        sizes = {d: sum(n for (x, f, _), n in counts.items() if x == d and f == 0) for d in DOMAINS}
        self.prior = [log((sizes[d] + 1) / (sum(sizes.values()) + len(DOMAINS))) for d in DOMAINS]
        self.weights = {d: [[log((counts.get((d, f, b), 0) + 0.1) / (sizes[d] + 0.1 * BINS)) for b in range(BINS)]
                            for f in range(len(DOMAINS) + 1)] for d in DOMAINS}

    def features(self, text: Column) -> Column:
        return _features(text, self.telling)

    def memberships(self, bins: Column) -> Column:
        """Probability of each domain, in the order of :data:`DOMAINS`."""
        logs = []
        for prior, d in zip(self.prior, DOMAINS, strict=True):
            terms = [F.element_at(F.array(*map(F.lit, weights)), bins[f] + 1) for f, weights in enumerate(self.weights[d])]
            logs.append(reduce(lambda a, b: a + b, terms, F.lit(prior)))
        return _once(F.array(*logs), lambda own: F.transform(own, lambda x: 1 / F.aggregate(
            own, F.lit(0.0), lambda total, other: total + F.exp(other - x))))


def _rate(memberships: Column, v: Sequence[float]) -> Column:
    return F.greatest(F.lit(0.0), 1 - reduce(lambda a, b: a + b, [memberships[k] * x for k, x in enumerate(v)]))


def attainable(cells: DataFrame, targets: Mapping[str, float]) -> np.ndarray:
    """The shares that ``targets`` ask for, each raised to what the documents of the main domain hold of it by themselves.

    Their memberships are never wholly certain.  A lower share could only be met by discarding most of them.
    """
    shares = np.array([targets.get(d, 0.0) for d in DOMAINS])
    if not shares.any():
        return shares
    shares, main, p = shares / shares.sum(), int(shares.argmax()), F.col("memberships")
    own = cells.where(F.array_position(p, F.array_max(p)) == main + 1)
    held = np.array([x or 0.0 for x in own.agg(*[F.sum(F.col("tokens") * p[k]) for k in range(len(DOMAINS))]).first()])
    raised = np.maximum(shares, held / (held.sum() or 1))
    raised[main] = 0
    # The main domain gives what the others take.
    raised[main] = max(0.0, 1 - raised.sum())
    return raised


def fit_rates(cells: DataFrame, targets: Mapping[str, float]) -> tuple[list[float], float]:
    """Weights ``v`` and a ``scale``: rates ``max(0, 1 - p.v) * scale`` bring domains to their share of all tokens.

    ``cells`` holds ``memberships`` and the ``tokens`` that have them.  Each round sums the expected tokens per
    domain over the cluster, and moves the weights by the misses and the curvature among rates above zero; a step
    that leads uphill is halved.  Of all rates that meet the :func:`attainable` targets these are the closest to 1, and
    where none do, they come as near as they can.  The scale gives the most common kind of document a rate of 1.
    """
    p, k = F.col("memberships"), range(len(DOMAINS))
    v = best = step = np.zeros(len(DOMAINS))
    least = np.inf
    shares = attainable(cells, targets)
    for _ in range(ROUNDS):
        rate = _rate(p, v.tolist())
        sums = cells.agg(*[F.sum(F.col("tokens") * p[i]) for i in k], *[F.sum(F.col("tokens") * rate * p[i]) for i in k],
                         *[F.sum(F.when(rate > 0, F.col("tokens") * p[i] * p[j])) for i in k for j in k],
                         F.sum(F.col("tokens") * rate * rate)).first()
        start, now, curve, (squares,) = np.split(np.array([x or 0.0 for x in sums]), np.cumsum([len(DOMAINS)] * 2 + [len(DOMAINS) ** 2]))
        total = start.sum()
        wanted = shares / (shares.sum() or 1) * total
        # The weights that meet the targets are where this is least.
        height = squares / 2 + v @ wanted
        if height > least + 1e-12 * total:
            step = step / 2
            v = best + step
            continue
        best, least = v, height
        misses = now - wanted
        if not shares.any() or np.abs(misses).max() <= TOLERANCE * total:
            break
        step = np.linalg.solve(curve.reshape(len(DOMAINS), -1) + DAMPING * total * np.eye(len(DOMAINS)), misses)
        v = best + step
    common = cells.orderBy(F.desc("tokens"), "memberships").select(_rate(p, best.tolist())).first()
    return best.tolist(), 1 / common[0] if common and common[0] else 1.0


def mix(docs: DataFrame, labels: DataFrame, targets: Mapping[str, float] = TARGETS,
        carry: list[str] | None = None) -> DataFrame:
    """The columns ``carry`` of ``docs`` (default: all) with a struct column ``mix`` of ``n_tokens`` (words), ``memberships``, ``rate`` and ``copies``.

    ``docs`` needs ``doc_id`` and ``text``; a column named ``mix`` is replaced.  ``labels`` needs ``doc_id``, ``quality`` and ``toxic``.  ``targets`` are relative weights of the domains.  ``copies`` is the
    whole number of times to take the document: the rate, rounded up or down by a hash so that its mean holds.
    A null text has no tokens; without labels every document has the same memberships; equal rows get equal rates.
    """
    model = DomainClassifier(docs, labels)
    chance = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) / (1 << 20)
    carried = [F.col(f"`{c}`") for c in carry or docs.columns if c != "mix"]
    # Reading the texts for their features costs most, so it is done once.
    measured = saved(docs.select(*carried, F.struct(model.features(F.col("text").cast("string")).alias("f"), chance.alias("chance")).alias("mix")))
    cells = measured.groupBy("mix.f.bins").agg(F.sum("mix.f.n_tokens").alias("tokens"))
    v, scale = fit_rates(saved(cells.select("tokens", model.memberships(F.col("bins")).alias("memberships"))), targets)

    def decided(f: Column) -> Column:
        return _once(model.memberships(f["bins"]), lambda p: _once(_rate(p, v) * scale, lambda rate: F.struct(
            f["n_tokens"].alias("n_tokens"), p.alias("memberships"), rate.alias("rate"),
            F.floor(rate + F.col("mix.chance")).cast("int").alias("copies"))))

    return measured.withColumn("mix", _once(F.col("mix.f"), decided))


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's domain probabilities, sampling rate and number of copies."""
    mixed = mix(read_table(spark, base, "documents"), read_table(spark, base, "labels"), carry=["doc_id"])
    return mixed.select("doc_id", "mix.n_tokens", *[F.col("mix.memberships")[k].alias(f"p_{d}") for k, d in enumerate(DOMAINS)],
                        "mix.rate", "mix.copies")
