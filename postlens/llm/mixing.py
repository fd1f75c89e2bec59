"""Mixing domains to target weights, with built-in column functions only.

A document need not belong to one domain: a classifier fitted on labelled rows
gives it a share in each. Its rate says how often it should occur in the mix.
Of all rates that give every domain its target, those closest to one are taken.
They are one plus a sum of the document's shares, each times its domain's pull,
kept within bounds, so other tables with the same columns can be mixed without a
join. The pulls are found by Newton steps, which need a few sums per domain.
Documents with equal shares always have equal rates. Shares are hundredths, so
the steps run on one row per combination of shares instead of all documents.
"""

from __future__ import annotations

import math
import warnings
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm.shipping import ship_package

SAMPLE_DOCUMENTS = 5000
#: Words kept of each domain, by the number of sampled documents that hold them.
WORDS_PER_DOMAIN = 40
STEPS = 200
#: A target counts as missed when the domain's tokens differ from it by more than this part of it.
TOLERANCE = 1e-3
#: Prices of rates against missed targets, each fitted from the result before; the last meets every target that can be met.
SLACKS = (1e-2, 1e-3, 1e-4, 1e-5, 1e-6, 1e-7)


def n_tokens(text) -> F.Column:
    """Words of a text, counted as its blanks and line breaks plus one; none in an empty or null text."""
    gaps = 2 * F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit(""))) - F.length(F.replace(text, F.lit("\n"), F.lit("")))
    return F.when(F.length(text) > 0, gaps + 1).otherwise(0).cast("long")


@dataclass
class Mixer:
    """A fitted mix: the classifier, its domains and words in order, and each domain's pull on rates.

    ``missed`` has the share of all tokens that each domain gets whose target cannot be met.
    """

    domains: list[str]
    words: list[str]
    classifier: LogisticRegressionModel | None
    lowest: float
    highest: float
    pulls: list[float] = field(default_factory=list)
    missed: dict[str, float] = field(default_factory=dict)

    def shares(self, rows: DataFrame) -> DataFrame:
        """``rows`` with an array column ``shares``: the probability of each domain, in hundredths. Needs a column ``text``."""
        if self.classifier is None:
            return rows.withColumn("shares", F.array(*[F.lit(1.0 / max(len(self.domains), 1)) for _ in self.domains]).cast("array<double>"))
        shares = F.transform(vector_to_array("probability"), lambda p: F.round(p, 2))
        return self.classifier.transform(_with_words(rows, self.words)).select(*rows.columns, shares.alias("shares"))

    @property
    def start(self) -> float:
        """The rate without any pull."""
        return min(max(1.0, self.lowest), self.highest)

    def rate(self) -> F.Column:
        """How often a row with a column ``shares`` should occur."""
        return F.least(F.greatest(self.start + _pull(self.pulls), F.lit(self.lowest)), F.lit(self.highest))


def _pull(pulls) -> F.Column:
    """The sum of a row's ``shares``, each times its domain's pull."""
    pulls = F.array(*[F.lit(float(x)) for x in pulls]).cast("array<double>")
    return F.aggregate(F.zip_with("shares", pulls, lambda p, x: F.coalesce(p * x, F.lit(0.0))), F.lit(0.0), lambda a, b: a + b)


def _with_words(rows: DataFrame, words: list[str]) -> DataFrame:
    """``rows`` with a vector column ``features``: 1 for each of ``words`` that the text holds, else 0."""
    held = F.array_intersect(F.split(F.coalesce("text", F.lit("")), " "), F.lit(words))
    # As a lambda's argument, the list of held words is made once for a text and not once for every word.
    flags = F.transform(F.array(held), lambda found: F.transform(F.lit(words), lambda w: F.array_contains(found, w).cast("double")))
    return rows.withColumn("features", array_to_vector(F.get(flags, F.lit(0))))


def _common_words(sample: DataFrame) -> list[str]:
    """The words that most sampled documents of each domain hold, ``WORDS_PER_DOMAIN`` at most for each."""
    held = sample.select("label", F.explode(F.array_distinct(F.split("text", " "))).alias("word")).groupBy("label", "word").count()
    order = Window.partitionBy("label").orderBy(F.desc("count"), "word")
    return sorted({r["word"] for r in held.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= WORDS_PER_DOMAIN).collect()})


def fit_classifier(labelled: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> tuple[list[str], list[str], LogisticRegressionModel | None]:
    """Domains, the words that tell them apart and a classifier, from at most ``sample`` rows of ``labelled (doc_id, text, domain)``.

    Rows are chosen by a hash of their id. Rows without an id, text or domain
    are ignored. There is no classifier for fewer than two domains.
    """
    rows = labelled.where("doc_id is not null and text is not null and domain is not null")
    counts = {r["domain"]: r["count"] for r in rows.groupBy("domain").count().collect()}
    domains = sorted(counts)
    if len(domains) < 2:
        return domains, [], None
    share = min(1.0, sample / sum(counts.values()))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    number = F.array_position(F.lit(domains), F.col("domain")) - 1
    rows = rows.select("text", number.cast("double").alias("label"), place.alias("place"))
    chosen = rows.where(F.col("place") < share).checkpoint()
    if chosen.select("label").distinct().count() < len(domains):
        # Domains too rare for the sample: the first rows of each one by place, no more in all than before.
        rank = F.row_number().over(Window.partitionBy("label").orderBy("place"))
        chosen = rows.withColumn("rank", rank).where(F.col("rank") <= max(1, sample // len(domains))).checkpoint()
    words = _common_words(chosen)
    # The sample is small, and every iteration is a job over its partitions.
    features = _with_words(chosen, words).select("features", "label").checkpoint().coalesce(2)
    return domains, words, LogisticRegression(maxIter=40, regParam=1e-3, family="multinomial").fit(features)


def _sums(cells: DataFrame, mixer: Mixer, pulls: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """At these pulls: the value that the best ones minimise, each domain's tokens, and how those change with every pull."""
    size = len(pulls)
    free = mixer.start + F.col("pull")
    rate = F.least(F.greatest(free, F.lit(mixer.lowest)), F.lit(mixer.highest))
    rows = cells.withColumn("pull", _pull(pulls)).select(
        "n_tokens", "shares", "pull", rate.alias("rate"), ((free > mixer.lowest) & (free < mixer.highest)).cast("double").alias("moves"))
    value = F.col("n_tokens") * (F.col("pull") * F.col("rate") - (F.col("rate") - mixer.start) ** 2 / 2)
    by_domain = rows.select("*", F.posexplode("shares").alias("k", "share")).groupBy("k").agg(
        F.sum(value), F.sum(F.col("n_tokens") * F.col("rate") * F.col("share")),
        *[F.sum(F.col("n_tokens") * F.col("moves") * F.col("share") * F.get("shares", F.lit(k))) for k in range(size)])
    found = np.array([list(r) for r in by_domain.collect()], float)
    found = found[np.argsort(found[:, 0])]
    return found[0, 1], found[:, 2], found[:, 3:]


def _fit_pulls(cells: DataFrame, mixer: Mixer, present: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each domain's pull and its tokens, for targets ``wanted`` that sum to one.

    Where documents may shrink, the total is the smallest at which no domain
    has to. Where none may, it is left open, as a document brings tokens of
    other domains along: then the pulls weighted by the targets sum to zero.
    Raises an error if no best pulls are found.
    """
    live, count = np.flatnonzero(present), len(present)
    n, w = present[live], wanted[live]
    largest = np.argmax(np.divide(n, w, out=np.zeros(len(n)), where=w > 0))
    total, is_open = n[largest] / w[largest], mixer.lowest >= 1

    def at(x):
        pulls = np.zeros(count)
        pulls[live] = x
        value, tokens, change = _sums(cells, mixer, pulls)
        return value - (0.0 if is_open else total * (w @ x)), tokens[live], change[np.ix_(live, live)]

    # Right at once if every document belongs to one domain.
    x = total * w / n - mixer.start
    if is_open:
        x[largest] -= (w @ x) / w[largest]
    value, tokens, change = at(x)
    steps = 0
    for slack in SLACKS:
        while steps < STEPS:
            slope, bend = tokens + slack * n * x, change + np.diag(slack * n)
            if is_open:
                step = np.linalg.solve(np.block([[bend, -w[:, None]], [w[None, :], np.zeros((1, 1))]]), np.append(-slope, 0.0))
                step, total = step[:-1], step[-1]
            else:
                step = np.linalg.solve(bend, total * w - slope)
            off = slope - total * w
            if (np.abs(off) <= TOLERANCE / 10 * np.maximum(np.abs(total) * w, n)).all():
                break
            priced = lambda value, x: value + slack / 2 * (n * x * x).sum()
            length, now, fall = 1.0, priced(value, x), off @ step
            new = at(x + step)
            while priced(new[0], x + length * step) > now + 1e-4 * length * fall + 1e-11 * abs(now) and length > 1e-9:
                length /= 2
                new = at(x + length * step)
            x, (value, tokens, change) = x + length * step, new
            steps += 1
        else:
            raise RuntimeError(f"mixing rates did not settle within {STEPS} steps")
    pulls, sums = np.zeros(count), np.zeros(count)
    pulls[live], sums[live] = x, tokens
    return pulls, sums


def fit_mix(docs: DataFrame, labelled: DataFrame, weights: dict[str, float] | None = None, temper: float = 0.5,
            lowest: float = 1.0, highest: float = math.inf) -> tuple[Mixer, DataFrame]:
    """A mixer for ``docs`` and the table ``(doc_id, n_tokens, shares, rate)`` it was fitted on.

    ``weights`` gives each domain's target share of all tokens; by default it
    is the present share to the power ``temper``, which lifts small domains.
    Rates stay between ``lowest`` and ``highest``; with ``lowest`` 1 every
    document stays, and the total grows until the targets are met. Where they
    are out of reach, the nearest totals result, with a warning, and
    ``missed`` of the mixer names the domains. A domain without tokens is left
    out of the targets.
    """
    mixer = Mixer(*fit_classifier(labelled), lowest, highest)
    mixer.pulls = [0.0] * len(mixer.domains)
    rows = mixer.shares(docs.select("doc_id", "text", n_tokens(F.col("text")).alias("n_tokens"))).drop("text").checkpoint()
    cells = rows.groupBy("shares").agg(F.sum("n_tokens").alias("n_tokens")).checkpoint()
    sums = [F.sum(F.col("n_tokens") * F.get("shares", F.lit(k))) for k in range(len(mixer.domains))]
    present = np.array([x or 0.0 for x in cells.agg(*sums).first()] if sums else [])
    if not present.sum():
        return mixer, rows.withColumn("rate", mixer.rate())
    wanted = np.array([weights.get(d, 0.0) for d in mixer.domains]) if weights else (present / present.sum()) ** temper
    wanted = np.where(present > 0, wanted, 0.0)
    if not wanted.sum():
        raise ValueError("no domain with tokens has a weight")
    wanted = wanted / wanted.sum()
    pulls, tokens = _fit_pulls(cells, mixer, present, wanted)
    mixer.pulls = pulls.tolist()
    reached = tokens / tokens.sum()
    mixer.missed = {d: float(r) for d, r, w in zip(mixer.domains, reached, wanted) if abs(r - w) > TOLERANCE * w}
    if mixer.missed:
        warnings.warn(f"targets out of reach; shares of all tokens instead: {mixer.missed}", stacklevel=2)
    return mixer, rows.withColumn("rate", mixer.rate())


def mix(docs: DataFrame, mixer: Mixer) -> DataFrame:
    """``docs`` with every row repeated by its rate.

    The fraction of a rate is rounded up or down by a hash of ``doc_id``, so
    totals are met on average and a rerun gives the same rows.
    """
    rows = mixer.shares(docs.select(F.struct(*docs.columns).alias("row"), "text"))
    place = F.pmod(F.xxhash64("row.doc_id", F.lit("copies")), F.lit(1 << 30)) / float(1 << 30)
    copies = F.floor(mixer.rate() + place).cast("int")
    return rows.select("row", F.explode(F.array_repeat(F.lit(0), copies))).select("row.*")


def document_rates(spark, folder: str) -> DataFrame:
    """Language shares and mixing rate of every document in ``folder``, with tempered language weights."""
    ship_package(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    mixer, rows = fit_mix(docs, docs.select("doc_id", "text", F.col("lang").alias("domain")))
    names = F.lit(mixer.domains) if mixer.domains else F.array().cast("array<string>")
    return rows.select("doc_id", "n_tokens", F.map_from_arrays(names, "shares").alias("shares"), "rate")
