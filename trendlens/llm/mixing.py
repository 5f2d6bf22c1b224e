"""Mixing documents so that the expected token shares of domains meet target weights.

A classifier fitted on a table of labelled documents gives each document a
probability for every domain.  Projected gradient descent then fits one rate per
document, never negative, so that the sums of tokens x rate x probability meet
the targets in the least-squares sense.  The gradient has one number per domain,
so a document's rate follows from its own probabilities and the few gradients so
far: every step is one aggregation, and no state is kept between steps.  That
aggregation also gives the small Gram matrix of the domains, by which a step is
scaled so that it would meet the targets at once if no rate had to stay at 0.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.llm.rows import keyed, stored, texts

# Labelled documents that the classifier is fitted on at most, drawn by a hash of their ids.
MAX_LABELLED = 20_000


def _tokens(text: Column) -> Column:
    """Lower-case words, with the punctuation after a word as a token of its own."""
    # No cut stands before a plain letter or digit, which rules out most places at once.
    return F.array_remove(F.split(F.lower(text), r"(?![a-z0-9])(?:\s+|(?<=[\p{L}\p{N}])(?=[^\s\p{L}\p{N}]))"), "")


def domain_model(docs: DataFrame, labelled: DataFrame, domains: list[str], max_labelled: int = MAX_LABELLED):
    """Fit the classifier on labelled documents: (doc_id, domain), the domain being one of ``domains``.

    Labels that are null, unknown or without a document are left out, and of
    several labels for one id the last in ``domains`` counts.  Returns None
    without any usable label.
    """
    number = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")) - 1
    labels = labelled.where("doc_id is not null").groupBy("doc_id").agg(F.max(number).cast("double").alias("label")).where("label >= 0")
    sample = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    rows = docs.select("doc_id", _tokens(F.coalesce("text", F.lit(""))).alias("words")).join(F.broadcast(sample), "doc_id")
    training = stored(rows.select("words", "label"), "labelled")
    if training.isEmpty():
        return None
    counted = CountVectorizer(inputCol="words", outputCol="features", vocabSize=1 << 15, minDF=3, binary=True)
    classifier = LogisticRegression(family="multinomial", regParam=0.003, maxIter=30, standardization=False)
    return Pipeline(stages=[counted, classifier]).fit(training)


def memberships(rows: DataFrame, model, n_domains: int) -> DataFrame:
    """(at, doc_id, n_tokens, p): tokens and domain probabilities of keyed documents."""
    cut = texts(rows).select("at", "doc_id", _tokens(F.col("text")).alias("words"))
    size = F.size("words").cast("bigint").alias("n_tokens")
    if model is None:
        return cut.select("at", "doc_id", size, F.array_repeat(F.lit(1.0 / n_domains), n_domains).alias("p"))
    p = vector_to_array("probability")
    return model.transform(cut).select("at", "doc_id", size, F.array(*[F.coalesce(F.get(p, F.lit(k)), F.lit(0.0)) for k in range(n_domains)]).alias("p"))


def _rate(steps: list[list[float]]) -> Column:
    """A document's rate after the given gradients, from a start at 1, cut off at 0 after each."""
    if not steps:
        return F.lit(1.0)
    gradients = F.array(*[F.array(*map(F.lit, g)) for g in steps])
    along = lambda g: sum(F.get("p", F.lit(k)) * g[k] for k in range(len(steps[0])))
    return F.aggregate(gradients, F.lit(1.0), lambda r, g: F.greatest(F.lit(0.0), r - along(g)))


def fit_rates(members: DataFrame, weights: list[float], headroom: float = 1.02, tolerance: float = 1e-3) -> tuple[Column, list[float]]:
    """The rate column for ``members`` whose expected domain shares come closest to ``weights``, and the shares it reaches.

    The total is set so that the domain with the largest weight keeps all its
    documents (``headroom`` makes up for uncertain ones); the others are thinned
    or repeated around it.  Steps go on until the shares are within
    ``tolerance``, or no step brings them nearer: then no rates can meet the
    weights, and the shares tell by how much they are missed.
    """
    k = range(len(weights))
    pairs = [(i, j) for i in k for j in k if i <= j]

    def totals(steps: list[list[float]]) -> tuple[np.ndarray, np.ndarray]:
        """Expected tokens by domain, and the Gram matrix of the documents whose rate is not 0."""
        p = [F.get("p", F.lit(i)) for i in k]
        used = F.col("n_tokens") * (F.col("rate") > 0).cast("int")
        sums = [F.col("n_tokens") * F.col("rate") * p[i] for i in k] + [used * p[i] * p[j] for i, j in pairs]
        found = members.select("n_tokens", "p", _rate(steps).alias("rate")).agg(*[F.coalesce(F.sum(x), F.lit(0.0)) for x in sums]).first()
        gram = np.zeros((len(weights), len(weights)))
        for (i, j), x in zip(pairs, found[len(weights):]):
            gram[i, j] = gram[j, i] = x
        return np.array(found[:len(weights)]), gram

    reached, gram = totals([])
    main = max(k, key=lambda i: weights[i])
    total = headroom * reached[main] * sum(weights) / weights[main]
    targets = total * np.array(weights) / sum(weights)
    steps: list[list[float]] = []
    length = 1.0
    while total > 0 and length > 0.05 and abs(reached - targets).max() > tolerance * total:
        # Domains without any text left have no row in the matrix; the pseudo-inverse leaves them alone.
        step = length * np.linalg.pinv(gram, rcond=1e-9, hermitian=True) @ (reached - targets)
        new, new_gram = totals([*steps, step.tolist()])
        if np.linalg.norm(new - targets) < 0.99 * np.linalg.norm(reached - targets):
            steps, reached, gram, length = [*steps, step.tolist()], new, new_gram, min(1.0, 2 * length)
        else:
            length /= 4
    return _rate(steps), (reached / max(reached.sum(), 1e-300)).tolist()


def mixing_rates(docs: DataFrame, labelled: DataFrame, weights: dict[str, float], seed: int = 0) -> DataFrame:
    """(at, doc_id, n_tokens, p, rate, copies, shares) for every document.

    ``copies`` is the rate rounded up or down by a keyed draw, so that its
    expectation is the rate.  ``shares`` are the domains' expected shares of
    the tokens, the same in every row: where no rates can meet the weights, they
    differ from them.  Null and empty texts have no tokens and the
    classifier's base probabilities.  Without usable labels all domains are
    equally likely.  An empty table gives an empty result.
    """
    domains = list(weights)
    members = stored(memberships(keyed(docs), domain_model(docs, labelled, domains), len(domains)), "memberships")
    draw = F.pmod(F.xxhash64("at", F.lit(seed)), F.lit(1 << 24)) / float(1 << 24)
    rate, shares = fit_rates(members, [weights[d] for d in domains])
    return members.withColumns({"rate": rate, "copies": F.floor(rate + draw), "shares": F.array(*map(F.lit, shares))})


def mix_documents(docs: DataFrame, labelled: DataFrame, weights: dict[str, float], seed: int = 0) -> DataFrame:
    """``docs`` with every document as often as its rate asks for; all columns are kept as they are."""
    copies = mixing_rates(docs, labelled, weights, seed).where("copies > 0").select("at", "copies")
    repeated = keyed(docs).join(copies, "at").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return repeated.select(*[F.col(f"doc.`{c}`").alias(c) for c in docs.columns])
