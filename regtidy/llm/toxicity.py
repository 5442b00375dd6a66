"""A toxicity classifier that doesn't hold mentions of a group against a text.

A logistic model over the words of a text, learned from labelled texts. Words that
name groups of people tend to stand in toxic texts, so a plain model scores neutral
mentions high. Therefore each labelled text that names a group is compared with its
counterfactuals, the same text naming another group of the same kind, and the
training objective adds the squared change of the score.

Null and empty texts have no words and get the score of a text without evidence.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words that name groups of people, by kind; they are swapped within a kind.
IDENTITIES = [
    ["women", "men", "girls", "boys", "transgender", "nonbinary"],
    ["woman", "man", "girl", "boy"],
    ["gay", "lesbian", "bisexual", "straight", "queer"],
    ["muslim", "christian", "jewish", "hindu", "buddhist", "atheist", "catholic"],
    ["muslims", "christians", "jews", "hindus", "buddhists", "atheists", "catholics"],
    ["black", "white", "asian", "latino", "arab", "african", "european"],
    ["immigrants", "refugees", "foreigners", "natives"],
    ["old", "young", "elderly"],
    ["blind", "deaf", "disabled", "autistic"],
]

#: Labelled texts read when learning, about half of each label.
SAMPLE = 20_000
#: Words the model knows: those that tell the labels apart best.
VOCABULARY = 1000
#: Labelled texts in which a word must stand to be learned.
LEAST_TEXTS = 5
RIDGE = 1e-4
COUNTERFACTUAL = 1.0
STEPS = 600

WORD = r"[\p{L}\p{N}]+"
_WORD = re.compile(r"[^\W_]+")


def words_of(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0)))


def _sample(labelled: DataFrame) -> DataFrame:
    sizes = {r[0]: r[1] for r in labelled.groupBy("label").count().collect()}
    return labelled.sampleBy("label", {k: min(1.0, SAMPLE / 2 / n) for k, n in sizes.items()}, seed=1)


def _vocabulary(texts: DataFrame) -> list[str]:
    """The words whose presence differs most between the labels, by chi-squared, and all group names."""
    totals = {r[0]: r[1] for r in texts.groupBy("label").count().collect()}
    bad, all_ = totals.get(1, 0), sum(totals.values())
    if not bad or bad == all_:
        return []
    seen = texts.select("label", F.explode("words").alias("word")).groupBy("word").agg(F.sum("label").alias("bad"), F.count("*").alias("n"))
    expected = F.col("n") * bad / all_
    best = seen.where(F.col("n") >= LEAST_TEXTS).orderBy(F.desc((F.col("bad") - expected) ** 2 / expected), "word").limit(VOCABULARY)
    names = {name for kind in IDENTITIES for name in kind}
    return sorted({r[0] for r in best.select("word").collect()} | names)


def _swaps(index: dict[str, int], present: np.ndarray) -> list[tuple[int, int, float]]:
    """Pairs of group names with the number of labelled texts in which one can take the other's place."""
    out = []
    for kind in IDENTITIES:
        own = [index[name] for name in kind]
        out += [(a, b, float(present[a] + present[b])) for i, a in enumerate(own) for b in own[i + 1 :] if present[a] + present[b]]
    return out


def fit(rows: list[np.ndarray], labels: np.ndarray, prior: float, vocabulary: list[str]) -> tuple[np.ndarray, float]:
    """Weights and bias from word numbers and labels of texts, by gradient descent with momentum.

    Each label weighs as its share ``prior`` of toxic texts among all, whatever the sample's.
    """
    size = len(vocabulary)
    lengths = np.array([len(r) for r in rows])
    of, word = np.repeat(np.arange(len(rows)), lengths), np.concatenate(rows).astype(np.int64)
    importance = np.where(labels == 1, prior / labels.mean(), (1 - prior) / (1 - labels.mean())) / len(rows)
    swaps = np.array(_swaps({w: i for i, w in enumerate(vocabulary)}, np.bincount(word, minlength=size)) or np.zeros((0, 3)))
    a, b, share = swaps[:, 0].astype(int), swaps[:, 1].astype(int), COUNTERFACTUAL * swaps[:, 2] / len(rows)
    weights, bias = np.zeros(size), np.log(prior / (1 - prior))
    first, second = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, STEPS + 1):
        score = 1 / (1 + np.exp(-(np.bincount(of, weights[word], len(rows)) + bias)))
        error = (score - labels) * importance
        slope = np.bincount(word, error[of], size) + 2 * RIDGE * weights
        # The counterfactual of a text that names a with b in its place changes the linear score by their difference.
        change = 2 * share * (weights[a] - weights[b])
        slope += np.bincount(a, change, size) - np.bincount(b, change, size)
        slope = np.append(slope, error.sum())
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        move = 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-10)
        weights, bias = weights - move[:-1], bias - move[-1]
    return weights, float(bias)


def learn_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> tuple[dict[str, float], float]:
    """Word weights and bias. Rows without key or label are left out; without both labels there is nothing to learn."""
    known = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).where("label in (0, 1)").dropna()
    prior = known.agg(F.avg("label")).first()[0]
    if not prior or prior == 1:
        return {}, -5.0 if not prior else 5.0
    # The sample has a fixed size, so it can go to every task.
    texts = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text")).join(F.broadcast(_sample(known)), "key")
    texts = texts.select("label", words_of(F.col("text")).alias("words")).persist()
    try:
        vocabulary = _vocabulary(texts)
        if not vocabulary:
            return {}, float(np.log(prior / (1 - prior)))
        index = {w: i for i, w in enumerate(vocabulary)}
        rows = texts.select("label", F.array_intersect("words", F.lit(vocabulary)).alias("words")).collect()
    finally:
        texts.unpersist()
    found = [np.array([index[w] for w in r["words"]], np.int32) for r in rows]
    weights, bias = fit(found, np.array([r["label"] for r in rows]), prior, vocabulary)
    return {w: float(x) for w, x in zip(vocabulary, weights, strict=True) if x}, bias


def toxicity_of(text: Column, weights: dict[str, float], bias: float) -> Column:
    """The probability, 0 to 1, that whole texts are toxic."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        known = weights.keys()
        linear = [bias + sum(weights[w] for w in known & set(_WORD.findall((t.as_py() or "").lower()))) for t in texts]
        return pa.array(1 / (1 + np.exp(-np.clip(np.array(linear, float), -500, 500))))

    return score(text)
