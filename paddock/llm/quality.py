"""Quality scores from an ensemble of readable rules.

Each text is described by a few statistics. Shallow trees fitted to labelled
texts propose rules: every path from a root is a conjunction of bounds on
statistics. A logistic regression with an L1 penalty weighs the rules and
drops most of them. What is left is compiled into one Spark column expression
over the statistics.
"""

from __future__ import annotations

import re
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from paddock.llm import texts
from paddock.llm.language import id_remainder

# Trees over nine statistics stop changing long before this many labelled rows.
TRAINING_ROWS = 20_000
TREES, DEPTH, PENALTY = 20, 3, 0.0005
ACCEPTED = 0.3

STATISTICS = ("word_count", "word_bytes", "symbol_share", "upper_share", "bar_share", "digit_share",
              "distinct_share", "echo_share", "line_words")


def _bytes(chars: str) -> np.ndarray:
    found = np.zeros(256, bool)
    found[[ord(c) for c in chars]] = True
    return found


SYMBOLS = _bytes("#$%&*<=>@[]^_{|}~\\")
UPPER = _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
LETTERS = UPPER | _bytes("abcdefghijklmnopqrstuvwxyz")
BARS, DIGITS, LINES = _bytes("|"), _bytes("0123456789"), _bytes("\n")


def statistics(column: pa.Array) -> list[pa.Array]:
    """Of each text: words, bytes in a word, shares of bytes in words that are symbols, bars or digits, share of
    capitals among letters, distinct words and words equal to the one before by words, and words in a line."""
    data, offsets = texts.utf8(column)
    words = texts.words(data, offsets)
    count = words.counts
    many = np.maximum(count, 1)
    size = texts.sums(words.end - words.start, words.offsets)
    total = np.maximum(size, 1)
    inside = lambda table: texts.sums(table[data], offsets)
    hashes = texts.range_hashes(data, words.start, words.end)
    owner = words.text.astype(np.uint64)
    keys = np.sort((owner << np.uint64(40)) | (hashes >> np.uint64(24)))
    fresh = np.concatenate(([True], keys[1:] != keys[:-1]))[:len(keys)]
    echo = np.zeros(len(hashes), bool)
    echo[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    values = (count, size / many, inside(SYMBOLS) / total, inside(UPPER) / np.maximum(inside(LETTERS), 1), inside(BARS) / total,
              inside(DIGITS) / total, texts.sums(fresh, words.offsets) / many, texts.sums(echo, words.offsets) / many,
              count / (inside(LINES) + 1))
    return [pa.array(np.asarray(v, np.float64)) for v in values]


def with_statistics(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` and the statistics of each text; a null text counts as empty."""
    return texts.append_text_columns(docs, text, keep, ", ".join(f"{name} double" for name in STATISTICS), statistics)


class Bound(NamedTuple):
    """``above`` or not above a threshold."""

    statistic: str
    above: bool
    threshold: float


Rule = tuple[Bound, ...]


class Model(NamedTuple):
    """Weights of the rules that were kept; the log-odds without any is ``base``."""

    base: float
    weights: dict[Rule, float]


def tree_rules(described: str, names: tuple[str, ...]) -> list[Rule]:
    """The rule of every branch of the trees in Spark's description of a forest."""
    rules, path = [], []
    for line in described.splitlines():
        if found := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth = len(found[1])
            path = [(d, bound) for d, bound in path if d < depth]
            path.append((depth, Bound(names[int(found[2])], found[3] == ">", float(found[4]))))
            rules.append(tuple(bound for _, bound in path))
        elif line.lstrip().startswith("Tree"):
            path = []
    return list(dict.fromkeys(rules))


def holds(rule: Rule) -> Column:
    """A condition on the statistics of a row."""
    return reduce(Column.__and__, (F.col(b.statistic) > b.threshold if b.above else F.col(b.statistic) <= b.threshold for b in rule))


def score(model: Model) -> Column:
    """The probability of good quality as one expression over the statistics."""
    total = reduce(Column.__add__, (F.when(holds(rule), weight).otherwise(0.0) for rule, weight in model.weights.items()), F.lit(model.base))
    return 1 / (1 + F.exp(-total))


def fit(labelled: DataFrame, label: str = "quality") -> Model:
    """Learn from the statistics of labelled texts; the label is 1 for good and 0 for poor.

    Rows without a label are left out. With no label, or only one, there is
    nothing to tell apart and every text gets the smoothed share of good ones.
    """
    rows = labelled.where(F.col(label).isNotNull()).select(*STATISTICS, F.col(label).cast("double").alias("label")).persist()
    try:
        good, poor = rows.agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)).first()
        if not good or not poor:
            return Model(float(np.log((good + 1) / (poor + 1))), {})
        table = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(rows)
        forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, featureSubsetStrategy="sqrt", seed=1).fit(table)
        rules = tree_rules(forest.toDebugString, STATISTICS)
        if not rules:
            return Model(float(np.log(good / poor)), {})
        held = rows.select("label", F.array(*[holds(rule).cast("double") for rule in rules]).alias("held"))
        marked = held.select("label", array_to_vector("held").alias("features"))
        lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, maxIter=60, standardization=False).fit(marked)
        weights = {rule: float(w) for rule, w in zip(rules, lasso.coefficients.toArray()) if w}
        return Model(float(lasso.intercept), weights)
    finally:
        rows.unpersist()


def fit_documents(spark: SparkSession, docs: DataFrame, data_dir: str, rows: int = TRAINING_ROWS) -> Model:
    """Learn from the documents' labels, but for every fifth of them, which is held out.

    Of more than ``rows`` labelled documents about that many are taken, by the hash of their id.
    """
    labels = (spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "quality")
              .where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull() & ~held_out()))
    share = min(1.0, rows / max(1, labels.count()))
    chosen = ~held_out() & (F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    sample = with_statistics(docs.where(chosen), ["doc_id"])
    return fit(sample.join(labels.where(chosen), "doc_id"))


def held_out() -> Column:
    return id_remainder("doc_id", 5) == 0


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; ``predicted`` is 1 for those good enough to keep."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_documents(spark, docs, data_dir)
    return (with_statistics(docs, ["doc_id"]).select("doc_id", held_out().alias("held_out"), score(model).alias("score"))
            .withColumn("predicted", F.when(F.col("score") >= ACCEPTED, 1).otherwise(0)))


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that score below ``ACCEPTED``; the rest stay as they are."""
    model = fit_documents(spark, docs, data_dir)
    whole = docs.select(F.struct(*docs.columns).alias("row"), "text")
    return with_statistics(whole, ["row"]).where(score(model) >= ACCEPTED).select("row.*")
