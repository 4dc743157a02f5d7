"""Toxicity scores learnt from confirmed toxic texts and unlabelled ones.

Only some toxic texts are known, and the rest of the corpus is unlabelled, not
clean. The classifier therefore minimises the non-negative positive-unlabelled
risk: the loss of taking unlabelled text for clean, less the part that the
class prior says comes from toxic text, never below zero.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.tables import first_by_hash, read_columns, written
from contrail.llm.words import plain_words, text_bytes

#: Bounds of the training sample and of the model.
MAX_TOXIC, MAX_UNLABELLED, MAX_WORDS = 4000, 12000, 512
FOLDS = 5
STEPS, STEP_SIZE, DECAY = 400, 0.05, 1e-4
#: Texts whose word sets a task holds at once.
SLICE_ROWS = 256


#: Words count as a whole and by their first bytes, so that inflected forms share evidence.
STEMS = (4, 5, 6, 8)


def text_stems(words: list[bytes]) -> set[bytes]:
    """The distinct words and word beginnings of a text."""
    return set(words).union(*({w[:n] for w in words} for n in STEMS))


class ToxicityModel:
    """A linear classifier on the presence of words and word beginnings."""

    def __init__(self, weights: dict[bytes, float], bias: float):
        self.weights, self.bias = weights, bias
        self.starts = {w[: STEMS[0]] for w in weights}

    def score(self, text: bytes | None) -> float:
        """Probability that the text is toxic."""
        words = [w for w in plain_words(text) if w[: STEMS[0]] in self.starts]
        margin = self.bias + sum(self.weights[w] for w in sorted(self.weights.keys() & text_stems(words)))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, margin))))


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents whose labels are kept for evaluation."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % FOLDS == 0, F.lit(False))


def fit_pu(toxic: np.ndarray, unlabelled: np.ndarray, prior: float) -> tuple[np.ndarray, float]:
    """Weights and bias with the least non-negative positive-unlabelled logistic risk."""
    x = np.vstack([toxic, unlabelled]).astype(np.float32)
    n = len(toxic)
    w, b = np.zeros(x.shape[1]), -1.0
    first, second = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    for step in range(1, STEPS + 1):
        margin = x @ w.astype(np.float32) + b
        odds = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        as_clean = np.logaddexp(0, margin)  # loss of taking a text for clean
        pull = np.zeros(len(x))
        rest = as_clean[n:].mean() - prior * as_clean[:n].mean()
        if rest >= 0:
            pull[:n] = prior * (odds[:n] - 1) / n - prior * odds[:n] / n
            pull[n:] = odds[n:] / (len(x) - n)
        else:  # overfitted: step back on this part alone
            pull[:n] = prior * odds[:n] / n
            pull[n:] = -odds[n:] / (len(x) - n)
        gradient = np.append(x.T @ pull.astype(np.float32) + DECAY * w, pull.sum())
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
        move = STEP_SIZE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        w, b = w - move[:-1], b - move[-1]
    return w, float(b)


def _sampled_words(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``known, words`` without repeats, of at most MAX_TOXIC confirmed toxic and MAX_UNLABELLED unlabelled training documents."""

    def stems_of(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                stems = [sorted(text_stems(plain_words(t))) for t in text_bytes(part.column("text"))]
                yield pa.RecordBatch.from_arrays([part.column("known"), pa.array(stems, pa.list_(pa.binary()))], ["known", "words"])

    def some(ids: DataFrame, most: int, known: bool) -> DataFrame:
        ids = ids.filter(~held_out(F.col("doc_id"))).select("doc_id", F.lit(known).alias("known"))
        return first_by_hash(ids, F.xxhash64("doc_id"), most, "doc_id")

    chosen = some(labels.filter("toxic = 1"), MAX_TOXIC, True).unionByName(some(docs, MAX_UNLABELLED, False))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most MAX_TOXIC + MAX_UNLABELLED ids
    return written(texts.select("known", "text").mapInArrow(stems_of, "known boolean, words array<binary>").distinct(), "toxicity_sample")


def _telling_words(counts: DataFrame, n_known: int, n_other: int) -> list[bytes]:
    """At most MAX_WORDS words that confirmed texts have more often than chance explains, given how many words are tried."""
    counts = written(counts, "toxicity_words")
    share = n_known / (n_known + n_other)
    both = F.col("a") + F.col("b")
    surprise = 2 * (F.col("a") * F.log(F.col("a") / (both * share)) + F.when(F.col("b") > 0, F.col("b") * F.log(F.col("b") / (both * (1 - share)))).otherwise(0))
    over = counts.filter((F.col("a") > both * share) & (surprise > 2 * math.log(1 + counts.count())))
    return [bytes(r["word"]) for r in over.orderBy(surprise.desc(), "word").limit(MAX_WORDS).collect()]


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on ``docs(doc_id, text)`` and the confirmed cases of ``labels(doc_id, toxic)`` outside the held-out fold.

    The class prior is the toxic share of the labelled training rows. Without a
    confirmed case the model scores every text near zero.
    """
    prior = labels.filter(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull()).agg(F.avg("toxic")).first()[0]
    sample = _sampled_words(docs, labels)
    sizes = {r["known"]: r["n"] for r in sample.groupBy("known").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not prior or not sizes.get(True) or not sizes.get(False):
        return ToxicityModel({}, -30.0)
    single = sample.select("known", F.xxhash64("words").alias("text_id"), F.explode("words").alias("word"))
    counts = single.groupBy("word").agg(F.count_if("known").alias("a"), F.count_if(~F.col("known")).alias("b"))
    words = _telling_words(counts, sizes[True], sizes[False])
    places = docs.sparkSession.createDataFrame([(bytearray(w), i) for i, w in enumerate(words)], "word binary, place int")
    found = single.join(F.broadcast(places), "word").groupBy("known", "text_id").agg(F.sort_array(F.collect_list("place")).alias("places"))  # at most MAX_WORDS places
    x = {known: np.zeros((n, len(words)), np.float32) for known, n in sizes.items()}  # texts without any of the words stay zero
    rows = sorted(found.collect(), key=lambda r: r["text_id"])
    for known in x:
        for i, places_of in enumerate(r["places"] for r in rows if r["known"] == known):
            x[known][i, places_of] = 1
    weights, bias = fit_pu(x[True], x[False], prior)
    return ToxicityModel(dict(zip(words, weights.tolist())), bias)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The score of a text column, from 0 to 1."""

    @F.arrow_udf("double")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t) for t in text_bytes(texts)], pa.float64())

    return of(text)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``; null and empty texts are scored like texts without known words."""
    scored = docs.select("doc_id", toxicity(F.col("text"), train_toxicity(docs, labels)).alias("score"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows that score 0.5 or more; all columns stay as they are."""
    return docs.filter(toxicity(docs["text"], train_toxicity(docs, labels)) < 0.5)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document."""
    return score_documents(read_columns(spark, root, "documents", "doc_id", "text"), read_columns(spark, root, "labels", "doc_id", "toxic"))
