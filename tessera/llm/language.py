"""Language identification by averaged subword embeddings.

The hashed byte n-grams of a text's words each have an embedding; their
average feeds a linear softmax. Embeddings and weights are trained together
by stochastic gradient descent on a bounded sample of labelled documents.
Probabilities are calibrated on documents that training did not see, and a
prediction less sure than those show to be safe is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, DoubleType, StringType, StructField, StructType
from pyspark.sql.window import Window

from tessera.llm.common import checksum_bucket, corpus_job, documents, free_name, small_batches

#: Buckets that byte n-grams are hashed into.
BUCKETS = 1 << 12
GRAMS = (2, 3, 4)
DIMENSIONS = 16
#: Labelled documents per language that the model is fitted on, at most.
SAMPLE = 400
#: Share of right predictions that may score too low to count when the rejection threshold is set.
UNSURE = 0.02
UNKNOWN = "und"
PREDICTION = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType()),
                         StructField("accepted", BooleanType())])

#: ASCII that is no letter parts words.
_LETTERS = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))
_FACTORS = [np.uint32(f) for f in (2654435761, 2246822519, 3266489917, 668265263)]


def subword_counts(text: str) -> np.ndarray:
    """How often the n-grams of a whole text fall into each bucket."""
    data = b" " + b" ".join(text.lower().encode().translate(_LETTERS).split()) + b" "
    counts = np.zeros(BUCKETS, np.float32)
    for start in range(0, len(data), 1 << 20):
        codes = np.frombuffer(data[start:start + (1 << 20) + max(GRAMS) - 1], np.uint8).astype(np.uint32)
        own = min(len(codes), 1 << 20)
        for n in GRAMS:
            grams = min(own, len(codes) - n + 1)
            if grams > 0:
                mixed = sum(codes[i:i + grams] * _FACTORS[i] for i in range(n))
                mixed ^= mixed >> np.uint32(15)
                counts += np.bincount((mixed * _FACTORS[n - 2]) >> np.uint32(20), minlength=BUCKETS)
    return counts


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


@dataclass
class LanguageModel:
    """Languages, the score every bucket gives each of them, and the least sure prediction to accept."""
    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    threshold: float = 0.0

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        """One row of probabilities per row of bucket counts."""
        means = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        return softmax(means @ self.scores + self.bias)


def fit(counts: np.ndarray, labels: list[str], epochs: int = 60, rate: float = 2.0, seed: int = 7) -> LanguageModel:
    """Train on rows of bucket counts; every fifth row calibrates and is not trained on."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([UNKNOWN], np.zeros((BUCKETS, 1), np.float32), np.zeros(1, np.float32))
    wanted = np.array([languages.index(x) for x in labels])
    rng = np.random.default_rng(seed)
    means = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    # Common n-grams would drown the rest; this scale is folded into the scores below.
    scale = 1 / np.sqrt(means.mean(axis=0) + 1e-5)
    means = (means * scale).astype(np.float32)
    order = rng.permutation(len(labels))
    held = order[::5] if len(labels) >= 5 * len(languages) else order[:0]
    train = np.setdiff1d(order, held)
    embeddings = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights = rng.normal(0, 0.1, (DIMENSIONS, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for batch in np.array_split(rng.permutation(train), max(1, len(train) // 16)):
            x = means[batch]
            hidden = x @ embeddings
            error = softmax(hidden @ weights + bias)
            error[np.arange(len(batch)), wanted[batch]] -= 1
            error /= len(batch)
            back = error @ weights.T
            weights -= step * hidden.T @ error
            bias -= step * error.sum(axis=0)
            embeddings -= step * x.T @ back
    model = LanguageModel(languages, scale[:, None] * (embeddings @ weights), bias)
    return calibrate(model, counts[held], wanted[held]) if len(held) else model


def calibrate(model: LanguageModel, counts: np.ndarray, wanted: np.ndarray) -> LanguageModel:
    """Choose the temperature that fits held-back documents best, and the rejection threshold.

    The threshold lies at half the score that all but ``UNSURE`` of the right
    predictions there reach, and never above one half, so that only texts unlike
    any language learned are rejected and no single text decides it.
    """
    def loss(temperature: float) -> float:
        tempered = LanguageModel(model.languages, model.scores / temperature, model.bias / temperature)
        return -np.log(tempered.probabilities(counts)[np.arange(len(wanted)), wanted] + 1e-12).mean()

    best = min(np.geomspace(0.25, 8, 31), key=loss)
    fitted = LanguageModel(model.languages, (model.scores / best).astype(np.float32), model.bias / best)
    chances = fitted.probabilities(counts)
    right = chances.max(axis=1)[chances.argmax(axis=1) == wanted]
    fitted.threshold = min(0.5, float(np.quantile(right, UNSURE)) / 2) if len(right) else 0.0
    return fitted


def labelled_sample(docs: DataFrame, text: str, lang: str, per_language: int = SAMPLE) -> tuple[np.ndarray, list[str]]:
    """Bucket counts and labels of up to ``per_language`` distinct texts of each language, picked by hash.

    Hashes are ranked first and only the texts picked are fetched, so copies of
    one text, however many, take one place.
    """
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([subword_counts(t.as_py()).tobytes() for t in texts], pa.binary())

    usable = docs.where(F.col(text).rlike(r"\p{L}") & F.col(lang).isNotNull())
    hashed = usable.select(text, lang, F.xxhash64(text).alias("_draw"))
    picked = (hashed.select(lang, "_draw").distinct()
              .withColumn("_rank", F.row_number().over(Window.partitionBy(lang).orderBy("_draw")))
              .where(F.col("_rank") <= per_language).drop("_rank"))
    # A few hundred hashes a language at most, so they go to the texts and not the other way round.
    texts = hashed.join(F.broadcast(picked), [lang, "_draw"]).groupBy(lang, "_draw").agg(F.min(text).alias(text))
    rows = texts.orderBy(lang, "_draw").select(lang, F.arrow_udf(count, BinaryType())(text)).collect()
    counts = np.frombuffer(b"".join(bytes(r[1]) for r in rows), np.float32).reshape(-1, BUCKETS)
    return counts, [r[0] for r in rows]


def predictor(model: LanguageModel):
    """A column function from text to ``lang_pred``, ``score`` and ``accepted``.

    Null texts and texts without a letter are ``und`` with score 0, not accepted.
    """
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = [t.as_py() or "" for t in batch]
            counts = np.array([subword_counts(t) for t in texts], np.float32).reshape(-1, BUCKETS)
            chances = model.probabilities(counts)
            known = [has_letter(t) for t in texts]
            best = chances.argmax(axis=1)
            score = [float(c[b]) if k else 0.0 for c, b, k in zip(chances, best, known)]
            yield pa.StructArray.from_arrays([
                pa.array([model.languages[b] if k else UNKNOWN for b, k in zip(best, known)], pa.string()),
                pa.array(score, pa.float64()),
                pa.array([k and s >= model.threshold for s, k in zip(score, known)], pa.bool_())],
                names=PREDICTION.names)

    return F.arrow_udf(predict, PREDICTION)


def keep_identified(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pipeline stage: only documents whose language the model accepts."""
    small_batches(spark)
    model = fit(*labelled_sample(docs.select("text", "lang"), "text", "lang"))
    name = free_name(docs, "_language")
    return docs.withColumn(name, predictor(model)("text")).where(F.col(name)["accepted"]).drop(name)


@corpus_job
def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter of them is held out from training."""
    docs = documents(spark, base_dir).select("doc_id", "text", "lang").withColumn(
        "held_out", checksum_bucket("doc_id", 4) == 2)
    model = fit(*labelled_sample(docs.where(~F.col("held_out")), "text", "lang"))
    return docs.select("doc_id", "held_out", predictor(model)("text").alias("p")).select("doc_id", "held_out", "p.*")
