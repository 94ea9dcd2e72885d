"""Quality rules per document and per host.

Every document is measured over its whole text and held against a few plain
rules. A host's share of failing documents is estimated for each rule; hosts
with few documents borrow strength from all others through a beta prior
fitted to the corpus. Documents of a host that mostly fails a rule are
rejected with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tessera.llm.common import corpus_job, documents, free_name, small_batches, stored

#: White space that separates words.
SPACES = " \t\n\x0b\x0c\r"
#: Characters that mark markup, code or tables rather than prose.
SYMBOLS = "#*$%&|<>"
#: Words in a window whose repetition counts as repeated text.
WINDOW = 8
#: A host is rejected when its estimated failing share of any rule exceeds this.
HOST_LIMIT = 0.7
#: The prior is worth at most this many documents.
PRIOR_LIMIT = 1000.0

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_MIX = np.random.default_rng(8).integers(1, 2**63, WINDOW, dtype=np.uint64) | np.uint64(1)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of eight words found at least twice."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = codes[:n] * _MIX[0]
    for i in range(1, WINDOW):
        windows += codes[i:i + n] * _MIX[i]
    ordered = np.sort(windows)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    steps = np.zeros(len(words) + 1, np.int64)
    found = np.flatnonzero(np.isin(windows, again))
    steps[found] += 1
    steps[found + WINDOW] -= 1
    return int(np.count_nonzero(np.cumsum(steps)))


def measure_text(text: str) -> tuple[int, int, int, int, int]:
    """The five measures of one text, in the order of ``MEASURES``."""
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return (len(words),
            len(text) - sum(map(text.count, SPACES)),
            sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)),
            repeated_words(words))


@F.arrow_udf(StructType([StructField(m, LongType()) for m in MEASURES]))
def text_measures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        rows = [measure_text(t.as_py() or "") for t in texts]
        columns = zip(*rows) if rows else [[]] * len(MEASURES)
        yield pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names=MEASURES)


def rules(m: str) -> dict[str, Column]:
    """The rules over a struct column ``m`` of measures; true means failed."""
    n, chars = F.col(f"{m}.n_words"), F.col(f"{m}.word_chars")
    return {
        "base": (n < 20) | (100 * F.col(f"{m}.n_repeat_words") > 30 * n),
        "symbols": 5 * F.col(f"{m}.n_symbols") > n,
        "lines": 10 * F.col(f"{m}.n_dup_lines") > n,
        "word_length": (chars < 2 * n) | (chars > 15 * n),
    }


def host_verdicts(measured: DataFrame, host: str, m: str, limit: float = HOST_LIMIT) -> DataFrame:
    """``host``, ``n_docs``, a shrunk failing rate per rule, and ``host_ok``.

    For each rule the hosts' rates get a beta prior whose mean is the corpus
    rate and whose weight comes from how much rates differ between hosts
    beyond sampling noise (method of moments). Rows without a host belong to
    no host.
    """
    names = list(rules(m))
    hosts = (measured.where(F.col(host).isNotNull())
             .groupBy(F.col(host).alias("host"))
             .agg(F.count("*").alias("n_docs"),
                  *(F.sum(failed.cast("long")).alias(r) for r, failed in rules(m).items())))
    hosts = stored(hosts, "host-failures")
    n = F.col("n_docs")
    totals = hosts.agg(F.sum(n).alias("n"), F.count("*").alias("hosts"),
                       *(F.sum(r).alias(r) for r in names),
                       *(F.sum(F.col(r) * F.col(r) / n).alias(f"{r}_squares") for r in names)).first()
    rates = {}
    for r in names:
        total = totals["n"] or 1
        mean = (totals[r] or 0) / total
        spread = mean * (1 - mean)
        # Weighted variance of the host rates, less what sampling alone gives.
        between = (totals[f"{r}_squares"] or 0) / total - mean**2 - spread * totals["hosts"] / total
        weight = min(PRIOR_LIMIT, max(1.0, spread / between - 1)) if between > 0 else PRIOR_LIMIT
        rates[r] = (F.col(r) + F.lit(mean * weight)) / (n + F.lit(weight))
    return hosts.select("host", "n_docs", *(rate.alias(f"{r}_rate") for r, rate in rates.items()),
                        (F.greatest(*rates.values(), F.lit(0.0)) <= limit).alias("host_ok"))


def judge(measured: DataFrame, m: str, host: str = "source", limit: float = HOST_LIMIT,
          name: str = "quality") -> DataFrame:
    """``measured`` with a struct column ``name`` in place of its measures ``m``:
    the measures, ``base_failed``, the host's ``host_rate`` of basic failures,
    and ``kept``.

    Null and empty texts have no words and fail. Repeated rows are judged
    alike and each counts for its host. A row without a host is judged by its
    own text only. Verdicts are one small stored row per host, so the join
    broadcasts them only if their size is under Spark's threshold.
    """
    key = free_name(measured, "_host_key")
    verdicts = stored(host_verdicts(measured, host, m, limit), "host-verdicts")
    judged = measured.join(
        verdicts.select(F.col("host").alias(key), F.struct("base_rate", "host_ok").alias(f"{key}_verdict")),
        F.col(host) == F.col(key), "left")
    failed, verdict = rules(m)["base"], F.col(f"{key}_verdict")
    return judged.select(*(c for c in measured.columns if c not in (m, name)), F.struct(
        *(F.col(f"{m}.{x}").alias(x) for x in MEASURES),
        failed.alias("base_failed"),
        verdict["base_rate"].alias("host_rate"),
        (~failed & F.coalesce(verdict["host_ok"], F.lit(True))).alias("kept")).alias(name))


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pipeline stage: only documents that pass their own and their host's rules.

    The texts are measured twice, once for the hosts and once for the result,
    which costs less than storing them beside their measures.
    """
    small_batches(spark)
    m, name = free_name(docs, "_measures"), free_name(docs, "_quality")
    judged = judge(docs.withColumn(m, text_measures(F.col("text"))), m, name=name)
    return judged.where(F.col(name)["kept"]).drop(name)


@corpus_job
def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    measured = documents(spark, base_dir).select("doc_id", "source", text_measures("text").alias("m"))
    return judge(stored(measured, "measures"), "m").select("doc_id", "quality.*")
