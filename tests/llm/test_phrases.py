import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tessera.llm import phrases as p


def phrases_by_hand(rows, least, top):
    """The ranked phrases of each language, from plain counts of all word sequences."""
    counts, totals = {}, Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lower):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            counts.setdefault(lang, Counter()).update(
                tuple(words[i:i + m]) for m in range(1, 6) for i in range(len(words) - m + 1))
    found = []
    for lang, f in counts.items():
        chosen = {w: a for w, a in f.items() if a >= least and len(w) > 1}
        inside = {w[i:i + m] for w, a in chosen.items() for m in range(2, len(w)) for i in range(len(w) - m + 1)
                  if a >= f[w[i:i + m]]}
        rows = []
        for w, a in chosen.items():
            if w not in inside:
                score, k = min((1000 * a * totals[lang] // (f[w[:k]] * f[w[k:]]), k) for k in range(1, len(w)))
                rows.append((-score, -a, " ".join(w).encode(), f[w[:k]], f[w[k:]]))
        found += [(lang, rank, w.decode(), -a, left, right, totals[lang], -s)
                  for rank, (s, a, w, left, right) in enumerate(sorted(rows)[:top], 1)]
    return sorted(found)


def test_phrases_equal_plain_counts(spark):
    rng = random.Random(3)
    fixed = ["New York", "on the other hand", "É b c d e f", "a a a a a", "x"]
    rows = []
    for _ in range(400):
        words = [rng.choice([*fixed, *"abcdefghijk", "rare%d" % rng.randrange(500)]) + rng.choice(["", "", "", ",", "\t", "\x0b", "  "])
                 for _ in range(rng.randrange(60))]
        rows.append((" ".join(words), rng.choice(["en", "fr", None, "und", ""])))
    rows += [(None, "en"), ("", None), (" \t.", "de"), ("\x00 \x00 " * 50, "nul"), rows[0]]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, words int").repartition(7)
    for least, top in ((10, 30), (2, 2000)):
        assert sorted(map(tuple, p.collocations(docs, least, top).collect())) == phrases_by_hand(rows, least, top)
    assert p.collocations(docs.limit(0)).count() == 0


def test_lift_is_exact_beyond_64_bits(spark):
    a, n, left, right = 8_999_999_999_999, 26_000_000_000_000_003, 9_000_000_000_001, 9_100_000_000_007
    got = spark.range(1).select(p.lift(*(F.lit(x) for x in (a, n, left, right)))).first()[0]
    assert got == 1000 * a * n // (left * right)


def test_given_documents(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    rows = [(r.text, r.lang) for r in docs.select("text", "lang").collect()]
    assert sorted(map(tuple, p.collocations(docs).collect())) == phrases_by_hand(rows, 100, 2000)
