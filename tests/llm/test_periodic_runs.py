import hashlib
import random
from fractions import Fraction

from tessera.llm import periodic_runs as p


def runs_by_hand(words):
    """Every maximal stretch with its smallest period, found by trying all periods."""
    n, found = len(words), {}
    for q in range(1, n // 3 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(24, 3 * q):
                found.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted((s, length, q) for (s, length), q in found.items())


def made_text(rng):
    words = []
    for _ in range(rng.randrange(6)):
        words += [rng.choice("abcdefgh") for _ in range(rng.randrange(30))]
        words += [rng.choice("abc") for _ in range(rng.randrange(1, 13))] * rng.randrange(12)
        words += words[-rng.randrange(1, 60):] * rng.randrange(4)
    return words


def test_runs_equal_brute_force():
    rng = random.Random(4)
    texts = [made_text(rng) for _ in range(400)] + [[], ["a"] * 23, ["a"] * 24, ["a"] * 700, ["a", "b"] * 12]
    assert p.find_runs([[w.encode() for w in t] for t in texts]) == [runs_by_hand(t) for t in texts]


def test_report(spark):
    rng = random.Random(5)
    texts = [" ".join(made_text(rng)) for _ in range(40)] + [None, "", " \n\t", "é\x0bé " * 30, "x " * 300_000]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(0, texts[0], "clash"), (None, "y " * 40, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _periodic string")
    found = p.run_report(docs).collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: r for r in found}
    for i, text in enumerate(texts[:-1]):
        words = (text or "").encode().split()
        runs, r = runs_by_hand(words), by_id[i]
        dropped = {k for s, n, q in runs for k in range(s + q, s + n)}
        kept = b" ".join(w for k, w in enumerate(words) if k not in dropped)
        best = min(runs, key=lambda x: (-Fraction(x[1], x[2]), x[0], x[2]), default=(None,) * 3)
        assert (r.n_runs, r.start, r.length, r.period, r.n_words) == (len(runs), *best, len(words))
        assert r.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert r.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{q}\n" for s, n, q in runs).encode()).hexdigest()
        assert r.collapsed_sha256 == hashlib.sha256(kept).hexdigest()
    assert (by_id[len(texts) - 1].length, by_id[None].length) == (300_000, 40)
    assert p.run_report(docs.limit(0)).count() == 0
