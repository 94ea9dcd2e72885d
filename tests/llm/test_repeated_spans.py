import random

from pyspark.sql import functions as F

from tessera.llm import repeated_spans as r


def kept_by_hand(rows):
    """The words of each row that no window shared with a smaller id covers."""
    least, texts = {}, [(i, (t or "").encode().split()) for i, t in rows]
    for i, words in texts:
        for k in range(len(words) - 49):
            if i is not None:
                window = tuple(words[k:k + 50])
                least[window] = min(i, least.get(window, i))
    kept = []
    for i, words in texts:
        gone = {k + j for k in range(len(words) - 49) if i is not None and least[tuple(words[k:k + 50])] < i
                for j in range(50)}
        kept.append([w for k, w in enumerate(words) if k not in gone])
    return kept


def made_rows(rng, n=150):
    passages = [[rng.choice("abcdefghijklmnop") * rng.randrange(1, 4) for _ in range(rng.randrange(20, 200))] for _ in range(12)]
    rows = []
    for i in range(n):
        words = []
        for _ in range(rng.randrange(5)):
            passage = rng.choice(passages[:1 + i % 12])
            cut = rng.randrange(len(passage)) if rng.random() < 0.5 else 0
            words += passage[cut:] + [rng.choice("xyz") for _ in range(rng.randrange(8))]
            if rng.random() < 0.3 and words:
                words[rng.randrange(len(words))] = "changed"
        rows.append((i, rng.choice([" ", "\n", " \t"]).join(words)))
    rng.shuffle(rows)
    return rows


def test_kept_words_equal_brute_force(spark):
    for seed in (1, 2, 3):
        rows = made_rows(random.Random(seed))
        same, loop = "one two " * 60, "é " * 5000
        rows += [(-5, same), (900, same), (901, same + "three"), (902, loop), (903, loop[:200]), (904, None), (905, ""),
                 (906, "\x0b"), (None, same), (None, None), (900, same), rows[0]]
        docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, _repeated string")
        found = r.remove_repeats(docs.repartition(5)).select("doc_id", "text", "_repeated", "deduplicated.*").collect()
        expected = sorted((repr(i), " ".join(w.decode() for w in words), len((t or "").encode().split()))
                          for (i, t), words in zip(rows, kept_by_hand(rows)))
        assert sorted((repr(x.doc_id), x.text, x.n_words) for x in found) == expected
        assert all(x.n_removed == sum(s.length for s in x.removed) == x.n_words - len(x.text.encode().split()) for x in found)
    assert r.remove_repeats(docs.limit(0)).count() == 0


def test_every_document_is_compared(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").where(F.col("doc_id") % 3 == 0)
    rows = [(x.doc_id, x.text) for x in docs.select("doc_id", "text").collect()]
    found = {x.doc_id: x.text for x in r.remove_repeats(docs).collect()}
    assert found == {i: b" ".join(words).decode() for (i, _), words in zip(rows, kept_by_hand(rows))}
