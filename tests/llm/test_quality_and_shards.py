import random
from collections import Counter

from pyspark.sql import functions as F

from tessera.llm import common, hash_tree
from tessera.llm import quality_rules as q


def repeated_by_hand(words):
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    return len({i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(8)})


def test_repeated_words():
    rng = random.Random(1)
    for _ in range(200):
        words = [rng.choice([b"a", b"b"]) for _ in range(rng.randrange(40))]
        assert q.repeated_words(words) == repeated_by_hand(words)


def test_measures():
    assert q.measure_text("é # a|b\n\n x \nc\n x \n\x0b\n") == (6, 8, 2, 1, 0)
    assert q.measure_text("") == (0, 0, 0, 0, 0)


def test_hosts_that_mostly_fail_lose_their_good_documents(spark):
    good = " ".join(f"word{i}" for i in range(40))
    rows = ([("bad", "short")] * 60 + [("bad", good)] * 3 + [("fine", good)] * 200 + [("fine", "short")]
            + [("new", good), (None, good), (None, None), ("fine", "")])
    docs = spark.createDataFrame([(i, t, h, "clash") for i, (h, t) in enumerate(rows)],
                                 "doc_id long, text string, source string, _measures string")
    kept = q.keep_good(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter(r.source for r in kept.collect()) == {"fine": 200, "new": 1, None: 1}
    assert q.keep_good(spark, docs.limit(0), "").count() == 0


def test_growth_moves_rows_only_where_weights_change(spark):
    tree = hash_tree.EIGHT_SHARDS
    heavier = [*tree[:7], hash_tree.Shard(7, "region1", "rack3", 3.0)]
    grown = hash_tree.with_new_region(tree)
    rows = spark.range(20_000).select(*(hash_tree.shard_of(F.col("id"), t).alias(n) for n, t in
                                        (("before", tree), ("after", grown), ("heavy", heavier)))).collect()
    assert {r.after for r in rows if r.after != r.before} == {8}
    assert all(abs(n - 2500) < 250 for n in Counter(r.before for r in rows).values())
    assert all(r.heavy >= 4 for r in rows if r.heavy != r.before)
    assert not any(r.before >= 4 > r.heavy for r in rows)
    assert abs(Counter(r.heavy for r in rows)[7] - 6000) < 400


def test_numbers_have_no_gaps(spark):
    df = spark.createDataFrame([("a", i % 5) for i in range(1000)] + [("b", 1), (None, 2), (None, 2)], "k string, v long")
    found = common.number_within(df.where("k is not null"), ["k"], "n").collect()
    assert sorted(r.n for r in found if r.k == "a") == [*range(1000)]
    assert [r.n for r in found if r.k == "b"] == [0]


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501)], "a long, b long")
    found = {r.node: r.component for r in common.connected_components(edges, "a", "b").collect()}
    assert found == {**{i: 0 for i in range(1, 201)}, 501: 500}
