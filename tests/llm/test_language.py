import numpy as np

from tessera.llm import language


def test_learns_and_rejects(spark):
    rng = np.random.default_rng(4)
    parts = {"aa": ["tion", "ing", "the", "ou"], "bb": ["ung", "sch", "der", "ein"]}
    rows = [(i, " ".join("".join(rng.choice(parts[k], 2)) for _ in range(rng.integers(3, 40))), k)
            for i in range(60) for k in parts]
    docs = spark.createDataFrame([*rows, (1, None, "aa"), (2, "", "bb"), (3, "12 ?!", "aa"), (4, "tiontion", None)],
                                 "doc_id long, text string, lang string")
    model = language.fit(*language.labelled_sample(docs, "text", "lang"))
    assert model.languages == ["aa", "bb"]
    found = docs.select("text", "lang", language.predictor(model)("text").alias("p")).collect()
    for r in found[:-4]:
        assert r.p.lang_pred == r.lang and r.p.accepted and 0.5 < r.p.score <= 1
    assert [(r.p.lang_pred, r.p.score, r.p.accepted) for r in found[-4:-1]] == [("und", 0.0, False)] * 3
    assert language.keep_identified(spark, docs, "").columns == docs.columns


def test_copies_do_not_crowd_out_a_language(spark):
    copies = spark.range(20_000).selectExpr("'the same words again' AS text", "'aa' AS lang")
    others = spark.range(30).selectExpr("concat('andere Wörter ', id) AS text", "if(id < 5, 'aa', 'bb') AS lang")
    counts, languages = language.labelled_sample(copies.union(others), "text", "lang", per_language=10)
    assert languages == ["aa"] * 6 + ["bb"] * 10 and len(counts) == 16


def test_one_unsure_text_does_not_end_rejection():
    rng = np.random.default_rng(1)
    wanted = np.arange(200) % 4
    counts = np.zeros((200, language.BUCKETS), np.float32)
    counts[np.arange(200), wanted] = 1
    counts[0, :4] = [0.26, 0.25, 0.25, 0.24]
    scores = np.zeros((language.BUCKETS, 4), np.float32)
    scores[:4] = np.eye(4) * 20 + rng.normal(0, 0.01, (4, 4))
    model = language.LanguageModel(["a", "b", "c", "d"], scores, np.zeros(4, np.float32))
    assert language.calibrate(model, counts, wanted).threshold > 0.4


def test_held_out_rows_and_empty_table(spark, sf_dir):
    found = language.document_languages(spark, sf_dir)
    known = language.documents(spark, sf_dir).select("doc_id", "lang")
    held = found.join(known, "doc_id").where("held_out AND lang IS NOT NULL AND lang_pred != 'und'")
    right = held.selectExpr("avg(CAST(lang = lang_pred AS INT)) AS r").first().r
    assert right > 0.95
    empty = language.documents(spark, sf_dir).limit(0)
    assert language.keep_identified(spark, empty, sf_dir).count() == 0


def test_without_labels_everything_is_unknown(spark):
    docs = spark.createDataFrame([("abc", None)], "text string, lang string")
    model = language.fit(*language.labelled_sample(docs, "text", "lang"))
    assert docs.select(language.predictor(model)("text").alias("p")).first().p.lang_pred == "und"


def test_whole_text_counts():
    text = "ab " * 500_000
    letters = len(text) + 1  # a space before the first word and after the last
    assert language.subword_counts(text).sum(dtype=float) == (letters - 1) + (letters - 2) + (letters - 3)
