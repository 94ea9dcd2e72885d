import os
import random

import pytest
from tokenizers import Tokenizer

from tessera.llm import word_pairs


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], word_pairs.VOCABULARY_FILE))


@pytest.fixture(scope="module")
def pairs():
    return word_pairs.load(None)


def ids(pairs, text):
    return word_pairs.np.frombuffer(pairs.encode([text])[0], word_pairs.np.int32).tolist()


ODD = ["", " ", "a", "It's 42% DONE, isn't it?\n\n", "ΟΔΥΣΣΕΥΣ Σ", "é É İ ß ǅ", " x y\u0085z",
       "a\x1cb\x1fc\x00d\x7f", "x<|endoftext|>y <|startoftext|>", "日本語 テスト 한국어", "👩‍👩‍👧 ½ ² ٣", "'S'LL'd'", "a" * 5000, "ab" * 3001,
       "ẛ̣ ﬁ Å"]


def test_same_as_the_library(pairs, library):
    rng = random.Random(5)
    letters = "aabcdeést  \n'́ΣσÉ1<|>٣ _-.,"
    texts = ODD + ["".join(rng.choices(letters, k=rng.randrange(60))) for _ in range(500)]
    for text in texts:
        expected = library.encode(text, add_special_tokens=False).ids
        assert ids(pairs, text) == expected, repr(text)
        assert pairs.decode(expected) == library.decode(expected, skip_special_tokens=False)


def test_columns(spark, library):
    rows = [(1, "Hello World"), (1, "Hello World"), (2, None), (3, "")]
    df = spark.createDataFrame(rows, "ids long, text string")
    out = df.select(word_pairs.encoder()("text").alias("t")).select("t", word_pairs.decoder()("t").alias("d")).collect()
    expected = library.encode("Hello World", add_special_tokens=False)
    assert [r.t for r in out] == [expected.ids, expected.ids, [], []]
    assert out[0].d == "hello</w> world</w>" and out[2].d == ""
    assert df.limit(0).select(word_pairs.encoder()("text")).count() == 0
