"""The quality score on texts made up for the tests."""

import random

import numpy as np

from fhirline.llm import byte_filters, quality


def sentences(seed, n, mark=""):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) + mark for _ in range(n))


def test_answers_equal_a_plain_convolution_at_any_length():
    net = byte_filters.Network.start(3, 0.2)
    texts = [b"", b"a", b"abcd", sentences(1, 40).encode(), sentences(2, 3000).encode(), "é日本".encode() * 9]
    for text, got in zip(texts, byte_filters.score(net, texts, strip=256)):
        padded = text + bytes(byte_filters.CHUNK)
        starts = range(0, max(len(text), 1), byte_filters.STEP)
        chunks = [net.letters[list(padded[i:i + byte_filters.CHUNK])].reshape(-1) @ net.filters + net.bias for i in starts]
        best = np.maximum(np.max(chunks, axis=0), 0)
        assert abs(got - 1 / (1 + np.exp(-(best @ net.weights + net.offset[0])))) < 1e-4


def test_gradients_equal_differences():
    rng, labels = np.random.default_rng(4), np.array([1.0, 0.0])
    texts = [sentences(3, 9).encode(), sentences(4, 5, "%").encode()]
    net = byte_filters.Network(*(a.astype(np.float64) for a in byte_filters.Network.start(4, 0.1).arrays()))

    def loss():
        p = byte_filters.score(net, texts)
        best = np.stack([byte_filters.strongest_answers(net, t) for t in texts])
        p = 1 / (1 + np.exp(-(np.maximum(best.astype(np.float64), 0) @ net.weights + net.offset)))
        return -(labels * np.log(p) + (1 - labels) * np.log(1 - p)).mean()

    for array, gradient in zip(net.arrays(), byte_filters._gradients(net, texts, labels)):
        direction = rng.normal(size=array.shape)
        ahead, behind = [], []
        for step, losses in ((1e-4, ahead), (-2e-4, behind)):
            array += step * direction
            losses.append(loss())
        array += 1e-4 * direction
        assert abs((ahead[0] - behind[0]) / 2e-4 - (gradient * direction).sum()) < 2e-2


def test_junk_anywhere_in_a_text_is_told_from_prose(spark):
    rows = []
    for i in range(400):
        good = i % 2
        text = sentences(i, 60) if good else sentences(i, 50) + " " + sentences(i, 10, "%%")
        rows.append((i, text, good, "x"))
    rows += [(900, None, None, "x"), (901, "", 1, "x"), (902, sentences(5, 20000), 1, "x"), (902, sentences(5, 20000), 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int, score string").repartition(3)
    net = quality.fit(docs, docs.where("doc_id < 300 or doc_id >= 900"))
    got = {r.doc_id: r.score for r in quality.score_texts(docs, net, ["doc_id"]).collect()}
    right = [(got[i] >= 0.5) == (i % 2 == 1) for i in range(300, 400)]
    assert np.mean(right) > 0.95 and got[900] == got[901] and all(0 <= s <= 1 for s in got.values())
    assert quality.score_texts(docs.limit(0), net, ["doc_id"]).count() == 0


def test_without_labels_every_text_gets_a_score(spark):
    docs = spark.createDataFrame([(1, "words", None)], "doc_id long, text string, quality int")
    assert 0 <= quality.score_texts(docs, quality.fit(docs, docs), ["doc_id"]).first().score <= 1
