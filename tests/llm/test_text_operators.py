"""The text operators on small rows made up for the tests, odd ones included."""

import random

import numpy as np
import pyarrow as pa
import pytest

from fhirline.llm import (
    decontamination,
    exact_dedup,
    language_id,
    language_model,
    mixing,
    near_dedup,
    pieces,
    token_counts,
    token_files,
    url_filter,
    web_archives,
)
from fhirline.llm.bloom import may_be_among
from fhirline.llm.elias_fano import EliasFano
from fhirline.llm.shared import new_folder

SCHEMA = "doc_id long, text string, lang string, source string, kept string, label string"


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    long = prose(1, 300)
    texts = [long, long.upper() + "!", long.replace(" ", "  ", 5), long + " one more", prose(2, 300), prose(2, 300),
             "", None, " \n", "short", "short", "%%% 12", prose(3, 4000), "x" * 5000, "日本語 é <|endoftext|>."]
    rows = [(i, t, "en" if i % 2 else "fr", None if i == 4 else f"s{i % 3}", "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates_keep_the_largest_id(docs, no_docs):
    for bits in (exact_dedup.FILTER_BITS, 1 << 13):  # a filter that is far too small changes nothing
        got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in exact_dedup.exact_duplicates(docs, filter_bits=bits).collect()}
        assert got[4] == (5, 2, False) and got[5] == (5, 2, True)
        assert got[6] == (7, 2, False) and got[7] == (7, 2, True)  # empty and null
        assert got[9] == (10, 2, False) and got[0] == (0, 1, True) and len(got) == 15
    assert exact_dedup.exact_duplicates(no_docs).count() == 0


def test_near_duplicates_link_small_changes_only(docs):
    got = {r["doc_id"]: r["class_id"] for r in near_dedup.near_duplicates(docs).collect()}
    assert got == {i: {1: 0, 2: 0, 3: 0, 5: 4, 10: 9}.get(i, i) for i in range(15)}


def test_near_duplicates_link_chains_within_a_large_group(spark):
    # Each text differs from the one before in 5 of 200 words, so only neighbours in the chain are alike.
    words, rows = prose(8, 200).split(), []
    for i in range(40):
        rows.append((i, " ".join(words)))
        words[5 * i:5 * i + 5] = prose(100 + i, 5).split()
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["class_id"] for r in got} == {0} and len(got) == 40


def test_near_duplicates_link_every_pair_among_texts_with_a_common_passage(spark):
    # Any two texts are 0.79 alike; 2i and 2i + 1 share eight more words, which makes them 0.85 alike.
    passage = prose(20, 181)
    rows = [(i, f"{passage} {prose(1000 + i // 2, 8)} {prose(2000 + i, 15)}") for i in range(80)]
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["class_id"] for r in got} == {i: i - i % 2 for i in range(80)}


def test_a_bloom_filter_passes_every_key(spark):
    keys, rows = spark.range(0, 1000, 7), spark.range(1000).withColumnRenamed("id", "doc_id")
    for bits in (1 << 13, 1 << 20):
        passed = {r["doc_id"] for r in rows.where(may_be_among(keys, "doc_id", bits)).collect()}
        assert set(range(0, 1000, 7)) <= passed and len(passed) < 300


def test_samples_agree_as_often_as_weighted_sets_overlap():
    rng = np.random.default_rng(3)
    agreed, expected = [], []
    for _ in range(40):
        keys = rng.integers(1, 2**63, 120).astype(np.uint64)
        a, b = rng.uniform(1, 5, 120), rng.uniform(1, 5, 120)
        agreed.append((near_dedup.samples(keys, a) == near_dedup.samples(keys, b)).mean())
        expected.append(np.minimum(a, b).sum() / np.maximum(a, b).sum())
    assert abs(np.mean(agreed) - np.mean(expected)) < 0.04


def test_benchmark_items_are_found_with_small_changes(spark):
    item, other = prose(7, 60), prose(8, 30)
    changed = item.split()
    changed[30] = "changed"
    rows = [(1, f"{prose(9, 90)} {item.upper()}, {prose(10, 50)}"), (2, prose(9, 90) + " " + " ".join(changed)), (3, prose(11, 500)),
            (4, None), (5, ""), (6, other), (7, " ".join(item.split()[:20]))]
    found = decontamination.find_items(spark.createDataFrame(rows, "doc_id long, text string"),
                                       spark.createDataFrame([(0, item), (1, other), (2, None), (3, "")], "item_id long, text string"))
    got = {(r["doc_id"], r["item_id"]): r for r in found.collect()}
    assert set(got) == {(1, 0), (2, 0), (6, 1)}
    assert (got[1, 0]["first_word"], got[1, 0]["n_words"], got[1, 0]["similarity"]) == (90, 60, 1.0)


def test_language_of_texts(spark, no_docs):
    rng = random.Random(5)
    words = {"aa": ["the", "of", "and", "house"], "bb": ["der", "und", "ist", "haus"]}
    rows = [(i, " ".join(rng.choices(words[k], k=12)), k) for i in range(40) for k in words]
    model = language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"), pieces.default_vocabulary())
    tests = spark.createDataFrame([(1, "The house of"), (2, "und der"), (3, None), (4, "12 %"), (5, "")], "doc_id long, text string")
    got = {r["doc_id"]: r["lang_pred"] for r in language_id.identify(tests, model).collect()}
    assert got == {1: "aa", 2: "bb", 3: "und", 4: "und", 5: "und"}
    unknowing = language_id.train(no_docs, pieces.default_vocabulary())
    assert {r["lang_pred"] for r in language_id.identify(tests, unknowing).collect()} == {"und"}


def test_token_counts_match_a_unigram_tokenizer():
    from tokenizers import Tokenizer, models

    vocabulary = pieces.read_pieces(pieces.default_vocabulary())
    scores = pieces.zipf_scores(len(vocabulary))
    table = [("<unk>", 0.0)] + [(f"<0x{b:02X}>", -1000.0) for b in range(256)] + [(p.decode(), float(s)) for p, s in zip(vocabulary, scores)]
    reference = Tokenizer(models.Unigram(table, 0, True))
    words = prose(4, 500).split() + ["naïve", "日本語", "😀a", "x" * 300, "don't"]
    got = token_counts.best_counts(pieces.marked(w.encode() for w in words), pieces.PieceTable(vocabulary), scores)
    assert got.tolist() == [len(reference.encode("▁" + w).ids) for w in words]


def test_token_files_return_every_id(spark, docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(token_files.default_tokenizer())
    folder = new_folder(spark, "test-ids")
    files = token_files.write_token_files(docs, folder, token_files.default_tokenizer(), end_id=1)
    got = {r["doc_id"]: r for r in token_files.read_token_files(files, folder).collect()}
    start = 0
    for row in docs.orderBy("doc_id").collect():
        ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids + [1]
        own = got[row["doc_id"]]
        assert (own["start"], own["n_tokens"], np.frombuffer(own["ids"], "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)


def test_elias_fano_finds_each_value():
    rng = np.random.default_rng(1)
    for count, universe in ((0, 5), (1, 1), (5, 5), (900, 10**12), (3000, 3001)):
        values = np.unique(rng.integers(0, universe, count)).astype(np.uint64)
        coded = EliasFano(EliasFano.encode(values, universe))
        asked = np.concatenate([values, rng.integers(0, universe, 200).astype(np.uint64)])
        place = {int(v): i for i, v in enumerate(values)}
        assert coded.find(asked).tolist() == [place.get(int(v), -1) for v in asked]


def test_language_model_is_a_distribution_and_prefers_seen_pairs(spark):
    training = spark.createDataFrame([(i, "A b c b") for i in range(20)] + [(99, "c a")], "doc_id long, text string")
    tests = spark.createDataFrame([(1, "a b"), (2, "b a"), (3, None), (4, "zz"), (5, "a b c")], "doc_id long, text string")
    got = {r["doc_id"]: r for r in language_model.score_texts(tests, training).collect()}
    assert got[1]["score"] > got[2]["score"] and got[3]["n_tokens"] == 1 and got[4]["n_known"] == 1
    assert got[3]["train_tokens"] == 103 and got[3]["base_score"] == pytest.approx(np.log10(22 / (103 + 5)))
    words, pairs, total = language_model.train(training.select("text"), new_folder(spark, "test-model"))
    model = language_model.Model(words, pairs, total)
    after_a = [10 ** (model.score(pa.array([f"a {w}"], pa.large_string()))[3][0] - model.score(pa.array(["a"], pa.large_string()))[3][0]) for w in ("a", "b", "c")]
    assert after_a[1] > after_a[2] > 0


def test_mix_meets_its_targets(spark, no_docs):
    rows = [(i, i, f"s{i % 4}" if i % 5 else None, 50 + i % 70) for i in range(900)] + [(900, 900, "tiny", 10), (901, 901, "tiny", 0)]
    source, taken = {r[0]: r[2] for r in rows}, {}  # two sources have the same size and target
    for r in mixing.draw_mix(spark.createDataFrame(rows, "row long, doc_id long, source string, size long")).collect():
        own = sum(p["times"] * (p["end"] - p["first"]) for p in r["parts"] or [])
        assert own <= 3 * r["size"]
        total = taken.setdefault((source[r["row"]], r["target"]), [0])
        total[0] += own
    # Half a block from rounding, and a source's short last block taken once more or less than the others.
    assert all(abs(got[0] - target) <= 1.5 * mixing.BLOCK_WORDS for (_, target), got in taken.items())
    assert sum(t for _, t in taken) == pytest.approx(sum(r[3] for r in rows))
    assert mixing.mixed_texts(no_docs).count() == 0


def test_shards_hold_what_they_drew(spark):
    rows = spark.createDataFrame([(i, i, [None, "a", "b", "c"][i % 4], 40 + i % 50) for i in range(2000)],
                                 "row long, doc_id long, source string, size long")
    draw = lambda **sizes: mixing.draw_mix(rows, block_words=16, **sizes)
    first, again, other = ({r.row: r.asDict(True) for r in draw(shard_blocks=n).collect()} for n in (500, 500, 300))
    assert first == again and first != other
    words, sources = {}, {}
    for r in first.values():
        source = [None, "a", "b", "c"][r["row"] % 4]
        sources[source] = r["target"], r["source_size"]
        for p in r["parts"] or []:
            assert len(p["shards"]) == p["times"] <= 3
            for shard in p["shards"]:
                words[shard, source] = words.get((shard, source), 0) + p["end"] - p["first"]
    total = sum(target for target, _ in sources.values())
    # By name, null last: weights 5, 2, 1 and 5 again; no target is near three times its source here.
    assert [round(sources[s][0] / total * 13) for s in ("a", "b", "c", None)] == [5, 2, 1, 5]
    shares = {s: [words.get((shard, s), 0) / (500 * 16) for shard in range(int(total / 8000))] for s in sources}
    for source, share in shares.items():  # near the target in every shard, yet drawn anew for each
        assert len(set(share)) > 1 and all(abs(x - sources[source][0] / total) < 0.12 for x in share)


def test_draws_never_exceed_what_is_left():
    rng, left = np.random.default_rng(1), np.array([3, 0, 500, 40])
    for size in (100, 400, 43):
        counts = mixing.source_counts(left, size, rng)
        assert counts.sum() == size and (counts <= left).all()
        left = left - counts
    assert not left.any()


def test_permutations_hit_every_index_once():
    for size in (1, 2, 3, 17, 1000):
        assert sorted(mixing.permuted(np.arange(size), np.full(size, size), np.full(size, 5))) == list(range(size))


def test_archives_return_every_payload(spark):
    page = "é" * 600
    rows = [(1, "http://a/", page), (2, "http://b/\n", page), (3, None, page), (4, "x", "small"), (5, "y", "small"), (6, "z", None)]
    pages = web_archives.with_revisits(spark.createDataFrame(rows, "page_id long, url string, html string"), "page_id", "html")
    packages = web_archives.write_archives(pages, new_folder(spark, "test-archives"), "page_id", "url", "html")
    got = {r["record_id"]: r for r in web_archives.read_records(web_archives.locate_records(packages), 2).collect()}
    for number, _, html in rows:
        record = got[f"urn:page:{number}"]
        revisit = number in (1, 2)
        assert (record["record_type"], record["refers_to"]) == (("revisit", "urn:page:3") if revisit else ("response", None))
        assert bytes(record["payload"]) == (b"" if revisit else (html or "").encode())


def test_url_rules_and_trees(spark):
    urls = [f"http://w.example.org/{k}/{i}" for i in range(60) for k in ("en", "es")] + [
        "HTTP://A.COM/de/1?x=/#y", "http://x.net/a", None, "no address", "http://COM/fr/"]
    got = {r["url"]: r for r in url_filter.judge(spark.createDataFrame([(u,) for u in urls], "url string"), url_filter.RULES).collect()}
    pick = lambda u: tuple(got[u][c] for c in ("host", "path", "rule", "verdict"))
    assert pick("http://w.example.org/en/12") == ("w.example.org", "/en/12", "example.org/en/1", "block")
    assert pick("http://w.example.org/en/2") == ("w.example.org", "/en/2", "org/", "allow")
    assert pick("HTTP://A.COM/de/1?x=/#y") == ("a.com", "/de/1", "com/de/", "block")
    assert pick("http://COM/fr/")[2:] == ("com/fr/", "allow")
    assert pick(None)[:3] == pick("no address")[:3] == ("", "", None) and got[None]["verdict"] in ("allow", "block")
