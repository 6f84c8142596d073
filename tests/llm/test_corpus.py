"""The corpus operators against brute-force versions, on small rows made up for the tests."""

import hashlib
import os
import random
import re
import string
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from meteoflow.llm import credentials, divergence, jaccard, packing, pieces, quality, queries, repeats, topk, toxicity, urls
from meteoflow.llm.bytestrings import parts
from meteoflow.llm.shingles import signatures

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, name string, score double"


def made_up(n=40, seed=1):
    """Invented prose with exact and near copies, a shared passage, repeats and odd texts."""
    pick = random.Random(seed)
    words = ["".join(pick.choice("aeioustrnl") for _ in range(pick.randrange(2, 8))) for _ in range(400)]
    texts = [" ".join(pick.choice(words) for _ in range(pick.randrange(30, 160))) for _ in range(n)]
    passage = " ".join(pick.choice(words) for _ in range(60))
    near = texts[0].split(" ")
    near[5] = "other"
    texts += [texts[0], " ".join(near), passage + " a b c", "x y " + passage, (passage + "\n") * 3]
    texts += [None, "", " \n ", "one", "One", "Ä ß é ñ 日本", "the the the the", "long " * 5000]
    return texts


def documents(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", "n", 0.5) for i, t in enumerate(texts)], SCHEMA)


def test_similar_documents_equal_brute_force(spark):
    texts = made_up()
    sets = []
    for text in texts:
        words = WORD.findall((text or "").lower())
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    found = {r["doc_id"]: r for r in jaccard.similar_documents(documents(spark, texts)).collect()}
    assert [found[i]["n_shingles"] for i in range(len(sets))] == [len(s) for s in sets]
    assert [found[i]["component_id"] for i in range(len(sets))] == root


def test_a_near_copy_without_an_id_links_its_neighbours(spark):
    first = [f"word{i}" for i in range(60)]
    middle = first[:15] + ["other"] + first[16:]
    last = middle[:40] + ["another"] + middle[41:]
    rows = [(7, " ".join(first)), (None, " ".join(middle)), (9, " ".join(last))]
    found = jaccard.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {7: 7, None: 7, 9: 7}


def test_similar_sets_share_a_signature():
    draw = np.random.default_rng(0)
    for size in [*range(1, 60), 200, 700]:
        universe = draw.integers(0, 1 << 63, 2 * size, dtype=np.uint64)
        frequent = np.sort(universe[:: 3])
        a = set(universe[:size].tolist())
        b = a - set(list(a)[: size // 10]) | set(universe[size:size + size // 10].tolist())
        if 100 * len(a & b) >= 80 * len(a | b):
            one, other = (signatures(np.array(sorted(s), np.uint64), 80, frequent) for s in (a, b))
            assert len(np.intersect1d(one, other))


@pytest.mark.parametrize("largest_bucket", [repeats.LARGEST_BUCKET, 0])
def test_repeated_strings_equal_brute_force(spark, monkeypatch, largest_bucket):
    monkeypatch.setattr(repeats, "LARGEST_BUCKET", largest_bucket)
    texts = made_up(12)
    raw = [(t or "").encode() for t in texts]
    counts = Counter(r[i:i + 200] for r in raw for i in range(len(r) - 199))
    expected = []
    for r in raw:
        gone = np.zeros(len(r), bool)
        for i in range(len(r) - 199):
            if counts[r[i:i + 200]] > 1:
                gone[i:i + 200] = True
        kept = bytes(np.frombuffer(r, np.uint8)[~gone])
        expected.append((len(r), int(gone.sum()), int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum()), hashlib.sha256(kept).hexdigest()))
    found = {r[0]: tuple(r)[1:] for r in repeats.repeats_digest(documents(spark, texts)).collect()}
    assert [found[i] for i in range(len(texts))] == expected


def test_refined_buckets_hold_equal_strings():
    pick = random.Random(5)
    parts = [bytes(pick.choice(b"ab") for _ in range(pick.randrange(1, 90))) for _ in range(6)]
    texts = [b"".join(pick.choice(parts) for _ in range(pick.randrange(1, 14))) for _ in range(60)] + [b"", b"a" * 700, b"a" * 199]
    offsets, data = np.cumsum([0, *map(len, texts)]), b"".join(texts)
    at, bucket = repeats.window_buckets(np.frombuffer(data, np.uint8), offsets)
    assert at.tolist() == [o + i for o, t in zip(offsets, texts) for i in range(len(t) - repeats.LENGTH + 1)]
    strings = [data[i:i + repeats.LENGTH] for i in at]
    assert len(set(zip(strings, bucket.tolist()))) == len(set(strings)) == len(set(bucket.tolist()))


def test_buckets_are_refined_in_bounded_memory():
    data = np.random.default_rng(1).integers(0, 256, 900_000, np.uint8)
    tracemalloc.start()
    repeats.window_buckets(data, np.arange(0, len(data) + 1, 300))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 60 * len(data)

    grams = np.repeat(np.arange(500), np.random.default_rng(2).integers(1, 12, 500))
    batch = pa.RecordBatch.from_pydict({"gram": grams, "bytes": [b"x" * 300] * len(grams)})
    parts = list(repeats.bucket_parts(batch))
    assert pa.Table.from_batches(parts).to_pydict() == batch.to_pydict()
    assert sum(len(set(part.column("gram").to_pylist())) for part in parts) == 500
    assert max(300 * len(part) for part in parts) < repeats.PIECE_BYTES + 2 * 300 * 12


def test_repeats_are_cut_from_tables_with_clashing_columns(spark):
    passage = "".join(random.Random(2).choice(string.ascii_lowercase) for _ in range(300))
    docs = spark.createDataFrame([(1, passage + "!", 7, "k"), (2, "?" + passage, None, None), (3, None, 8, "")],
                                 "doc_id long, text string, repeats int, repeats_key string")
    cut = repeats.remove_repeats(docs)
    assert cut.schema == docs.schema
    assert sorted(map(tuple, cut.collect())) == [(1, "!", 7, "k"), (2, "?", None, None), (3, None, 8, "")]


def test_top_k_equals_brute_force_with_ties_and_odd_vectors(spark):
    draw = np.random.default_rng(3)
    rows = [(i, [float(x) for x in draw.integers(-2, 3, 6) / 8]) for i in range(60)]
    rows += [(60, None), (61, [None, 1.0]), (62, [float("nan")] * 6), (40, rows[40][1])]
    vectors = spark.createDataFrame(rows, "vec_id long, e array<float>").select("vec_id", topk.quantized(F.col("e"), 64).alias("weights"))
    found = topk.top_k(vectors, F.col("vec_id") % 20 == 0, 5).orderBy("query_id", "rank").collect()
    whole = {i: np.floor(np.array(v) * 64).astype(int) for i, v in rows[:60]}
    for q in (0, 20, 40):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        assert [(-r["score"], r["vec_id"]) for r in found if r["query_id"] == q] == best


def test_quality_rules_count_as_stated(spark):
    texts = made_up(10) + ["a b c a b c # $", "x\nx\n\n \ny\nx"]
    found = {r["doc_id"]: r for r in divergence.judge_texts(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        windows = list(zip(words, words[1:], words[2:]))
        counts = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        assert (found[i]["n_words"], found[i]["word_chars"], found[i]["n_symbols"], found[i]["n_dup_lines"], found[i]["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_classifiers_learn_and_score_odd_texts(spark):
    texts = [t + (" moron scum" if i % 3 == 0 else "") for i, t in enumerate(made_up(150)[:150])] + ["", None, "trash"]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 3 == 0), int(i % 3 != 0)) for i in range(150)], "doc_id long, toxic int, quality int")
    seen = F.col("doc_id") < 100
    toxic = {r["doc_id"]: r["score"] for r in toxicity.toxicity_scores(docs, toxicity.fit_toxicity(docs, labels, seen)).collect()}
    good = {r["doc_id"]: r["score"] for r in quality.quality_scores(docs, quality.fit_quality(docs, labels, seen)).collect()}
    assert all((toxic[i] > 0.5) == (i % 3 == 0) for i in range(100, 150))
    assert np.mean([(good[i] > 0.5) == (i % 3 != 0) for i in range(100, 150)]) > 0.9
    assert len(toxic) == len(good) == len(texts) and all(0 <= s <= 1 for s in [*toxic.values(), *good.values()])


def test_secrets_are_found_and_masked(spark):
    # Made-up credentials.
    texts = ["a password=abcdef12 b", 'TOKEN: "xy"', "AKIA" + "Q7" * 8, "f" * 24 + " g", None, "", "password:token =abcdefgh"]
    spans = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in credentials.scan(documents(spark, texts)).collect()}
    assert spans == {0: [("assign", 2, 19)], 1: [], 2: [("access", 0, 20)], 3: [("hex", 0, 24)], 4: [], 5: [], 6: []}
    masked = {r["doc_id"]: r["text"] for r in credentials.mask_secrets(documents(spark, texts)).collect()}
    assert masked[0] == "a [secret] b" and masked[4] is None and masked[1] == texts[1]


def made_up_keys(n, length=40, start="", seed=3):
    """Random keys, made up for the tests."""
    pick = random.Random(seed)
    return [start + "".join(pick.choice(string.ascii_letters + string.digits + "+/") for _ in range(length)) for _ in range(n)]


@pytest.mark.parametrize("length, start", [(16, ""), (20, ""), (40, ""), (36, "ghp_")])
def test_mixed_case_keys_have_a_learned_format(length, start):
    keys = made_up_keys(400, length, start)
    numbers = [str(10**15 + 7**i % 10**15) for i in range(20, 120)]
    prose = credentials.ordinary_pairs(" ".join(t or "" for t in made_up()), [])
    formats = credentials.Formats((credentials.Automaton(keys[:200]),), credentials.OrdinaryText(prose))
    assert all(map(formats.known, keys[200:])) and not any(map(formats.known, numbers))


def test_many_keys_without_a_label_are_all_found(spark):
    keys = [key + "0" for key in made_up_keys(600)]
    prose = [t or "" for t in made_up()]
    texts = [f"{prose[i % 40]} {'token=' if i < 60 else ''}{key} 4871316720949013" for i, key in enumerate(keys)]
    found = {r["doc_id"]: [text[s["start"]:s["end"]] for s in r["spans"]] for r in credentials.scan(documents(spark, texts)).collect()
             for text in [texts[r["doc_id"]]]}
    assert found == {i: [("token=" if i < 60 else "") + key] for i, key in enumerate(keys)}
    masked = credentials.mask_secrets(documents(spark, texts)).collect()
    assert not any(keys[r["doc_id"]] in r["text"] for r in masked)


def test_long_keys_are_learned_and_found_whole(spark):
    keys = [key + "0==" for key in made_up_keys(40, 900)]
    texts = [f"a {'token=' if i < 20 else ''}{key} b" for i, key in enumerate(keys)]
    masked = {r["doc_id"]: r["text"] for r in credentials.mask_secrets(documents(spark, texts)).collect()}
    assert masked == {i: "a [secret] b" for i in range(40)}


def test_url_rules_and_cascade(spark):
    pages = [(0, "https://A.spam.org/x?q"), (1, "http://b.net"), (2, "http://b.net/"), (3, None), (4, "no url"), (5, "x://ok.org#/f")]
    rules = [urls.Rule("block", "net", "/")]
    found = {r["page_id"]: tuple(r)[1:5] for r in urls.judge_urls(spark.createDataFrame(pages, "page_id long, url string"), rules, ["spam"]).collect()}
    assert found == {0: ("a.spam.org", "/x", None, "block"), 1: ("b.net", "", None, "allow"), 2: ("b.net", "/", "net/", "block"),
                     3: ("", "", None, "allow"), 4: ("", "", None, "allow"), 5: ("ok.org", "", None, "allow")}
    universe = spark.range(3000).select(F.col("id").cast("string").alias("key"), (F.col("id") % 7 == 0).alias("listed"))
    cascade = urls.build_cascade(universe, bits_per_key=4)
    rows = universe.select(F.xxhash64("key").alias("h"), "listed").toPandas()
    assert (cascade.holds(rows["h"].to_numpy()) == rows["listed"].to_numpy()).all() and len(cascade.levels) > 2


def test_hosts_of_advertising_and_adult_pages_are_blocked(spark):
    pages = [(0, "http://ads-track.info/a"), (1, "http://www.adult-x.info/"), (2, "http://tracks.info/")]
    found = urls.judge_urls(spark.createDataFrame(pages, "page_id long, url string"), queries.URL_RULES, queries.BLOCKED_NAMES).collect()
    assert {r["page_id"]: r["verdict"] for r in found} == {0: "block", 1: "block", 2: "allow"}


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_respects_every_capacity(rule):
    lengths = np.random.default_rng(1).integers(1, 100, 500)
    capacity = packing.Capacity(tokens=100, documents=4, attention_cost=10_000, rule=rule)
    sequence, offset = packing.best_fit(lengths, capacity)
    for s in set(sequence):
        own = sequence == s
        order = np.argsort(offset[own])
        assert own.sum() <= 4 and lengths[own].sum() <= 100
        assert (offset[own][order] == np.r_[0, np.cumsum(lengths[own][order])[:-1]]).all()


def test_ids_of_random_texts_equal_the_tokenizer():
    from tokenizers import Tokenizer

    path = queries.tokenizer_file("word_bpe_49k.json")
    own, plain = packing.WordTokenizer(path), Tokenizer.from_file(path)
    pick, letters = random.Random(6), [*map(chr, range(0x20, 0x7F)), *map(chr, range(0xA0, 0x250)), *"\n\t   "]
    texts = [f"a{c}b {c}" for c in letters] + ["".join(pick.choices(letters, k=30)) for _ in range(3000)]
    for text in texts:
        assert np.frombuffer(own.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, text


def test_words_met_again_are_remembered_and_others_forgotten(monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(packing, "REMEMBERED", 100)
    path = queries.tokenizer_file("word_bpe_49k.json")
    own, plain = packing.WordTokenizer(path), Tokenizer.from_file(path)
    asked, model = [], own._model
    own._model = type("Counted", (), {"tokenize": lambda self, word: asked.append(word) or model.tokenize(word)})()
    for i in range(2000):
        text = f"often w{'abcdefghij'[i % 10]}{'x' * (i // 10)} Often."
        assert np.frombuffer(own.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids
    assert asked.count("often") == 1
    assert sum(len(x) for x in vars(own).values() if isinstance(x, dict)) < 256 + 2 * 110


def test_fitting_keeps_no_second_copy_of_the_documents():
    pick = np.random.default_rng(3)
    rows = [np.sort(pick.choice(20_000, 5_000, replace=False)).astype(np.int32) for _ in range(400)]
    tracemalloc.start()
    try:
        quality.dual_coordinate_descent(rows, pick.normal(size=20_000), np.where(np.arange(400) % 2, 1.0, -1.0), epochs=1)
        assert tracemalloc.get_traced_memory()[1] < sum(r.nbytes for r in rows) / 4
    finally:
        tracemalloc.stop()


def test_large_batches_are_worked_on_in_parts():
    batches = [pa.RecordBatch.from_pydict({"text": pa.array([f"{n} {i}" for i in range(n)], pa.string())}) for n in (1200, 0, 3)]
    found = list(parts(batches))
    assert [p.num_rows for p in found] == [500, 500, 200, 3]
    assert pa.Table.from_batches(found) == pa.Table.from_batches(batches)
    features = [f.tolist() for p in found for f in quality.ngram_features(p.column("text"))]
    assert features == [f.tolist() for b in batches for f in quality.ngram_features(b.column("text"))]


def test_frequent_values_are_counted_as_by_hand():
    for n in (0, 1, 3, 4, 500):
        values = np.random.default_rng(n).integers(0, 90, n).astype(np.uint64)
        found, counts = jaccard._often(values.copy(), 4)
        assert dict(zip(found.tolist(), counts.tolist())) == {v: c for v, c in Counter(values.tolist()).items() if c >= 4}


def test_packed_ids_equal_the_tokenizer(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = made_up(8) + ["It's 12½ <|endoftext|> İ", "a\u00a0b"]
    plain = Tokenizer.from_file(path)
    found = {}
    for row in packing.pack_documents(documents(spark, texts), path).orderBy("doc_id", "piece").collect():
        found.setdefault(row["doc_id"], []).append((row["length"], row["ids_crc32"]))
    for i, text in enumerate(texts):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert found[i] == [(len(p), zlib.crc32(p.tobytes())) for p in (ids[k:k + 2048] for k in range(0, len(ids), 2048))]


def test_pieces_are_best_and_decode_to_the_text(spark):
    model = pieces.PieceEncoder.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    pick = random.Random(2)
    for n in (1, 7, 400):
        text = "".join(pick.choice("theandiong é日") for _ in range(n)).replace(" ", pieces.SPACE)
        best = [0.0]
        for end in range(1, n + 1):
            options = [best[a] + model._pieces[text[a:end]][1] for a in range(end) if text[a:end] in model._pieces]
            best.append(max(options, default=best[end - 1] + model._unknown))
        scores = {i: s for i, s in model._pieces.values()}
        ids = np.frombuffer(b"".join(model.stream(text)), "<i4").tolist()
        if all(i in scores for i in ids):
            assert sum(scores[i] for i in ids) == best[-1]
    rows = pieces.encode_documents(documents(spark, made_up(5) + ["a  ▁ b ", "  "]), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert all(r["restored"] for r in rows.collect())


def test_operators_take_empty_tables(spark):
    docs = documents(spark, ["a"]).limit(0)
    assert divergence.judge_texts(docs).count() == credentials.scan(docs).count() == repeats.repeats_digest(docs).count() == 0
    assert jaccard.similar_documents(docs).count() == 0
