"""Corpus operators on small texts made up for the tests, against plain restatements of their results."""

import hashlib
import itertools
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import pack_sequences
from ledgerline.llm import fingerprint, language, minhash, mixing, packing, private, scoring, toxicity
from ledgerline.llm.queries import fold, vocabulary_ranks

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(seed, n, alphabet="abcdefgh"):
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list(alphabet), 5)) for _ in range(n))


def table(spark, texts, first=0):
    rows = [(first + k, t, "en", f"s{k % 3}" if k % 4 else None, None if t is None else len(t)) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


ODD = [None, "", "   \n", "one", "é", words(1, 3000), words(2, 40), words(2, 40), "a@b.example", None]


@pytest.fixture(scope="module")
def odd(spark):
    return table(spark, ODD)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_near_duplicates_match_brute_force(spark):
    base = words(3, 120).split()
    texts = [*ODD, " ".join(base), " ".join(base).upper()]
    for k in range(0, 60, 6):
        texts.append(" ".join([*base[:k], "new", *base[k + 1 :]]))
        texts.append(" ".join(w if i % 7 else f"x{k}" for i, w in enumerate(base)))
    sets = []
    for t in texts:
        w = WORD.findall((t or "").lower())
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    label = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            low, high = sorted((label[a], label[b]))
            label = [low if x == high else x for x in label]
    got = {r["doc_id"]: r["class_id"] for r in minhash.near_duplicates(table(spark, texts)).collect()}
    assert got == dict(enumerate(label))


def test_a_family_around_the_threshold(spark):
    # Copies of one text, each with its own stretch replaced, so that pairs lie closely above and below 0.8.
    base = words(900, 200).split()
    texts = []
    for k in range(60):
        at, size = 7 * k % 170, 14 + k % 9
        texts.append(" ".join([*base[:at], *words(1000 + k, size).split(), *base[at + size :]]))
    sets = [{tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)} for t in texts]
    label = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            low, high = sorted((label[a], label[b]))
            label = [low if x == high else x for x in label]
    assert 1 < len(set(label)) < len(texts)
    got = {r["doc_id"]: r["class_id"] for r in minhash.near_duplicates(table(spark, texts)).collect()}
    assert got == dict(enumerate(label))


def test_a_much_repeated_line_does_not_hide_near_copies():
    for k in range(20):
        text = words(k, 104)
        _, _, band, _ = minhash._sketches(pa.array([text, text + f" {words(100 + k, 12)}" * 1000]), 24, 6)
        assert set(band[0].tolist()) & set(band[1].tolist())


def test_one_of_each_group_is_kept_with_its_columns(spark, odd, none):
    kept = minhash.keep_one_of_each(odd.unionByName(odd.limit(4)).unionByName(table(spark, ["x y"]).selectExpr("cast(null as long) doc_id", "text", "lang", "source", "n_chars")))
    assert kept.columns == odd.columns
    assert sorted((r["doc_id"] for r in kept.collect()), key=str) == [0, 3, 4, 5, 6, 8, None]
    assert minhash.keep_one_of_each(none).count() == 0


def test_probability_jaccard_is_estimated():
    weight = np.array([1.0, 2, 3, 4, 2, 2, 3, 4])
    element = np.array([1, 2, 3, 4, 1, 2, 3, 5], np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    a, b = minhash.prob_minhash(element, weight, np.array([0, 4, 8]), 4000)
    x, y = {1: 1.0, 2: 2, 3: 3, 4: 4}, {1: 2.0, 2: 2, 3: 3, 5: 4}
    exact = sum(1 / sum(max(x.get(e, 0) / x[d], y.get(e, 0) / y[d]) for e in {*x, *y}) for d in {*x} & {*y})
    assert abs((a == b).mean() - exact) < 0.03


def test_fingerprints_tell_equal_and_similar_texts(spark):
    long = words(9, 400)
    pairs = [(None, ""), ("", "x"), ("one", "one"), ("é", "è"), (long, long + " é"), (long, words(8, 400)), (long, long[:-900] + words(7, 150))]
    rows = spark.createDataFrame([(a, b, "kept", k) for k, (a, b) in enumerate(pairs)], "text string, b string, fingerprint string, part int")
    got = {r["part"]: r for r in fingerprint.add_fingerprints(rows, "text", ["b"]).collect()}
    assert sorted(got) == list(range(len(pairs)))
    for k, (a, b) in enumerate(pairs):
        a, b = (a or "").encode(), (b or "").encode()
        spans = [{t[i : i + 20] for i in range(max(1, len(t) - 19))} if t else set() for t in (a, b)]
        exact = 2 * len(spans[0] & spans[1]) / (len(spans[0]) + len(spans[1])) if spans[0] or spans[1] else 1
        assert got[k]["b_common"] == len(os.path.commonprefix([a, b]))
        assert (got[k]["fingerprint"] == got[k]["b_fingerprint"]) == (a == b)
        assert abs(got[k]["b_likeness"] - exact) < (0.2 if exact < 1 else 1e-9)
    alone = fingerprint.add_fingerprints(rows.select("part", "text"))
    assert {r["part"]: r["fingerprint"] for r in alone.collect()} == {k: r["fingerprint"] for k, r in got.items()}
    assert fingerprint.add_fingerprints(rows.limit(0), "text", ["b"]).count() == 0


def test_personal_data_follows_its_rules(spark, none):
    # Numbers and credentials are made up for the test.
    texts = [
        "x.y@mail.example.com, @b.c a@b a@@b.c.d 1.2.3.4.5.6.7.8 300.1.1.1 é 010.0.0.1",
        "4111 1111 1111 1111 and 4111-1111-1111-1112 call +1 (202) 555-0100 or +12 3",
        'token = "9f8e7d6c5b4a39281706f5e4" password=1a2b3c4d5e6f7a8b9c plain9words',
        None,
    ]
    got = {r["doc_id"]: r for r in private.personal_data(table(spark, texts)).collect()}
    email, ip = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
    for k, t in enumerate(texts):
        base = [f"email:{m.start()}:{m.end()}" for m in re.finditer(email, t or "")]
        base += [f"ip:{m.start()}:{m.end()}" for m in re.finditer(ip, t or "") if all(int(p) < 256 for p in m[0].split("."))]
        base += ["card:0:19", "phone:49:66"] if k == 1 else []
        assert got[k]["base_sha256"] == hashlib.sha256(",".join(base).encode()).hexdigest(), got[k]
    assert got[2]["n_secret"] == 2
    masked = {r["doc_id"]: r["text"] for r in private.mask_personal_data(table(spark, texts)).collect()}
    assert masked[2] == 'token = "<SECRET>" password=<SECRET> plain9words' and masked[3] is None
    assert private.personal_data(none).count() == 0


def test_labelers_are_weighed_by_agreement():
    votes = np.array([[1, 1, 0], [1, 1, 1], [0, 0, 1], [0, 0, 0]], float)
    chance, rate = private.labeler_posteriors(votes, np.array([400.0, 400, 500, 500]))
    assert chance[0] > 0.9 and chance[2] < 0.1 and rate[0, 0] > 0.9 and abs(rate[0, 2] - rate[1, 2]) < 0.1


def test_targets_share_what_full_sources_leave():
    got = {s.name: s.target for s in mixing.source_targets({"a": 10, "b": 1000, "c": 500, None: 90})}
    assert got["a"] == 20 and sum(got.values()) == pytest.approx(2400) and got[None] == 180


def test_mixture_takes_what_was_planned(spark, odd, none):
    docs = table(spark, [words(k, 5 + 37 * k % 400) for k in range(80)] + ODD)
    rows = mixing.words_taken(mixing.mix_sources(docs)).toPandas()
    assert len(rows) == 90 and (rows["taken"] <= 2 * rows["size"]).all()
    for _, own in rows.groupby(rows["source"].fillna("-")):
        assert abs(own["taken"].sum() - own["target"].iloc[0]) <= mixing.BLOCK + 1
        assert own["size"].sum() == own["source_size"].iloc[0]
    mixed = mixing.mixed_documents(docs)
    assert mixed.schema == docs.schema
    assert sum(len(WORD.findall(r["text"])) for r in mixed.collect()) == rows["taken"].sum()
    assert mixing.words_taken(mixing.mix_sources(none)).count() == 0


def test_rows_that_repeat_an_id_are_mixed_as_far_as_they_go(spark):
    texts = ["a b c d e f g h i j " * 30, "one two", None, "x y z"]
    rows = [(k % 2, text, "en", "web", len(text or "")) for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    mixed = mixing.mixed_documents(docs).collect()
    assert mixed and all(r["text"] is None or r["n_chars"] == len(r["text"]) for r in mixed)


def test_shard_draws_add_up():
    slots = np.array([500, 3, 0, 97])
    draws = [mixing.shard_draw(slots, 7, k, 1) for k in range(7)]
    assert (sum(d[0] for d in draws) == slots).all()
    assert all((draws[k][1] == sum(d[0] for d in draws[:k])).all() for k in range(1, 7))
    assert sorted(mixing.permuted(np.arange(777), 777, 4).tolist()) == list(range(777))


def test_packing_keeps_every_token_once(spark, odd, none):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [*ODD, "a<|endoftext|>b", "日本 naïve\x00 12"]
    rows = packing.pack(packing.token_pieces(table(spark, texts), vocabulary_ranks(), keep_ids=True)).toPandas()
    assert rows["length"].max() <= packing.LENGTH
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert (own["length"].cumsum() - own["length"]).tolist() == own["offset"].tolist() and own["length"].sum() <= packing.LENGTH
    for doc, own in rows.sort_values("start").groupby("doc_id"):
        ids = np.frombuffer(b"".join(own["ids"]), "<u4").tolist()
        assert ids == [*whole.encode(texts[doc] or "", add_special_tokens=False).ids, 1]
        assert [zlib.crc32(x) for x in own["ids"]] == own["ids_crc32"].tolist()
    assert packing.pack(packing.token_pieces(none, vocabulary_ranks())).count() == 0


def test_packed_sequences_hold_their_tokens(spark):
    texts = [words(1, 3000), "one two", "one two three"]
    rows = pack_sequences(spark, table(spark, texts), "").toPandas()
    assert [len(x) for x in rows["ids"]] == (4 * rows["length"]).tolist()
    for doc, own in rows.sort_values("start").groupby("doc_id"):
        ids = np.frombuffer(b"".join(own["ids"]), "<u4").tolist()
        assert ids == [*packing.token_ids(texts[doc], vocabulary_ranks()), 1]


def test_best_fit_matches_a_plain_search():
    sizes = np.random.default_rng(2).integers(1, 65, 400).tolist()
    got, offsets = packing.best_fit_decreasing(sizes, 64)
    rooms = []
    for k in sorted(range(len(sizes)), key=lambda k: -sizes[k]):
        fits = [r for r in rooms if r >= sizes[k]]
        if fits:
            rooms.remove(min(fits))
        rooms.append((min(fits) if fits else 64) - sizes[k])
    used = np.bincount(got, sizes)
    assert sorted(64 - used) == sorted(rooms) and used.max() <= 64


def test_language_of_unseen_texts(spark, none):
    rows = [(k, words(k, 30, "abcde" if k % 2 else "uvwxy"), "one" if k % 2 else "two", "s", 0) for k in range(60)]
    docs = spark.createDataFrame([*rows, (99, "123 !", "one", "s", 0), (98, None, "two", "s", 0)], DOCS)
    trees = language.fit_languages(docs.where("doc_id < 40"))
    got = {r["doc_id"]: r["lang_pred"] for r in language.predict_language(docs, trees).collect()}
    assert got == {**{r[0]: r[2] for r in rows}, 99: "und", 98: "und"}
    assert language.fit_languages(none) is None
    alone = trees.code_lengths(pa.array([rows[3][1]]))
    assert np.allclose(alone, trees.code_lengths(pa.array(["zz", rows[3][1], ""]))[1:2])


def test_toxicity_learns_a_pair_of_terms():
    # Made-up terms: only both together are marked.
    texts = [f"{words(k, 12)} {'grub' if k & 1 else ''} {'folk' if k & 2 else ''}" for k in range(1200)]
    labels = np.array([(k & 3) == 3 for k in range(1200)], float)
    terms, rows = toxicity.text_terms(pa.array(texts[:800]))
    scores = toxicity.fit(terms, rows, labels[:800]).scores(pa.array(texts[800:]))
    assert ((scores > 0.5) == labels[800:]).mean() > 0.97


def test_toxicity_without_labels(spark, odd, none):
    labels = spark.createDataFrame([(1, None, None)], "doc_id long, quality int, toxic int")
    model = toxicity.fit_toxicity(odd, labels)
    assert {r["toxicity"] for r in toxicity.score_toxicity(odd, model).collect()} == {0.5}
    assert toxicity.remove_toxic(odd, model).columns == odd.columns
    named = odd.withColumn("toxicity", F.lit("own"))
    assert {r["toxicity"] for r in toxicity.remove_toxic(named, model).collect()} == {"own"}
    assert toxicity.score_toxicity(none, model).count() == 0


def test_scores_beat_single_words_and_base_is_exact(spark, none):
    from collections import Counter

    lexicon = [words(k, 25, "abcde" if k else "uvwxy").split() for k in range(2)]
    rng = np.random.default_rng(4)
    texts = [" ".join(rng.choice(lexicon[k % 2], rng.integers(1, 120))) for k in range(300)] + ["new words", None]
    docs = table(spark, texts)
    got = {r["doc_id"]: r for r in scoring.score_documents(docs, fold(5) != 1).collect()}
    tokens = {k: [*WORD.findall(t or ""), None] for k, t in enumerate(texts)}
    counts = Counter(w for k, t in tokens.items() if zlib.crc32(str(k).encode()) % 5 != 1 for w in t)
    total = counts.total()
    for k, t in tokens.items():
        base = sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in t)
        assert (got[k]["n_tokens"], got[k]["n_known"]) == (len(t), sum(counts[w] > 0 for w in t))
        assert got[k]["base_score"] == pytest.approx(base)
    held = [k for k in tokens if zlib.crc32(str(k).encode()) % 5 == 1]
    assert sum(got[k]["score"] for k in held) > 0.9 * sum(got[k]["base_score"] for k in held)
    assert scoring.score_documents(none, fold(5) != 1).count() == 0


def test_the_network_learns_from_every_text(spark):
    docs = table(spark, [" ".join([f"w{k}"] * 3) for k in range(1800)])
    vocabulary = scoring.build_vocabulary(scoring.count_words(docs))
    model = scoring.fit_recurrent(docs, vocabulary)
    start = scoring.RecurrentModel(vocabulary, np.ones(vocabulary.frequent + len(vocabulary.mass)))
    moved = (model.weights["inputs"] != start.weights["inputs"]).any(axis=1)
    assert moved[: vocabulary.frequent].sum() >= 1800
