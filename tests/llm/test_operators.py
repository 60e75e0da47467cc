"""Corpus operators against brute force, round trips and held-out accuracy."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from harvestline.llm import (
    bpe,
    fingerprints,
    languages,
    lines,
    mixing,
    near_duplicates,
    personal_data,
    repeats,
    token_counts,
    top_k,
)
from harvestline.llm.tokenizers import byte_bpe, vocabulary_path
from tests.llm.corpus import frame, prose, rows


def test_token_counts_equal_the_library(spark):
    path = vocabulary_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    docs = frame(spark).withColumn("n_tokens", F.lit("clash"))
    for r in token_counts.with_token_counts(docs, path).collect():
        text = r.text or ""
        assert r.n_tokens == len(library.encode(text, add_special_tokens=False))
        assert r.n_bytes == len(text.encode()) and r.over_limit == (r.n_tokens > 512)


def test_tree_encoding_equals_encoding_at_once(spark):
    path = vocabulary_path("byte_bpe_50k.tiktoken")
    encoding = byte_bpe(path)
    for _, text, *_ in rows():
        ids = bpe.encode_tree(text or "", encoding, leaf=50) if len(text or "") < 20_000 else bpe.encode_tree(text, encoding)
        assert ids.tolist() == encoding.encode_ordinary(text or "")
        assert bpe.decode_tree(ids, encoding, leaf=7) == (text or "").encode()
    found = bpe.encode_documents(frame(spark), path).withColumn("back", bpe.decoded(F.col("token_ids"), path))
    assert all(bytes(r.back) == (r.text or "").encode() for r in found.collect())


def test_frequent_lines_go_everywhere(spark):
    key = lambda line: line.strip(" \t\n\x0b\f\r").translate({c: c + 32 for c in range(65, 91)})
    texts = [r[1] or "" for r in rows()]
    count = Counter(k for t in texts for k in {key(x) for x in t.split("\n")} if k)
    want = Counter("\n".join(x for x in t.split("\n") if count[key(x)] < 10) for t in texts)
    found = lines.drop_frequent_lines(frame(spark).withColumn("n_lines", F.lit(0))).collect()
    assert Counter(r.text for r in found) == want
    assert sum(r.n_dropped for r in found) == 24


def _runs(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


@pytest.mark.parametrize("similarity, words, exact", [(0.85, 3, False), (0.8, 5, False), (0.8, 5, True)])
def test_near_duplicates_match_all_pairs(spark, similarity, words, exact):
    sets = {r[0]: _runs(r[1], words) for r in rows()}
    smallest = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]):
                    smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    found = near_duplicates.near_duplicates(frame(spark), similarity, words, exact=exact).collect()
    assert len(found) == len(rows())
    for r in found:
        assert (r.n_shingles, r.component_id) == (len(sets[r.doc_id]), smallest[r.doc_id])
        assert r.kept == (r.doc_id == r.component_id)


def test_large_families_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    data = [(i, prose(200, 9) + f" extra{i}", None, None) for i in range(30)]
    found = near_duplicates.near_duplicates(frame(spark, data), 0.85, 3).collect()
    assert {r.component_id for r in found} == {0}


def test_families_need_enough_collisions(spark):
    """Chains of signatures: neighbours agree in just enough coordinates, or in three fewer."""
    needed = near_duplicates.needed_matches(0.8)
    size = near_duplicates.COORDINATES

    def chain(shared, first):
        signatures = np.arange(4 * size).reshape(4, size) + 1000 * first
        for i in range(3):
            own = slice(shared * (i % 2), shared * (i % 2 + 1))
            signatures[i + 1, own] = signatures[i, own]
        return [(first + i, 100, s.tolist(), bytearray(s.astype(np.uint8).tobytes())) for i, s in enumerate(signatures)]

    rows = chain(needed, 0) + chain(needed - 3, 10)
    table = spark.createDataFrame(rows, "id long, size long, signature array<int>, coordinates binary")
    found = {tuple(r) for r in near_duplicates.families(table, 0.8).collect()}
    assert found == {(i, 0) for i in range(4)}


@pytest.mark.parametrize("many", [500, 1])
def test_repeats_match_every_window(spark, monkeypatch, many):
    monkeypatch.setattr(repeats, "MANY_ZONES", many)
    length = 400
    data = [(r[1] or "").encode() for r in rows()]
    count = Counter(t[s : s + length] for t in data for s in range(len(t) - length + 1))
    want = Counter()
    for t in data:
        gone = np.zeros(len(t), bool)
        for s in range(len(t) - length + 1):
            if count[t[s : s + length]] > 1:
                gone[s : s + length] = True
        want[np.frombuffer(t, np.uint8)[~gone].tobytes(), int(gone.sum())] += 1
    found = repeats.remove_repeats(frame(spark), length).collect()
    assert Counter((bytes(r.kept), r.n_removed) for r in found) == want


def test_maximal_repeats_list_all_occurrences():
    found = {(n, tuple(sorted(at))) for n, at in repeats.maximal_repeats([b"xabcdy", b"zabcdw", b"qabce"], 3)}
    assert found == {(4, ((0, 1), (1, 1))), (3, ((0, 1), (1, 1), (2, 1)))}


def test_top_k_is_exact(spark):
    pick = np.random.default_rng(4)
    data = [(i, pick.normal(size=8).tolist()) for i in range(600)]
    # Ties, unusable vectors and a zero query.
    data += [(600, data[0][1]), (601, None), (602, [None] * 8), (603, [float("nan")] * 8), (604, [0.0] * 8)]
    vectors = spark.createDataFrame(data, "id long, v array<float>").select(
        "id", top_k.scaled_components(F.col("v"), 64).alias("vector")
    )
    usable = {i: np.floor(64 * np.array(v, np.float32).astype(float)) for i, v in data if v and None not in v and v[0] == v[0]}
    want = []
    for q in (i for i in usable if i % 20 == 0 or i == 604):
        ranked = sorted((-(v @ usable[q]), i) for i, v in usable.items() if i != q)[:20]
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(ranked)]
    found = top_k.top_k(vectors, vectors.where("id % 20 = 0 OR id = 604"), 20)
    assert sorted(map(tuple, found.collect())) == sorted(want)


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _valid(kind, match):
    digits = [int(c) for c in match if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in match.split("."))
    if kind == "card":
        luhn = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits[::-1]))
        return 16 <= len(digits) <= 19 and luhn % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def test_personal_data_matches_the_plain_patterns(spark):
    # All persons, numbers and accounts here are made up for the test.
    texts = [
        "a@b.co_x@d.com, é 北 4111 1111 1111 1111. card 4111-1111-1111-1112",
        "1.2.3.4 1.2.3.4.5.6.7.8 999.1.1.1 000255.0.0.1 1.2.3", "+1 (555) 010-4567. +12 +1234567 x@y @z.com a@-.-",
        "pay to DE89 3704 0044 0532 0130 00 or GB82WEST12345698765432, not GB83WEST12345698765432",
        "%%@a.b" * 50, "1 " * 3000, "9" * 30_000, None, "",
    ]
    found = personal_data.find_personal_data(frame(spark, [(i, t, None, None) for i, t in enumerate(texts)]))
    for r in found.collect():
        text = r.text or ""
        for kind, pattern in PATTERNS.items():
            want = [m.span() for m in re.finditer(pattern, text) if _valid(kind, m.group())]
            assert [(s.start, s.end) for s in r.spans if s.kind == kind] == want, (r.doc_id, kind)
        assert sum(s.kind == "iban" for s in r.spans) == (2 if r.doc_id == 3 else 0)


def test_personal_data_in_a_text_full_of_numbers(spark):
    # The address is made up for the test.
    text = "17 x 4093, " * 100_000 + "a@b.co"
    [row] = personal_data.find_personal_data(frame(spark, [(1, text, None, None)])).collect()
    assert [(s.kind, s.start, s.end) for s in row.spans] == [("email", len(text) - 6, len(text))]


def test_fingerprints_estimate_similarity(spark):
    rows_ = frame(spark).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    paired = fingerprints.with_next(fingerprints.with_fingerprints(rows_), "doc_id", ["doc_id", "text", "fingerprint"])
    found = paired.withColumn("near", fingerprints.likeness(F.col("fingerprint"), F.col("next.fingerprint"))).collect()
    assert len(found) == len(rows())
    runs = lambda t: {tuple(t.split()[i : i + 5]) for i in range(max(1, len(t.split()) - 4))}
    following = Counter()
    for r in found:
        a, b = runs(r.text), runs(r.next.text)
        assert abs(r.near - len(a & b) / len(a | b)) < 0.2
        following[r.next.doc_id] += 1
    assert following == Counter(r[0] for r in rows())


def test_mix_stays_within_one_block_of_the_weights(spark):
    data = [(i, None, None, "big" if i % 3 else f"s{i % 5}") for i in range(6000)] + [(6000, None, None, None)]
    weights = {"big": 3.0, "s0": 1.0, "s1": 2.0, "s2": 1.0}
    found = mixing.mix_sources(frame(spark, data), weights, block_documents=10).collect()
    assert sorted(r.doc_id for r in found) == list(range(6001))
    assert len({r.mix_slot for r in found}) == len({(r.source, r.mix_block) for r in found})


def test_documents_keep_the_weights_over_a_long_run(spark):
    """Counted in documents, no source is ever a block off, hot sources included."""
    n, block = 1_000_000, 64
    source = F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("s"), (F.col("id") % 4).cast("string")))
    docs = spark.range(n).select(F.col("id").alias("doc_id"), source.alias("source"))
    weights = {"hot": 4.0, "s0": 2.0, "s1": 2.0, "s2": 1.5, "s3": 0.5}
    mixed = mixing.mix_sources(docs, weights, block_documents=block)
    per_slot = mixed.groupBy("mix_slot", "source").count().orderBy("mix_slot").collect()
    assert sum(r["count"] for r in per_slot) == n
    placed, whole = Counter(), sum(weights.values())
    for r in per_slot:
        if r["count"] < block:
            break
        placed[r.source] += r["count"]
        total = placed.total()
        assert all(abs(placed[s] - total * w / whole) < block for s, w in weights.items())
    assert placed.total() > n / 3


@pytest.mark.parametrize(
    "weights",
    [
        [5.0, 3.0, 1.0, 1.0],
        [19**0.5 * 3] + [1.0] * 19,
        [1.0] * 40 + [0.013, 7.7, 90.0],
        [(i + 1) ** -1.5 for i in range(60)],
    ],
)
def test_every_prefix_keeps_the_exact_weights(spark, monkeypatch, weights):
    monkeypatch.setattr(mixing, "STRETCH", 10)
    shares = np.array(weights) / sum(weights)
    slots = max(4000, int(3.5 / shares.min()))
    data = [(f"s{i}" if i else None, w, int(np.ceil(slots * w / sum(weights))) + 1) for i, w in enumerate(weights)]
    plan = mixing.schedule(spark.createDataFrame(data, "_source string, _weight double, _blocks long")).collect()
    assert Counter(r._source for r in plan) == {s: n for s, _, n in data}
    placed = np.zeros((slots, len(weights)))
    for r in plan:
        if r._slot < slots:
            placed[r._slot, int(r._source[1:]) if r._source else 0] += 1
    assert (placed.sum(axis=1) == 1).all()
    off = placed.cumsum(axis=0) - np.arange(1, slots + 1)[:, None] * shares
    assert abs(off).max() < 1 + 1e-5


def test_more_sources_than_a_stretch_has_slots(spark):
    data = [(i, None, None, f"s{i % 1100}") for i in range(2200)]
    found = mixing.mix_sources(frame(spark, data), block_documents=1).collect()
    assert sorted(r.doc_id for r in found) == list(range(2200))


def test_languages_on_held_out_texts(spark):
    tongue = {"aa": "river stone morning letter glass", "bb": "fluss stein morgen brief glas", "cc": "río piedra mañana carta vidrio"}
    text = lambda lang, i: " ".join(tongue[lang].split()[(i * k) % 5] for k in range(1, 9))
    data = [(i, text(lang, i), lang, "h") for lang in tongue for i in range(40)]
    model = languages.fit(frame(spark, data))
    odd = [(900, None, "aa", "h"), (901, "", None, None), (902, "北京市海淀区中关村大街", None, "h")]
    held = [(100 + i, text(lang, i + 41), "bb" if i == 0 else lang, "h") for lang in tongue for i in range(5)]
    found = {r.doc_id: r for r in languages.identify(frame(spark, held[-5:] + odd), model, declared="lang", levels=["source"]).collect()}
    assert all(found[100 + i].language == "cc" and found[100 + i].recognized for i in range(5))
    assert not any(found[i].recognized for i in (900, 901, 902))
    assert found[900].language == "aa"


def test_rare_languages_stay_in_a_large_table(spark):
    data = [(i, prose(20, i), "aa", None) for i in range(2000)]
    data += [(2000 + i, f"fluss stein morgen brief {i}", "bb", None) for i in range(6)]
    data += [(3000 + i, "río piedra mañana", "cc", None) for i in range(300)]
    data += [(4000 + i, f"sten flod {i}", "dd", None) for i in range(4)]
    assert languages.fit(frame(spark, data), max_documents=100).languages == ("aa", "bb", "cc")


def test_empty_tables_give_empty_results(spark):
    none, path = frame(spark, []), vocabulary_path("byte_bpe_50k.tiktoken")
    model = languages.fit(none)
    for found in (
        token_counts.with_token_counts(none, path),
        bpe.encode_documents(none, path),
        lines.drop_frequent_lines(none),
        near_duplicates.near_duplicates(none),
        repeats.remove_repeats(none),
        personal_data.find_personal_data(none),
        fingerprints.with_next(fingerprints.with_fingerprints(none), "doc_id", ["text"]),
        mixing.mix_sources(none),
        languages.identify(none, model, levels=["source"]),
        top_k.top_k(*[spark.createDataFrame([], "id long, vector array<long>")] * 2),
    ):
        assert found.count() == 0


@pytest.mark.parametrize(
    "operator",
    [
        lines.drop_frequent_lines,
        repeats.remove_repeats,
        mixing.mix_sources,
        lambda docs: languages.identify(docs, languages.fit(docs), levels=["_name"]),
    ],
    ids=["lines", "repeats", "mixing", "languages"],
)
def test_columns_with_names_of_the_operators_come_back(spark, operator):
    own = {c: F.col("doc_id") * 2 for c in ("_row", "_name", "_scores", "_at", "_number")}
    docs = frame(spark).where("doc_id < 20 AND doc_id <> 6").withColumns(own)
    found = operator(docs).collect()
    assert len(found) == docs.count()
    assert all(r[c] == r.doc_id * 2 for r in found for c in own)
