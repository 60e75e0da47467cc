"""Collocations against plain counting of all phrases."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from harvestline.llm import phrases
from harvestline.llm.storage import stored
from tests.llm.corpus import frame, prose


def expected(data, at_least, longest, absorbed=100):
    """{(lang, phrase): (a, l, r, n, score)} by counting every phrase."""
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang, _ in data:
        low = (text or "").translate({c: c + 32 for c in range(65, 91)})
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    found = {}
    for lang, f in counts.items():
        chosen = {p: a for p, a in f.items() if len(p) > 1 and a >= at_least}
        for p, a in chosen.items():
            n = total[lang]
            score, _, l, r = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            held = any(
                len(q) > len(p) and 100 * b >= absorbed * a and any(q[i : i + len(p)] == p for i in range(len(q)))
                for q, b in chosen.items()
            )
            if not held:
                found[lang, " ".join(p)] = (a, l, r, n, score)
    return found


def texts():
    """Made-up texts in which some phrases are frequent and nest in others."""
    data = [(i, f"{prose(20, i)} the Old stone bridge, of GLASS\tand {prose(15, i + 500)}", "en" if i % 3 else None, None) for i in range(90)]
    data += [(200 + i, "na na na na na na\nNA na. über den Fluss; Über den Fluss Ünter", "de", None) for i in range(8)]
    return data + [(300, None, "en", None), (301, "", None, None), (302, " \t\n.,", "de", None), (303, "x " * 5000, "en", None), data[0]]


@pytest.mark.parametrize("block", [1 << 20, 300])
@pytest.mark.parametrize("absorbed", [100, 60])
def test_collocations_match_plain_counting(spark, monkeypatch, block, absorbed):
    monkeypatch.setattr(phrases, "BLOCK", block)
    docs = frame(spark, texts()).withColumn("n", F.lit("clash")).repartition(3)
    found = phrases.collocations(docs, min_count=7, longest=5, absorbed=absorbed).collect()
    assert {(r.lang, r.phrase): (r.a, r.l, r.r, r.n, r.score) for r in found} == expected(texts(), 7, 5, absorbed)
    assert len(found) == len({(r.lang, r.phrase) for r in found})


def test_best_come_first_and_ties_follow_the_phrase(spark):
    found = phrases.collocations(frame(spark, texts()), min_count=7, longest=3)
    want = expected(texts(), 7, 3)
    best = phrases.best_collocations(found, 5).collect()
    for lang in {k[0] for k in want}:
        ranked = sorted((k[1] for k in want if k[0] == lang), key=lambda p: (-want[lang, p][4], -want[lang, p][0], p.encode()))
        assert [r.phrase for r in sorted(best, key=lambda r: r.rank) if r.lang == lang] == ranked[:5]


def test_a_full_filter_changes_nothing(spark, monkeypatch):
    monkeypatch.setattr(phrases, "MOST_BITS", 1 << 15)
    monkeypatch.setattr(phrases, "BITS_EACH", 1)
    found = phrases.collocations(frame(spark, texts()), min_count=7).collect()
    assert {(r.lang, r.phrase) for r in found} == set(expected(texts(), 7, 5))


def test_no_texts_give_no_phrases(spark):
    assert phrases.collocations(frame(spark, [])).count() == 0


def test_runs_of_phrases_are_stored_compactly(spark, monkeypatch):
    written = []

    def keep(*args):
        written.append(stored(*args))
        return written[-1]

    monkeypatch.setattr(phrases, "stored", keep)
    texts = spark.createDataFrame([("en", "a b c")], "lang string, text string")
    phrases.count_phrases(texts, 1, 1)
    assert written[0].inputFiles() and all(f.endswith(".zstd.parquet") for f in written[0].inputFiles())
