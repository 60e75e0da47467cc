"""Packed sequences against the tokenizer library."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from harvestline.llm import packing, queries, tokenizers
from harvestline.llm.tokenizers import vocabulary_path
from tests.llm.corpus import frame, prose, rows

ODD_TEXTS = [
    "Don't say \"he'll\", we're 3.14,15 km away!? <|endoftext|>, <|startoftext|>a.",
    "ΣΑΣ ΟΔΟΣ, İstanbul. été, ́x ;̸ a b c\tTab\x0bv",
    "北京市，海淀区。Ünïcödé... ¿qué? ǅungla, n°5 ½ x²,\r\n\r\n end",
    "a" * 3000 + "," + "b, " * 500,
]


def test_word_encoder_equals_the_library(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(tokenizers.WordEncoder, "REMEMBERED", 2000)
    monkeypatch.setattr(tokenizers.WordEncoder, "AT_ONCE", 5000)
    path = vocabulary_path("word_bpe_49k.json")
    library, own = Tokenizer.from_file(path), tokenizers.WordEncoder(path)
    texts = [r[1] for r in rows()] + ODD_TEXTS
    for text, ids in zip(texts, own.encode(pa.array(texts)), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("longest", [16, 4096])
def test_pieces_make_up_the_documents(spark, longest):
    path = vocabulary_path("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    docs = frame(spark).repartition(3)
    found = packing.pack_documents(docs, path, longest=longest).collect()
    assert sorted(r.sequence_id for r in found) == list(range(len(found)))
    by_sequence = [r.length for r in sorted(found, key=lambda r: r.sequence_id)]
    assert by_sequence == sorted(by_sequence, reverse=True)
    twice = rows()[-1][0]
    for own, text in {r[0]: r[1] for r in rows()}.items():
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        pieces = sorted((r for r in found if r.doc_id == own), key=lambda r: r.start)
        pieces = pieces[::2] if own == twice else pieces
        at = 0
        for r in pieces:
            assert (r.start, r.doc_tokens) == (at, len(ids)) and r.length & (r.length - 1) == 0 and r.length <= longest
            assert r.token_ids == ids[at : at + r.length]
            assert r.ids_crc32 == zlib.crc32(np.array(r.token_ids, "<u4").tobytes())
            at += r.length
        assert at == len(ids)


def test_unusual_input(spark):
    path = vocabulary_path("word_bpe_49k.json")
    assert packing.pack_documents(frame(spark, []), path).count() == 0
    [row] = packing.pack_documents(frame(spark, [(None, None, None, None)]), path).collect()
    assert (row.doc_id, row.length, row.token_ids) == (None, 1, [2])
    with pytest.raises(ValueError):
        packing.pack_documents(frame(spark, []), path, longest=100)


def test_packed_sequences_report(spark, tmp_path):
    frame(spark, [(1, prose(50, 1), None, None)]).write.parquet(str(tmp_path / "documents.parquet"))
    found = queries.packed_sequences(spark, str(tmp_path)).collect()
    assert sum(r.length for r in found) == found[0].doc_tokens
    assert found[0].asDict().keys() == {"doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"}


def test_tasks_of_a_worker_share_what_they_know_of_a_vocabulary():
    path = vocabulary_path("word_bpe_49k.json")
    assert tokenizers.word_encoder(path) is tokenizers.word_encoder(path)
