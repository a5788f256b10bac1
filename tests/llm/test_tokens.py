"""Token ids, packing and addressable codes against plain encoding of whole texts."""

import zlib

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from lendaudit.llm import codes, packing, tokens
from lendaudit.llm.tokens import read_tokenizer, tokenizer_of
from tests.llm.cases import ODD_TEXTS, table, words


def plain(name, texts):
    coder = Tokenizer.from_str(read_tokenizer(name))  # an untouched one
    return [np.array(coder.encode(t or "", add_special_tokens=False).ids + [0], "<u4") for t in texts]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_give_the_ids_of_whole_texts(name):
    coder = tokenizer_of(read_tokenizer(name))

    @settings(max_examples=150, deadline=None)
    @given(st.lists(st.text(alphabet="abI'st. ,\n\t\x1c\x85\xa09é́ΣÅ漢İ", max_size=30), max_size=6))
    def check(texts):
        assert coder.encode(texts) == [x[:-1].tobytes() for x in plain(name, texts)]

    check()
    special = ["<|endoftext|>", "it is<|endoftext|> so.", "x <|startoftext|> y", "<|endoftext| >", "plain words"]
    assert coder.encode(special) == [x[:-1].tobytes() for x in plain(name, special)]
    assert coder.blanks != "unknown"


def test_words_in_steady_use_are_encoded_once(monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_PIECES", 60)
    coder, sent = tokens.TokenIds(read_tokenizer("byte_bpe_50k.json")), []
    whole = coder._encode_whole
    monkeypatch.setattr(coder, "_encode_whole", lambda texts: sent.extend(texts) or whole(texts))
    texts = [f"steady {words(20, i)}\nsteady, steady" for i in range(30)]
    assert [coder.encode([t])[0] for t in texts] == [x[:-1].tobytes() for x in plain("byte_bpe_50k.json", texts)]
    assert sum(t.count(" steady") for t in sent) == 1 and sum(t.count("\nsteady") for t in sent) == 1
    assert len(coder.known) + len(coder.older) < 150


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300), max_size=1500))
def test_codes_give_every_id_back(ids):
    found = codes.Codes(codes.encode(np.array(ids, np.uint32)))
    assert len(found) == len(ids) and found.read(0, len(ids)).tolist() == ids
    for i in range(0, len(ids), 97):
        assert found[i] == ids[i]
        assert found.read(i, min(i + 50, len(ids))).tolist() == ids[i:i + 50]


def test_token_files_hold_all_documents_in_order(spark, scratch_dir):
    texts = ODD_TEXTS + [words(300 + i, i) for i in range(60)] + ["same", "same"]
    docs = table(spark, texts).withColumnRenamed("lang", "start").repartition(5)
    codes.write(docs, read_tokenizer("byte_bpe_50k.json"), scratch_dir + "/ids", segment_ids=2000)
    got = codes.read_documents(spark, scratch_dir + "/ids").orderBy("doc_id").collect()
    start = 0
    for row, ids in zip(got, plain("byte_bpe_50k.json", texts), strict=True):
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_empty_token_files(spark, scratch_dir):
    codes.write(table(spark, []), read_tokenizer("byte_bpe_50k.json"), scratch_dir + "/none")
    assert codes.read_documents(spark, scratch_dir + "/none").count() == 0


def test_bounds_and_best_fit():
    assert packing.least_bins(np.array([60, 60, 60]), 100) == 3
    assert packing.least_bins(np.array([34] * 5), 100) == 3
    assert packing.least_bins(np.array([50, 50, 100]), 100) == 2
    rng = np.random.default_rng(1)
    for _ in range(40):
        sizes = rng.integers(1, 100, 200)
        bins, places, left = packing.best_fit(sizes, 100)
        assert packing.least_bins(sizes, 100) <= len(left) <= 1.25 * sizes.sum() / 100 + 1
        for b in range(len(left)):
            own = np.flatnonzero(bins == b)
            own = own[np.argsort(places[own])]
            assert places[own].tolist() == [0, *np.cumsum(sizes[own])[:-1]] and sizes[own].sum() + left[b] == 100


def test_packing_places_every_piece_once(spark):
    texts = ODD_TEXTS + [words(40 + 37 * i % 900, i) for i in range(200)] + [words(7000, 5)] + ["same"] * 5
    docs = table(spark, texts).withColumnRenamed("lang", "piece")
    rows = packing.pack(docs, read_tokenizer("word_bpe_49k.json"), group_pieces=40).collect()
    wanted = []
    for i, ids in enumerate(plain("word_bpe_49k.json", texts)):
        wanted += [(i + 1, n, a, len(ids[a:a + 2048]), zlib.crc32(ids[a:a + 2048].tobytes())) for n, a in enumerate(range(0, len(ids), 2048))]
    assert sorted(r[:5] for r in rows) == sorted(wanted)
    held = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == held.get(r.sequence_id, 0)
        held[r.sequence_id] = r.offset + r.length
    assert max(held.values()) <= 2048 and len(held) <= 1.02 * sum(held.values()) / 2048 + 2
    assert packing.pack(docs.limit(0), read_tokenizer("word_bpe_49k.json")).count() == 0
