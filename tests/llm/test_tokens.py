"""Token ids, their binary blocks and cached counts, as exact round trips."""

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from texts import documents, empty, peak_memory, sentence
from tokenizers import Tokenizer

from transitlake.llm import token_blocks, token_counts
from transitlake.llm.tokens import TextEncoder, default_tokenizer
from transitlake.session import fresh_work_dir


@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300), max_size=1500))
@settings(max_examples=100, deadline=None)
def test_blocks_keep_ids(ids):
    ids = np.array(ids, np.uint32)
    assert (token_blocks.unpack_ids(*token_blocks.pack_ids(ids), len(ids)) == ids).all()


def test_packing_takes_little_more_memory_than_the_ids():
    ids = np.random.default_rng(1).integers(0, 50_000, 1_000_000).astype(np.uint32)
    assert peak_memory(lambda: token_blocks.pack_ids(ids)) < 12 * ids.nbytes
    blocks = token_blocks.pack_ids(ids)
    assert peak_memory(lambda: token_blocks.unpack_ids(*blocks, len(ids))) < 5 * ids.nbytes


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_give_the_ids_of_whole_texts(name):
    path = default_tokenizer(name)
    encoder, plain = TextEncoder(path), Tokenizer.from_file(path)

    @given(st.lists(st.text(" \n\t\xa0\x1ca'sB1.é<|endoftext|>", max_size=20), max_size=5))
    @settings(max_examples=300, deadline=None)
    def same(texts):
        counts, ids = encoder.encode(texts)
        whole = [plain.encode(t, add_special_tokens=False).ids for t in texts]
        assert ids.tolist() == [i for x in whole for i in x]
        assert counts.tolist() == [len(x) for x in whole] == encoder.encode(texts, with_ids=False)[0].tolist()

    same()


def test_documents_come_back_from_the_files(spark):
    docs, tokenizer = documents(spark), Tokenizer.from_file(default_tokenizer())
    path = fresh_work_dir(spark, "blocks")
    token_blocks.write_token_blocks(docs, path, default_tokenizer())
    want, start = [], 0
    for r in sorted(docs.collect(), key=lambda r: r.doc_id):
        ids = np.array(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [2], "<u4")
        want.append((r.doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(tuple(r) for r in token_blocks.stored_documents(spark, path).collect()) == want
    token_blocks.write_token_blocks(empty(spark), path + "-none", default_tokenizer())
    assert token_blocks.stored_documents(spark, path + "-none").count() == 0


def test_counts_are_cached(spark):
    docs, tokenizer = documents(spark), Tokenizer.from_file(default_tokenizer())
    path = fresh_work_dir(spark, "cache")
    first = {tuple(r) for r in token_counts.count_tokens(docs, path, default_tokenizer()).collect()}
    assert first == {(r.doc_id, len((r.text or "").encode()), n, n > 1024) for r in docs.collect()
                     for n in [len(tokenizer.encode(r.text or "", add_special_tokens=False).ids)]}
    rows = spark.read.parquet(path).count()
    assert rows == len({r.text or "" for r in docs.collect()})
    assert {tuple(r) for r in token_counts.count_tokens(docs, path, default_tokenizer()).collect()} == first
    assert spark.read.parquet(path).count() == rows


def test_new_words_are_encoded_together(monkeypatch):
    encoder, given_texts = TextEncoder(default_tokenizer()), []
    encode = encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda texts: given_texts.extend(texts) or encode(texts))
    text = " ".join(f"word{n}.\nNext" for n in range(1000))
    _, ids = encoder.encode([text])
    assert ids.tolist() == encode([text])[0]
    assert len(given_texts) < 20


def test_repeated_words_take_no_object_each():
    encoder, plain = TextEncoder(default_tokenizer()), Tokenizer.from_file(default_tokenizer())
    texts = [sentence(seed, 1000) for seed in range(300)]
    want = [len(plain.encode(t, add_special_tokens=False).ids) for t in texts]
    encoder.encode(texts[:1])
    counts = []
    # A Python string takes over 40 bytes, and its place in a list 8.
    assert peak_memory(lambda: counts.extend(encoder.encode(texts, with_ids=False)[0].tolist())) < 45 * 300 * 1000
    assert counts == want


def test_pieces_beyond_the_memory_are_encoded_anew(monkeypatch):
    monkeypatch.setattr("transitlake.llm.tokens.REMEMBERED", 2000)
    encoder, plain = TextEncoder(default_tokenizer()), Tokenizer.from_file(default_tokenizer())
    for seed in (1, 2, 1, 3):
        texts = [sentence(seed, 30) + f" new{seed}.  two", None, sentence(seed + 1, 200)]
        want = [plain.encode(t or "", add_special_tokens=False).ids for t in texts]
        counts, ids = encoder.encode(texts)
        assert (counts.tolist(), ids.tolist()) == ([len(x) for x in want], sum(want, []))
