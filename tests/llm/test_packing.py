"""Packed sequences hold every token once, in place, with little padding."""

import numpy as np
import pytest
from texts import documents, empty, sentence
from tokenizers import Tokenizer

from transitlake.llm import packing
from transitlake.llm.tokens import default_tokenizer


def test_cuts_cover_each_length():
    lengths = np.arange(1, 5000)
    owner, start, size = packing.cut_lengths(lengths)
    order = np.lexsort([start, owner])
    owner, start, size = owner[order], start[order], size[order]
    assert (np.bincount(owner, size) == lengths).all()
    first = np.diff(owner, prepend=-1) > 0
    assert (start[first] == 0).all() and (start[1:][~first[1:]] == (start + size)[:-1][~first[1:]]).all()
    share = packing.CAPACITY / (packing.CAPACITY // size)
    assert (share - size).sum() < 0.01 * size.sum()


@pytest.mark.parametrize("capacity", [2048, 100])
def test_sequences_hold_every_token(spark, capacity):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    rows = [(r.doc_id, r.text) for r in documents(spark).collect()]
    rows += [(100 + k, sentence(k, 10 + k * 7 % 900)) for k in range(300)] + [(100, "again"), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = packing.pack(docs, default_tokenizer(), capacity).collect()
    assert len({s.sequence_id for s in got}) == len(got)
    pieces, padding = [], 0
    for s in got:
        ids = np.frombuffer(s.token_ids, "<u4").tolist()
        assert len(ids) == s.n_tokens <= capacity
        assert [p.offset for p in s.pieces] == np.cumsum([0] + [p.length for p in s.pieces]).tolist()[:-1]
        assert sum(p.length for p in s.pieces) == len(ids)
        padding += capacity - len(ids) if len(ids) & (len(ids) - 1) else 0
        pieces += [(p.doc_id, p.doc_tokens, p.start, ids[p.offset:p.offset + p.length]) for p in s.pieces]
    whole = {(i, t): tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in rows}
    assert sum(len(x[3]) for x in pieces) == sum(map(len, whole.values()))
    for (i, _), ids in whole.items():
        own = sorted((x for x in pieces if x[:2] == (i, len(ids))), key=lambda x: x[2])
        assert [t for x in own for t in x[3]] == ids
    assert padding < 0.02 * sum(map(len, whole.values()))
    assert packing.pack(empty(spark), default_tokenizer()).count() == 0
