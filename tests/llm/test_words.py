"""Vectorised word splitting and text profiles against plain Python."""

import collections
import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from transitlake.llm import profiles
from transitlake.llm import words as w

TEXTS = st.lists(st.text("aB1 \t\n\x0b.é—#", max_size=40) | st.none(), max_size=6)


def plain_profile(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen, repeated_lines = set(), 0
    for line in text.split("\n"):
        repeated_lines += bool(re.search(r"[^\x20\x09-\x0D]", line)) and line in seen
        seen.add(line)
    windows = collections.Counter(zip(words, words[1:], words[2:]))
    inside = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), repeated_lines, len(inside))


@given(TEXTS)
@settings(max_examples=300, deadline=None)
def test_profile_equals_plain_counts(texts):
    got = profiles.profile(pa.array(texts, pa.string()))
    assert list(zip(*(got[c].tolist() for c in profiles.COUNT_COLUMNS))) == [plain_profile(t) for t in texts]


@given(TEXTS, st.integers(1, 30))
@settings(max_examples=300, deadline=None)
def test_words_are_equal_exactly_if_their_hashes_are(texts, limit):
    by_hash = {}
    for first, end, data, bounds in w.text_slices(pa.array(texts, pa.string()), limit):
        found = w.split_words(data, bounds, w.ALPHANUMERIC)
        words = [bytes(found.data[a:b]).decode() for a, b in zip(found.start, found.end)]
        plain = [x for t in texts[first:end] for x in re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))]
        assert words == plain
        for word, value in zip(words, found.hash.tolist()):
            assert by_hash.setdefault(value, word) == word
    assert len(set(by_hash.values())) == len(by_hash)
