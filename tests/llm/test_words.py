"""Word hashing against Python's own splitting."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from matchlake.llm.words import slices, split_words

TEXT = st.one_of(st.none(), st.text(alphabet=st.sampled_from("aAbZé \t\n\x0b\x1c.,ß"), max_size=30))


@settings(max_examples=200, deadline=None)
@given(st.lists(TEXT, max_size=6), st.booleans())
def test_words_equal_python_split(texts, fold):
    words = split_words(pa.array(texts, pa.string()), fold)
    want = [(t or "").encode().lower().split() if fold else (t or "").encode().split() for t in texts]
    got = [bytes(words.data[a:b]) for a, b in zip(words.starts, words.ends)]
    assert [w.lower() if fold else w for w in got] == [w for t in want for w in t]
    assert words.offsets.tolist() == [sum(map(len, want[:i])) for i in range(len(want) + 1)]
    by_word = {}
    for word, h in zip([w for t in want for w in t], words.hashes.tolist()):
        by_word.setdefault(word, set()).add(h)
    assert all(len(v) == 1 for v in by_word.values()) and len(set.union(set(), *by_word.values())) == len(by_word)


def test_slices_keep_every_row():
    batch = pa.RecordBatch.from_pydict({"text": pa.array(["a" * 50, None, "", "b" * 500, "c"])})
    parts = list(slices(batch, "text", 60))
    assert [t for p in parts for t in p["text"].to_pylist()] == batch["text"].to_pylist() and len(parts) > 1
