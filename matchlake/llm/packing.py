"""Pack tokenised documents into training sequences of equal attention cost.

Each task packs its own documents in groups of about ``GROUP_TOKENS`` tokens, so nothing is shuffled.
Within a group, documents are taken in descending length and each goes to the sequence with the
lowest estimated cost that still has room; a document that fits nowhere whole is cut.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.config import read_input
from matchlake.llm.words import slices

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
SEQUENCE_TOKENS = 4096
GROUP_TOKENS = 1 << 20
CACHED_WORDS = 800_000
# Apostrophes stay: they begin words such as 's.
_BEFORE_PUNCTUATION = r"([\pL\pN])([!-&(-/:-@\[-`{-~])"
PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"


class WordTokenizer:
    """Token ids of many texts at once, for a tokenizer whose words never span white space.

    Each distinct word is encoded once and its ids are kept, up to ``CACHED_WORDS`` words; then the
    memory starts afresh. The tokenizer ignores ASCII case and always cuts between a letter or digit
    and following punctuation, so words are folded and cut there first: fewer differ.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._any = Tokenizer.from_file(path)
        self._ascii = Tokenizer.from_file(path)
        self._ascii.normalizer = None  # would change nothing in lower-case ASCII words
        added = [token.content for token in self._any.get_added_tokens_decoder().values()]
        self._added = "|".join(map(re.escape, added)) or "$^"
        self._forget()

    def _forget(self) -> None:
        self._place: dict[str, int] = {}
        self._counts = np.zeros(0, np.int64)
        self._flat = np.zeros(0, np.uint32)

    def _places(self, words: list[str]) -> np.ndarray:
        new = [w for w in words if w not in self._place]
        if len(self._place) + len(new) > CACHED_WORDS:
            self._forget()
            new = words
        for tokenizer, part in ((self._ascii, [w for w in new if w.isascii()]), (self._any, [w for w in new if not w.isascii()])):
            ids = [e.ids for e in tokenizer.encode_batch_fast(part, add_special_tokens=False)]
            self._place.update(zip(part, range(len(self._place), len(self._place) + len(part))))
            self._counts = np.append(self._counts, np.fromiter(map(len, ids), np.int64, len(ids)))
            self._flat = np.append(self._flat, np.fromiter(chain.from_iterable(ids), np.uint32))
        return np.fromiter(map(self._place.__getitem__, words), np.int64, len(words))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and each text's range in it. NULL counts as empty.

        Texts that hold one of the tokenizer's added tokens, such as an end mark, are encoded whole.
        """
        whole = np.flatnonzero(pc.match_substring_regex(texts.fill_null(""), self._added, ignore_case=True).to_numpy(zero_copy_only=False))
        if len(whole):
            parts, begin = [], 0
            for i in whole.tolist():
                parts += [self._by_word(texts.slice(begin, i - begin)), self._any.encode(texts[i].as_py(), add_special_tokens=False).ids]
                begin = i + 1
            parts.append(self._by_word(texts.slice(begin)))
            ids = [part[0] if isinstance(part, tuple) else np.array(part, np.uint32) for part in parts]
            sizes = [np.diff(part[1]) if isinstance(part, tuple) else [len(part)] for part in parts]
            return np.concatenate(ids), np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype(np.int64)
        return self._by_word(texts)

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not len(texts):
            return np.empty(0, np.uint32), np.zeros(1, np.int64)
        cut = pc.replace_substring_regex(pc.ascii_lower(texts.fill_null("")), _BEFORE_PUNCTUATION, r"\1 \2")
        split = pc.ascii_split_whitespace(cut)
        words = split.flatten().dictionary_encode()
        places = self._places(words.dictionary.to_pylist())[words.indices.to_numpy()]
        counts = self._counts[places]
        begins = (np.cumsum(self._counts) - self._counts)[places]
        ends = np.concatenate([[0], np.cumsum(counts)])
        ids = self._flat[np.repeat(begins - ends[:-1], counts) + np.arange(ends[-1])]
        return ids, ends[split.offsets.to_numpy() - split.offsets[0].as_py()]


@lru_cache(maxsize=1)
def tokenizer_at(path: str) -> WordTokenizer:
    """One tokenizer for each Python process, so that tasks share what is known of words."""
    return WordTokenizer(path)


def sequence_sizes(tokens: int, size: int) -> np.ndarray:
    """Sequences that ``tokens`` tokens fill completely: full ones, then falling powers of two."""
    rest = tokens % size
    return np.array([size] * (tokens // size) + [1 << b for b in reversed(range(size.bit_length())) if rest >> b & 1], np.int64)


def assign(lengths: np.ndarray, size: int, linear: float, quadratic: float) -> list[tuple[int, int, int, int, int]]:
    """``(document, start, length, sequence, offset)`` of every piece.

    A piece of ``n`` tokens costs ``linear * n + quadratic * n * n``: attention grows with the square.
    """
    room = sequence_sizes(int(lengths.sum()), size)
    used, cost, pieces = np.zeros(len(room), np.int64), np.zeros(len(room)), []
    for doc in np.argsort(-lengths, kind="stable"):
        start, left = 0, int(lengths[doc])
        while left:
            fits = np.flatnonzero(room >= left)
            to = int(fits[cost[fits].argmin()]) if len(fits) else int(room.argmax())
            n = min(left, int(room[to]))
            pieces.append((int(doc), start, n, to, int(used[to])))
            used[to] += n
            room[to] -= n
            cost[to] += linear * n + quadratic * n * n
            start, left = start + n, left - n
    return pieces


def _pack(tokenizer_path: str, size: int, linear: float, quadratic: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_at(tokenizer_path)
        next_sequence = TaskContext.get().partitionId() << 32
        doc_ids: list = []
        tokens: list[np.ndarray] = []
        held = 0

        def packed() -> pa.RecordBatch:
            nonlocal next_sequence
            lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
            pieces = assign(lengths, size, linear, quadratic)
            doc, start, length, sequence, offset = np.array(pieces, np.int64).T
            out = pa.RecordBatch.from_pydict({
                "doc_id": pa.array([doc_ids[d] for d in doc], pa.int64()), "start": start, "length": length,
                "doc_tokens": lengths[doc], "sequence_id": sequence + next_sequence, "offset": offset,
                "token_ids": pa.array([tokens[d][s : s + n].tobytes() for d, s, n, _, _ in pieces], pa.binary()),
            })
            next_sequence += int(sequence.max()) + 1
            return out

        for batch in batches:
            for part in slices(batch, "text", 4 << 20):
                ids, ends = tokenizer.encode(part["text"])
                for doc_id, a, b in zip(part["doc_id"].to_pylist(), ends[:-1], ends[1:]):
                    doc_ids.append(doc_id)
                    tokens.append(np.append(ids[a:b], np.uint32(END_ID)))
                    held += int(b - a) + 1
                    if held >= GROUP_TOKENS:
                        yield packed()
                        doc_ids, tokens, held = [], [], 0
        if tokens:
            yield packed()

    return run


def pack_documents(
    docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS, linear: float = 1.0, quadratic: float = 1 / 4096
) -> DataFrame:
    """Pieces of all ``docs`` (``doc_id, text``), placed in sequences of at most ``size`` tokens.

    ``size`` is a power of two. A document's tokens are those of its text and a closing id; each lies
    in exactly one piece. ``token_ids`` holds a piece's ids as little-endian unsigned 32-bit numbers.
    The tokens of a group that do not fill a sequence go to shorter ones whose sizes are powers of
    two, so no sequence needs padding.

    NULL and empty texts have the closing id only. Repeated rows are packed as often as they occur,
    and a row without ``doc_id`` keeps its NULL. Other columns are ignored.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _pack(tokenizer_path, size, linear, quadratic), PIECES)


def run_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Packed pieces of the whole ``documents`` table, each with a checksum of its ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_documents(read_input(spark, sf_dir, "documents"), path).select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
