"""Find license notices in documents: MinHash bands over text windows, confirmed by shingle containment.

Windows of ``2 * STEP`` word 5-grams overlap by half. A window and a notice become a candidate when one
of ``BANDS`` MinHash values agrees. Even a notice of a single 5-gram, a sixteenth of its window, is
retrieved with a chance of ``1 - (15 / 16) ** 160``, more than 99.99 %.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.config import read_input
from matchlake.llm.license_texts import NOTICES
from matchlake.llm.words import slices, split_words

SHINGLE = 5
STEP = 8
BANDS = 160
MIN_CONTAINED = 0.8
_U = np.uint64
_FACTORS = np.random.default_rng(11).integers(0, 1 << 63, BANDS, dtype=np.uint64) * _U(2) + _U(1)


def _scan(notices: list[tuple[str, str]]):
    shingles = [split_words(pa.array([text])).bare().ngrams(SHINGLE)[0] for _, text in notices]
    if short := [text for (_, text), s in zip(notices, shingles) if not len(s)]:
        raise ValueError(f"notices need {SHINGLE} words: {short}")
    signs = np.array([[(s * f).min() for s in shingles] for f in _FACTORS])
    sets = [np.unique(s) for s in shingles]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part["text"]).bare()
                grams, at = words.ngrams(SHINGLE)
                bounds = np.searchsorted(at, words.offsets)
                counts = np.diff(bounds)
                blocks = -(-counts // STEP)
                text = np.repeat(np.arange(len(counts)), blocks)
                nth = np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
                begin = bounds[:-1][text] + nth * STEP
                found = set()
                if len(begin):
                    last = np.append(text[1:] != text[:-1], True)
                    candidates = np.zeros((len(begin), len(notices)), bool)
                    for factor, sign in zip(_FACTORS, signs):
                        low = np.minimum.reduceat(grams * factor, begin)
                        low[:-1] = np.where(last[:-1], low[:-1], np.minimum(low[:-1], low[1:]))
                        hits = np.flatnonzero(np.isin(low, sign))
                        if len(hits):
                            candidates[hits] |= low[hits, None] == sign
                    for window in np.flatnonzero(candidates.any(1)):
                        t, shares = int(text[window]), {}
                        for notice in np.flatnonzero(candidates[window]):
                            own = sets[notice]
                            low = max(bounds[t], begin[window] - len(own))
                            near = grams[low : min(bounds[t + 1], begin[window] + 2 * STEP + len(own))]
                            held = np.isin(own, near).sum()
                            if held >= MIN_CONTAINED * len(own):
                                shares[notices[notice][0]] = max(held, shares.get(notices[notice][0], 0))
                        best = max(shares.values(), default=0)  # versions differ in a few words, or one begins like another
                        found |= {(t, name) for name, held in shares.items() if held == best}
                names = [[] for _ in range(part.num_rows)]
                for t, name in sorted(found):
                    names[t].append(name)
                yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"], "licenses": pa.array(names, pa.list_(pa.string()))})

    return run


def find_licenses(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """``doc_id, licenses`` for every row of ``docs``: identifiers of the notices in its text, sorted.

    A notice counts when a text holds at least ``MIN_CONTAINED`` of its distinct word 5-grams near
    each other; of several such notices near one place, the one of which it holds most 5-grams. A-Z count as
    a-z, and marks at the end of words are ignored.

    NULL, empty and short texts have none. Repeated rows and NULL ids pass through; other columns
    are ignored.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _scan(notices), "doc_id long, licenses array<string>")


def run_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License notices of the whole ``documents`` table."""
    return find_licenses(read_input(spark, sf_dir, "documents"))
