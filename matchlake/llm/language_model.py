"""Log-probabilities of texts under an interpolated modified Kneser-Ney n-gram model.

Spark counts the word n-grams of all training texts, three words long unless asked otherwise. They are dealt to
shards by their last word but one: all that a shorter n-gram or a context gets from longer ones then lies in the
same shard, so one task derives it and writes it to the shared checkpoint folder. Only single words are summed up
over shards. Scoring tasks map the tables into memory. The driver sees a few totals and the most frequent words
only; the number of shards follows the number of tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.config import new_workspace, read_input
from matchlake.llm.hash_arrays import look_up, sort_order, write_table
from matchlake.llm.staging import stage
from matchlake.llm.words import mix, slices, split_words

ORDER = 3
SHARD_TOKENS = 1 << 21  # training tokens behind one shard; a task holds the n-grams of one shard
CODES = 1 << 18  # so many frequent words take three bytes on their way to a shard, others take eight more
MANY = 255  # rows of the tables have a byte per number; those with larger numbers lie in a table of their own
_U = np.uint64
# Hash of the closing token; it also stands before the first word of a text.
_END = int(mix(np.array([0xE0D], np.uint64))[0])
_FACTOR = _U(0x9E3779B97F4A7C15)
# What is known of a context: the sum of its followers' counts and how many have count 1, 2, 3 or more. Single
# words have these numbers too, after their count (of different words before them) and their occurrences.
FOLLOWED, FOLLOWERS, CONTEXT = 0, slice(1, 4), 4
COUNT, SEEN, WORD = 0, 1, 2 + CONTEXT
TALLY = 6  # per length: n-grams with count 1, 2, 3, 4, n-grams with any count, and the sum of counts


def _tokens(texts: pa.Array, pads: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of all texts, each text after ``pads`` closing tokens; where the own tokens are, and each text's range of these."""
    words = split_words(texts)
    lengths = np.diff(words.offsets) + 1
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    at = np.arange(offsets[-1]) + pads * (np.repeat(np.arange(len(lengths)), lengths) + 1)
    tokens = np.full(offsets[-1] + pads * len(lengths), _END, np.uint64)
    is_word = np.ones(len(at), bool)
    is_word[offsets[1:] - 1] = False
    tokens[at[is_word]] = words.hashes
    return tokens, at, offsets


def _hash(grams: list[np.ndarray]) -> np.ndarray:
    key = mix(grams[0])
    for word in grams[1:]:
        key = mix(key * _FACTOR + word)
    return key


def _is_in(words: np.ndarray, few: np.ndarray) -> np.ndarray:
    """Which words are among ``few``, a sorted array."""
    if not len(few):
        return np.zeros(len(words), bool)
    return few[np.minimum(np.searchsorted(few, words), len(few) - 1)] == words


def _shards(word: np.ndarray, pair: list[np.ndarray], frequent: np.ndarray, shards: int, first: int = 0) -> np.ndarray:
    """Shards by ``word``; frequent words are spread by ``pair`` over the shards from ``first`` on."""
    shift = _U(65 - shards.bit_length())
    shard = (word >> shift).astype(np.int32)
    spread = np.flatnonzero(_is_in(word, frequent))
    if len(spread):
        shard[spread] = first + (_hash([w[spread] for w in pair]) >> shift).astype(np.int32)
    return shard.astype(np.min_scalar_type(2 * shards))


def _summed(grams: list[np.ndarray], numbers: list[np.ndarray]) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
    """Each n-gram once, by ascending hash, with the sums of its numbers."""
    keys = _hash(grams)
    order = sort_order(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else order
    totals = [np.add.reduceat(row[order], first, dtype=np.int64) if len(keys) else row for row in numbers]
    return [word[order[first]] for word in grams], totals, keys[first]


def _counted(grams: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """Different n-grams and their counts. Equal words before the last become neighbours, so they take little room."""
    order = np.argsort((grams[-2] & _U(0xFFFFFFFF << 32)) | (_hash(grams) >> _U(32)))
    grams = [word[order] for word in grams]
    new = np.logical_or.reduce([word[1:] != word[:-1] for word in grams])
    first = np.flatnonzero(np.concatenate([[True], new]))
    return [word[first] for word in grams], np.diff(first, append=len(order))


def _coded(words: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Places in ``common``, from 1; 0 for other words, and for the rarer of two with the same leading bits."""
    code_of = np.zeros(1 << 21, np.int32)
    code_of[(common >> _U(43))[::-1]] = np.arange(len(common), 0, -1)
    codes = code_of[words >> _U(43)]
    codes[np.concatenate([[_U(0)], common])[codes] != words] = 0
    return codes


def _parcels(
    grams: list[np.ndarray], numbers: list[np.ndarray], shard: np.ndarray, common: np.ndarray
) -> Iterator[tuple[int, int, int, bytes]]:
    """One compressed block for each shard."""
    codes = [_coded(word, common) for word in grams]
    order = np.argsort(shard, kind="stable")
    edges = np.concatenate([[0], np.cumsum(np.bincount(shard))])
    for s in np.flatnonzero(np.diff(edges)):
        part = order[edges[s] : edges[s + 1]]
        own = [code[part] for code in codes]
        others = [word[part[code == 0]] for word, code in zip(grams, own)]
        rows = np.stack([row[part] for row in numbers])
        rows = rows.astype(np.uint8 if rows.max() < 256 else np.int64)
        planes = [plane.astype(np.uint8) for code in own for plane in (code, code >> 8, code >> 16)]
        block = b"".join(x.tobytes() for x in [*planes, *others, rows])
        yield int(s), len(part), len(block), pa.compress(block, codec="zstd", asbytes=True)


def _opened(length: int, rows: int, size: int, raw_size: int, block: pa.Buffer, common: np.ndarray) -> tuple[list, np.ndarray]:
    """N-grams and numbers of a block."""
    raw = np.frombuffer(pa.decompress(block, decompressed_size=raw_size, codec="zstd"), np.uint8)
    planes, at = raw[: 3 * length * size].reshape(length, 3, size).astype(np.int32), 3 * length * size
    words, grams = np.concatenate([[_U(0)], common]), []
    for low, middle, high in planes:
        code = low + (middle << 8) + (high << 16)
        word, other = words[code], np.flatnonzero(code == 0)
        word[other] = np.frombuffer(raw[at : at + 8 * len(other)].tobytes(), np.uint64)
        at += 8 * len(other)
        grams.append(word)
    kind = np.uint8 if len(raw) - at == rows * size else np.int64
    return grams, np.frombuffer(raw[at:].tobytes(), kind).reshape(rows, size)


def _batch(parcels: Iterator[tuple[int, int, int, bytes]], tally: np.ndarray) -> pa.RecordBatch:
    """Blocks as rows; the first row carries ``tally``."""
    shard, size, raw_size, block = map(list, zip(*parcels))
    tallies = [tally.tolist(), *[[0] * len(tally)] * (len(shard) - 1)]
    return pa.RecordBatch.from_arrays(
        [pa.array(shard, pa.int32()), pa.array(size, pa.int64()), pa.array(raw_size, pa.int64()), pa.array(block, pa.binary()),
         pa.array(tallies, pa.list_(pa.int64()))], ["shard", "size", "raw_size", "block", "tally"])


PARCEL = "shard int, size long, raw_size long, block binary, tally array<long>"


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", 16 << 20):
            found = [_tokens(p["text"], 0)[0] for p in slices(part, "text")]
            words, n = np.unique(np.concatenate(found).view(np.int64), return_counts=True)
            yield pa.RecordBatch.from_pydict({"word": words, "n": n})


def _count_longest(order: int, frequent: np.ndarray, common: np.ndarray, shards: int):
    """Count the longest n-grams of each batch of texts.

    Those with a frequent word before the last go to two shards: one tells what follows that word and the one
    before it, the other what stands before the last two words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 8 << 20):
                found = [_tokens(p["text"], order - 1)[:2] for p in slices(part, "text")]
                grams = [np.concatenate([tokens[at - k] for tokens, at in found]) for k in reversed(range(order))]
                del found
                grams, n = _counted(grams)
                shard = _shards(grams[-2], grams[-2:], frequent, shards, first=shards)
                twice = np.flatnonzero(shard >= shards) if order > 2 else ()
                if len(twice):
                    shard = np.concatenate([shard, _shards(grams[-2][twice], [w[twice] for w in grams[-3:-1]], frequent, shards)])
                    *grams, n = (np.concatenate([x, x[twice]]) for x in (*grams, n))
                yield _batch(_parcels(grams, [n], shard, common), np.zeros(0, np.int64))

    return run


def _write(folder: str, table: str, shard: int, keys: np.ndarray, numbers: list[np.ndarray]) -> None:
    many = np.logical_or.reduce([row >= MANY for row in numbers])
    write_table(folder, f"{table}-{shard}", keys, np.stack([np.where(many, MANY, row).astype(np.uint8) for row in numbers], axis=1))
    if many.any():
        write_table(folder, f"many-{table}-{shard}", keys[many], np.stack([row[many] for row in numbers], axis=1))


def _tally(n: np.ndarray) -> list[int]:
    return [*((n == k).sum() for k in (1, 2, 3, 4)), (n > 0).sum(), n.sum()]


def _gathered(batches: Iterator[pa.RecordBatch], length: int, rows: int, common: np.ndarray):
    """Shard, n-grams, numbers and sum of the tallies, for each shard of sorted parcels."""
    parcels = (row for batch in batches for row in zip(*(batch[c] for c in ("shard", "size", "raw_size", "block", "tally"))))
    for shard, own in groupby(parcels, lambda row: row[0].as_py()):
        blocks, tally = [], 0
        for _, size, raw_size, block, more in own:
            tally = tally + more.values.to_numpy()
            if size.as_py():
                blocks.append(_opened(length, rows, size.as_py(), raw_size.as_py(), block.as_buffer(), common))
        found = [[np.concatenate([b[0][k] for b in blocks] or [np.zeros(0, np.uint64)]) for k in range(length)],
                 [np.concatenate([b[1][k] for b in blocks] or [np.zeros(0, np.int64)]) for k in range(rows)]]
        del blocks
        yield shard, found.pop(0), found.pop(), tally  # nothing stays here while the caller works on it


def _store(folder: str, order: int, frequent: np.ndarray, common: np.ndarray, shards: int):
    """Write the n-grams and contexts of each shard, from the longest to pairs, and pass on what pairs add to words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, grams, numbers, _ in _gathered(batches, order, 1, common):
            grams, (n,), keys = _summed(grams, numbers)
            seen, tallies = n, np.zeros((order, TALLY), np.int64)
            for length in range(order, 1, -1):
                if length == 2 and shard < shards:  # what stands before frequent words is known in the other shards only
                    whole = ~_is_in(grams[0], frequent)
                    grams, n, seen, keys = [word[whole] for word in grams], n[whole], seen[whole], keys[whole]
                if (length == 2 or shard < shards) and len(n):
                    _write(folder, f"{length}", shard, keys, [n])
                    tallies[length - 1] = _tally(n)
                follows = [n, n == 1, n == 2, n >= 3]
                if length > 2:
                    if shard < shards:
                        _, contexts, keys = _summed(grams[:-1], follows)
                        _write(folder, f"context-{length - 1}", shard, keys, contexts)
                    # Nothing but the closing token can stand before the first word of a text, so there occurrences count.
                    grams, (n, seen), keys = _summed(grams[1:], [np.where(grams[1] == _END, n, 1), seen])
            (contexts,), follows, _ = _summed(grams[:1], follows)
            (ends,), counts, _ = _summed(grams[1:], [np.ones(len(n), np.int64), seen])
            words = np.concatenate([contexts, ends])
            numbers = np.zeros((WORD, len(words)), np.int64)
            numbers[WORD - CONTEXT :, : len(contexts)], numbers[: WORD - CONTEXT, len(contexts) :] = follows, counts
            parcels = _parcels([words], list(numbers), _shards(words, [], frequent[:0], shards), common) if len(words) else [(0, 0, 0, b"")]
            yield _batch(parcels, tallies.ravel())

    return run


def _store_words(folder: str, common: np.ndarray):
    """Write the single words of each shard, and pass on the tallies."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, words, numbers, tally in _gathered(batches, 1, WORD, common):
            _, numbers, keys = _summed(words, numbers)
            if len(keys):
                _write(folder, "1", shard, keys, numbers)
                tally[:TALLY] += _tally(numbers[COUNT])
            yield pa.RecordBatch.from_arrays([pa.array([tally.tolist()], pa.list_(pa.int64()))], ["tally"])

    return run


def discounts(n1: int, n2: int, n3: int, n4: int) -> list[float]:
    """What to take off counts of 1, 2 and 3 or more, from how many entries have counts 1 to 4.

    Small corpora lack some of these counts; then the discount is 0.5, 1 and 1.5.
    """
    if not (n1 and n2 and n3 and n4):
        return [0.5, 1.0, 1.5]
    y = n1 / (n1 + 2 * n2)
    found = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return [min(max(d, 0.01), k - 0.01) for k, d in enumerate(found, 1)]


def train(texts: DataFrame, order: int = ORDER, shard_tokens: int = SHARD_TOKENS) -> dict:
    """Write the model of ``texts`` to the checkpoint folder; returns where it lies and its totals.

    ``order`` is the length of the longest n-grams, 2 or more. ``shard_tokens`` bounds the memory of a task.
    """
    if order < 2:
        raise ValueError("order must be 2 or more")
    folder = new_workspace(texts.sparkSession, "language-model")
    words = stage(texts.select("text").mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    size = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("vocabulary")).first()
    shards = 1 << max(size["tokens"] // shard_tokens, 7).bit_length()
    top = words.orderBy(F.desc("n"), "word").limit(CODES).toArrow()
    common = top["word"].to_numpy().view(np.uint64)
    # Fewer words than shards can be this frequent.
    frequent = np.sort(common[top["n"].to_numpy() * shards > size["tokens"]])
    grams = texts.select("text").mapInArrow(_count_longest(order, frequent, common, shards), PARCEL)
    single = grams.repartitionById(2 * shards if len(frequent) else shards, F.col("shard")).sortWithinPartitions("shard").mapInArrow(
        _store(folder, order, frequent, common, shards), PARCEL)
    parcels = single.repartitionById(shards, F.col("shard")).sortWithinPartitions("shard").mapInArrow(
        _store_words(folder, common), "tally array<long>")
    sums = stage(parcels).agg(
        *(F.coalesce(F.sum(F.get("tally", F.lit(i))), F.lit(0)) for i in range(TALLY * order))).first()
    tallies = [sums[TALLY * k : TALLY * (k + 1)] for k in range(order)]  # of single words first
    of_words = discounts(*tallies[0][:4])
    once, twice, _, _, different, total = tallies[0]
    spare = sum(d * n for d, n in zip(of_words, (once, twice, different - once - twice))) / total if total else 1.0
    return {
        "folder": folder, "order": order, "shards": shards, "frequent": frequent, "tokens": size["tokens"],
        "vocabulary": size["vocabulary"], "discounts": [discounts(*t[:4]) for t in tallies], "total": total,
        "unknown": spare / (size["vocabulary"] + 1)}


def _numbers(model: dict, table: str, shard: np.ndarray, grams: list[np.ndarray], rows: int) -> np.ndarray:
    """Stored numbers of n-grams in any order."""
    keys = _hash(grams)
    found = look_up(model["folder"], table, shard, keys, rows).astype(np.int64)
    many = np.flatnonzero(found[:, 0] == MANY)
    if len(many):
        found[many] = look_up(model["folder"], f"many-{table}", shard[many], keys[many], 8 * rows).view(np.int64)
    return found.T


def _chances(model: dict, tokens: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each token after those before it, and its occurrences in the training texts."""
    frequent, shards = model["frequent"], model["shards"]
    words = _numbers(model, "1", _shards(tokens, [], frequent[:0], shards), [tokens], WORD)
    chance = seen = None
    for length in range(1, model["order"] + 1):
        grams = [tokens[at - k] for k in reversed(range(length))]
        if length == 1:
            n = words[COUNT, at]
        elif length == 2:
            (n,) = _numbers(model, "2", _shards(grams[0], grams, frequent, shards, first=shards), grams, 1)
            context = words[2:, at - 1]
        else:
            shard = _shards(grams[-2], grams[-3:-1], frequent, shards)
            (n,) = _numbers(model, f"{length}", shard, grams, 1)
            context = _numbers(model, f"context-{length - 1}", shard, grams[:-1], CONTEXT)
        taken = np.array([0.0, *model["discounts"][length - 1]])[np.minimum(n, 3)]
        if length == 1:
            chance, seen = (n - taken) / max(model["total"], 1) + model["unknown"], words[SEEN, at]
        else:
            freed = sum(d * n for d, n in zip(model["discounts"][length - 1], context[FOLLOWERS]))
            chance = np.where(context[FOLLOWED] > 0, (n - taken + freed * chance) / np.maximum(context[FOLLOWED], 1), chance)
    return chance, seen


def score(docs: DataFrame, model: dict) -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score, score`` per row: log10 probabilities of whole texts.

    ``base_score`` is that of an add-half unigram model.
    """
    total, vocabulary = model["tokens"], model["vocabulary"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 8 << 20):
                tokens, at, offsets = _tokens(part["text"], model["order"] - 1)
                chance, seen = _chances(model, tokens, at)
                base = np.log10((seen + 0.5) / (total + 0.5 * (vocabulary + 1)))
                sums = [np.add.reduceat(x, offsets[:-1]) for x in ((seen > 0).astype(np.int64), base, np.log10(chance))]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part["doc_id"], "n_tokens": np.diff(offsets), "n_known": sums[0],
                    "base_score": sums[1], "score": sums[2]})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, n_known long, base_score double, score double")


def is_held_out() -> Column:
    """A fifth of the ids, kept from training to measure the model."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))


def score_documents(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """Train on the documents that are not held out, and score all of them.

    Tokens are words with A-Z as a-z, then a closing token; NULL and empty texts have that one only.
    Repeated rows count as often as they occur, and rows without ``doc_id`` are trained on. An
    empty table gives an empty result. Other columns are ignored.
    """
    model = train(docs.where(~is_held_out()), order)
    return score(docs, model).withColumns({"held_out": is_held_out(), "train_tokens": F.lit(model["tokens"]).cast("long")})


def run_language_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of the whole ``documents`` table."""
    return score_documents(read_input(spark, sf_dir, "documents")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
