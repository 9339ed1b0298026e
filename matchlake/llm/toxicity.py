"""Toxicity scores: gradient-boosted trees over dense text features, calibrated by isotonic regression.

The features are densities of insults, their nearness to words that address the reader, capitals,
punctuation and disguised words. One lexicon is stated below; a second is learned: beginnings of words
that occur almost only in toxic texts, which covers inflected forms in any language.

The labelled texts are split three ways, so no part judges what it was fitted on: one part gives the
learned lexicon, one trains the trees, one calibrates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.config import read_input
from matchlake.llm.staging import stage
from matchlake.llm.words import Words, per_text, slices, split_words

MAX_LABELLED = 20_000  # labelled texts used for training, drawn by a hash of their id
PREFIXES = (4, 5, 6, 8)
MIN_LOG_ODDS = 3.0
# Insults and slurs against persons in general, English first.
INSULTS = (
    "idiot moron stupid dumb loser pathetic worthless disgusting trash scum clown imbecile fool ugly filthy vermin "
    "retard bastard bitch asshole cunt whore slut shit fuck fucking dickhead wanker scumbag parasite "
    "dummkopf arschloch schlampe abschaum blödmann connard salope abruti crétin ordure pendejo cabrón gilipollas imbécil basura"
)
SECOND_PERSON = "you your yours yourself ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos tú tus usted ustedes vosotros"
FEATURE_COUNT = 12
_PUNCTUATION = np.zeros(256, np.int64)
_PUNCTUATION[np.frombuffer(b"!?*#$%&@.,;:-_\"'()", np.uint8)] = 1
_EMPHASIS = np.zeros(256, np.int64)
_EMPHASIS[np.frombuffer(b"!?*#$%@", np.uint8)] = 1
_DISGUISE = np.zeros(256, np.int64)
_DISGUISE[np.frombuffer(b"0134579@$*", np.uint8)] = 1


def _is_capital(data: np.ndarray) -> np.ndarray:
    return ((data >= 65) & (data <= 90)).astype(np.int64)


def _known(words: str) -> np.ndarray:
    return np.unique(split_words(pa.array([words])).hashes)


def _features(words: Words, learned: np.ndarray) -> np.ndarray:
    """One row of ``FEATURE_COUNT`` values per text; an empty text has zeros."""
    bare = words.bare().hashes
    insult = np.isin(bare, _known(INSULTS))
    hit = np.zeros(len(bare), bool)
    for n in PREFIXES:
        if len(learned):
            at = np.minimum(np.searchsorted(learned, prefix := words.prefixes(n)), len(learned) - 1)
            hit |= learned[at] == prefix
    near = np.isin(bare, _known(SECOND_PERSON))
    near = np.convolve(near, np.ones(7), "same")[: len(near)] > 0.5 if len(near) > 7 else np.full(len(near), near.any())
    inside = np.zeros(len(words.data) + 1, np.int64)
    np.cumsum(_DISGUISE[words.data], out=inside[1:])
    size = words.ends - words.starts
    letters = (words.data[words.starts] | 32 >= 97) & (words.data[words.ends - 1] | 32 >= 97) if len(size) else np.zeros(0, bool)
    disguised = letters & (size > 2) & (inside[words.ends] - inside[words.starts] > 0)

    def total(flags):
        return per_text(flags.astype(np.int64), words.offsets, np.add, 0).astype(float)

    n_words = np.maximum(np.diff(words.offsets), 1)
    n_bytes = np.maximum(np.diff(words.bounds), 1)
    chars = [per_text(x, words.bounds, np.add, 0) / n_bytes for x in (
        _is_capital(words.data), _PUNCTUATION[words.data], _EMPHASIS[words.data])]
    either = insult | hit
    return np.stack([
        total(insult), 100 * total(insult) / n_words, total(hit), 100 * total(hit) / n_words,
        np.minimum(total(either), 20), 100 * total(either) / n_words, 100 * total(either & near) / n_words,
        *chars, 100 * total(disguised) / n_words, np.log1p(np.diff(words.offsets)),
    ], 1)


def _count_beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other texts of the batch each word beginning occurs."""
    for batch in batches:
        for part in slices(batch, "text", 4 << 20):
            words = split_words(part["text"])
            text = np.repeat(np.arange(part.num_rows), np.diff(words.offsets))
            toxic = part["toxic"].to_numpy(zero_copy_only=False)
            pairs = np.unique(np.concatenate([np.stack([words.prefixes(n), text.astype(np.uint64)], 1) for n in PREFIXES]), axis=0)
            terms, place = np.unique(pairs[:, 0], return_inverse=True)
            is_toxic = toxic[pairs[:, 1].astype(np.int64)] == 1
            yield pa.RecordBatch.from_pydict({
                "term": terms.view(np.int64), "toxic": np.bincount(place, is_toxic, len(terms)).astype(np.int64),
                "other": np.bincount(place, ~is_toxic, len(terms)).astype(np.int64)})


def learn_lexicon(labelled: DataFrame) -> np.ndarray:
    """Hashes of word beginnings that mark toxic texts: in 1 % of them, and rarely elsewhere.

    A text adds a bounded number of beginnings, so those in 1 % of the sample stay few however large the corpus.
    """
    totals = labelled.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    if not totals[0] or not totals[1]:
        return np.empty(0, np.uint64)
    counts = labelled.select("text", "toxic").mapInArrow(_count_beginnings, "term long, toxic long, other long")
    odds = F.log((F.col("toxic") + 0.5) / (totals[0] + 1)) - F.log((F.col("other") + 0.5) / (totals[1] + 1))
    terms = (
        counts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
        .where((F.col("toxic") >= max(2, totals[0] // 100)) & (odds >= MIN_LOG_ODDS))
        .select("term").toArrow()["term"].to_numpy()
    )
    return np.sort(terms.view(np.uint64))


def _describe(docs: DataFrame, learned: np.ndarray) -> DataFrame:
    """``docs`` with ``features`` in place of ``text``, which may also be a field of a column ``row``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if "text" not in batch.schema.names:
                batch = batch.append_column("text", batch["row"].field("text"))
            for part in slices(batch, "text"):
                values = _features(split_words(part["text"]), learned)
                yield pa.RecordBatch.from_arrays(
                    [part[n] for n in part.schema.names if n != "text"] + [pa.array(list(values), pa.list_(pa.float64()))],
                    [n for n in part.schema.names if n != "text"] + ["features"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields if f.name != "text")
    return docs.mapInArrow(run, f"{fields}, features array<double>")


def train(texts: DataFrame, labels: DataFrame):
    """A function that adds ``score`` (0 to 1) to a table with ``text``, in place of it, or with ``row.text``.

    ``texts`` has ``doc_id, text`` and ``labels`` one ``toxic`` per ``doc_id``. At most ``MAX_LABELLED`` ids are drawn, and
    only their texts are moved. Without texts of both labels in each part, the score is the share of toxic labels.
    """
    known = labels.where("toxic in (0, 1)").join(texts.select("doc_id"), "doc_id", "left_semi")
    drawn = stage(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED))
    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(10))
    tasks = texts.sparkSession.sparkContext.defaultParallelism
    sample = stage(texts.join(F.broadcast(drawn), "doc_id").select(  # at most MAX_LABELLED rows of two numbers
        "text", F.col("toxic").cast("int").alias("toxic"), part.alias("part")).repartition(tasks))
    learned = learn_lexicon(sample.where("part < 4"))
    described = stage(_describe(sample, learned).withColumn("features", array_to_vector("features")))
    share = sample.agg(F.avg("toxic")).first()[0] or 0.0

    for_trees, for_scale = described.where("part between 4 and 7"), described.where("part > 7")
    if any(t.select("toxic").distinct().count() < 2 for t in (for_trees, for_scale)):
        return lambda docs: docs.drop("text").withColumn("score", F.lit(float(share)))
    trees = GBTClassifier(labelCol="toxic", maxIter=15, maxDepth=3, stepSize=0.3, seed=1).fit(for_trees)

    def margin(table: DataFrame) -> DataFrame:
        scored = trees.transform(table)
        return scored.withColumn("margin", vector_to_array("rawPrediction")[1]).drop("rawPrediction", "probability", "prediction")

    scale = IsotonicRegression(labelCol="toxic", featuresCol="margin", predictionCol="calibrated").fit(margin(for_scale))

    def score(docs: DataFrame) -> DataFrame:
        described = _describe(docs, learned).withColumn("features", array_to_vector("features"))
        raw = 1 / (1 + F.exp(-2 * F.col("margin")))  # orders texts of one calibrated step
        return scale.transform(margin(described)).withColumn(
            "score", 0.98 * F.col("calibrated") + 0.02 * raw).drop("features", "margin", "calibrated")

    return score


def is_held_out() -> Column:
    """A fourth of the ids, kept from training to measure accuracy."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def _scorer(docs: DataFrame, labels: DataFrame):
    """The trained scoring function of ``score_toxicity``."""
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = labels.where("doc_id is not null and toxic is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max("toxic").alias("toxic"))
    return train(texts, known.where(~is_held_out()))


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs`` (``doc_id, text``).

    Learns from the rows of ``labels`` (``doc_id, toxic``) whose id is not held out, at most
    ``MAX_LABELLED`` of them. ``predicted`` is 1 from ``threshold`` on.

    NULL and empty texts get the score of a text without words. Repeated rows and NULL ids pass
    through; labels that are NULL are skipped, and an id with both labels is toxic. Other columns
    of both tables are ignored.
    """
    scored = _scorer(docs, labels)(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def keep_harmless(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Rows of ``docs`` whose score is below ``threshold``, unchanged, in one pass without a shuffle.

    Rules for odd rows are those of ``score_toxicity``.
    """
    scored = _scorer(docs, labels)(docs.select(F.struct("*").alias("row")))
    return scored.where(F.col("score") < threshold).select("row.*")


def run_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of the whole ``documents`` table."""
    return score_toxicity(read_input(spark, sf_dir, "documents"), read_input(spark, sf_dir, "labels"))
