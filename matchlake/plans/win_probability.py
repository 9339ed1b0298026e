"""The radiant side's chance to win from its gold lead, fitted for each minute and tested on later matches."""

from __future__ import annotations

import datetime as _dt
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.config import read_input, stage
from matchlake.operators.records import value_map
from matchlake.operators.snapshots import with_name_ids
from matchlake.plans.bronze import newest_documents

LEADS = {"chance_behind": -5.0, "chance_even": 0.0, "chance_ahead": 5.0}  # in thousands of gold
MAX_STEPS = 100


def _number(value: Column) -> Column:
    """A variant's number; NULL for text and other values."""
    text = F.to_json(value)
    return F.when(text.rlike("^-?[0-9]"), text.try_cast("double"))


def gold_leads(snapshots: DataFrame, test_from: _dt.datetime) -> DataFrame:
    """``minute, lead`` (thousands), ``won`` (0 or 1) and ``test`` for each minute of each newest match document with a result."""
    docs = newest_documents(with_name_ids(snapshots), "matches", kinds="{").select(value_map(F.col("body")).alias("doc"))
    doc = F.col("doc")
    start = _number(doc["start_time"])
    games = docs.select(F.to_json(doc["radiant_win"]).alias("won"), start.alias("start"),
                        F.from_json(F.to_json(doc["radiant_gold_adv"]), "array<variant>").alias("leads"))
    first = test_from.replace(tzinfo=_dt.timezone.utc).timestamp()
    return games.where("won in ('true', 'false') and start is not null").select(
        F.posexplode("leads").alias("minute", "lead"), (F.col("won") == "true").cast("int").alias("won"), (F.col("start") >= first).alias("test")
    ).withColumn("lead", _number(F.col("lead")) / 1000).where("lead is not null")


def _softplus(z: Column) -> Column:
    """log(1 + exp(z)) for any z."""
    return F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z)))


def _with_line(rows: DataFrame, lines: dict[int, tuple[float, float]]) -> DataFrame:
    """Add each minute's ``a`` and ``b``. There is one line per minute of the longest match."""
    table = rows.sparkSession.createDataFrame([(m, *map(float, line)) for m, line in lines.items()], "minute int, a double, b double")
    return rows.join(table, "minute")


def fit_lines(rows: DataFrame) -> dict[int, tuple[float, float]]:
    """For each minute the a and b that make ``won`` likeliest with chance 1 / (1 + exp(-(a + b * lead))), less (a² + b²) / 2.

    Newton's method for all minutes together: a pass over the rows sums up gradient and curvature per minute. A step
    that does not help a minute is halved.
    """
    z = F.col("a") + F.col("b") * F.col("lead")
    p, x = 1 / (1 + F.exp(-z)), F.col("lead")
    sums = {"value": F.col("won") * z - _softplus(z), "ga": F.col("won") - p, "gb": (F.col("won") - p) * x,
            "haa": p * (1 - p), "hab": p * (1 - p) * x, "hbb": p * (1 - p) * x * x}
    lines = {r["minute"]: (0.0, 0.0) for r in rows.select("minute").distinct().collect()}
    best: dict[int, tuple[float, tuple[float, float], tuple[float, float]]] = {}  # value, line and step of each minute
    active = dict(lines)
    for _ in range(MAX_STEPS):
        if not active:
            break
        found = _with_line(rows, active).groupBy("minute").agg(*[F.sum(c).alias(n) for n, c in sums.items()]).collect()
        for r in found:
            minute = r["minute"]
            a, b = active[minute]
            value = r["value"] - (a * a + b * b) / 2
            if minute in best and value < best[minute][0]:
                _, (a, b), (da, db) = best[minute]
                step = da / 2, db / 2
                best[minute] = best[minute][0], (a, b), step
            else:
                ga, gb, haa, hab, hbb = r["ga"] - a, r["gb"] - b, r["haa"] + 1, r["hab"], r["hbb"] + 1
                size = haa * hbb - hab * hab
                step = (hbb * ga - hab * gb) / size, (haa * gb - hab * ga) / size
                best[minute] = value, (a, b), step
            lines[minute] = a, b
            if math.hypot(*step) < 1e-10 * (1 + math.hypot(a, b)):
                del active[minute]
            else:
                active[minute] = a + step[0], b + step[1]
    return lines


def win_probability(snapshots: DataFrame, test_from: _dt.datetime = _dt.datetime(2025, 1, 1)) -> DataFrame:
    """Per minute the chance to win when behind, even and ahead, and the log loss over matches from ``test_from`` on (UTC)."""
    rows = stage(gold_leads(snapshots, test_from))
    minutes = {r["minute"]: (0.0, 0.0) for r in rows.select("minute").distinct().collect()}
    lines = minutes | fit_lines(rows.where("not test"))
    z = F.col("a") + F.col("b") * F.col("lead")
    loss = _softplus(F.when(F.col("won") == 1, -z).otherwise(z))
    chance = [(1 / (1 + F.exp(-(F.col("a") + F.col("b") * x)))).alias(n) for n, x in LEADS.items()]
    return _with_line(rows, lines).groupBy("minute", "a", "b").agg(
        F.count_if(~F.col("test")).alias("n_fit"), F.count_if("test").alias("n_test"), F.avg(F.when(F.col("test"), loss)).alias("log_loss")
    ).select("minute", "n_fit", *chance, "n_test", "log_loss")


def run_win_probability(spark: SparkSession, root: str) -> DataFrame:
    return win_probability(read_input(spark, root, "snapshots"))
