"""Physical plans: filters reach the scan, no Python in the hot path, one shuffle where one suffices."""

from __future__ import annotations

from matchlake.plans import analytics, bronze, gold, silver


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def test_no_python_evaluation_outside_fetching(spark, sf001):
    jobs = [
        gold.series_fact(spark.read.parquet(f"{sf001}/league_matches.parquet"),
                         spark.read.parquet(f"{sf001}/date_dimension.parquet")),
        analytics.run_player_career_totals(spark, sf001),
        bronze.run_hero_pick_ban_counts(spark, sf001),
        bronze.run_uncastable_values(spark, sf001),
        silver.match_detail_batch(silver.match_documents(spark.read.parquet(f"{sf001}/snapshots.parquet"),
                                                         spark.read.parquet(f"{sf001}/registry.parquet")),
                                  __import__("datetime").datetime(2024, 1, 1)),
    ]
    for df in jobs:
        plan = plan_of(df)
        assert not any(node in plan for node in PYTHON_NODES), plan


def test_snapshot_choice_prunes_columns_and_pushes_filters(spark, sf001):
    plan = plan_of(bronze.run_latest_per_entity(spark, sf001))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,200)" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "body" not in scan.split("ReadSchema")[1]
    assert "WindowGroupLimit" in plan


def test_calendar_is_broadcast(spark, sf001):
    df = gold.series_fact(spark.read.parquet(f"{sf001}/league_matches.parquet"),
                          spark.read.parquet(f"{sf001}/date_dimension.parquet"))
    assert "BroadcastHashJoin" in plan_of(df)


def test_plays_shuffle_once_on_match(spark, sf001):
    plays = spark.read.parquet(f"{sf001}/match_players.parquet")
    df = gold.play_batch(plays, spark.read.parquet(f"{sf001}/league_matches.parquet"),
                         spark.read.parquet(f"{sf001}/date_dimension.parquet"))
    plan = plan_of(df)
    play_side = plan.split("SortMergeJoin")[1] if "SortMergeJoin" in plan else plan
    assert plan.count("hashpartitioning(match_id") <= 2
    assert "REPARTITION_BY_COL" in play_side


def test_the_choice_of_plays_holds_no_table_of_them(spark, sf001):
    plays = spark.read.parquet(f"{sf001}/match_players.parquet")
    df = gold.play_batch(plays, spark.read.parquet(f"{sf001}/league_matches.parquet"),
                         spark.read.parquet(f"{sf001}/date_dimension.parquet"))
    assert "HashAggregate" not in plan_of(df)


def test_narrow_upsert_never_shuffles_the_target(spark, tmp_path):
    from pyspark.sql import functions as F

    from matchlake.operators.tables import upsert

    spark.range(200000).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v"), F.lit("x").alias("s")) \
        .write.parquet(str(tmp_path / "t"))
    spark.range(10).select((F.col("id") * 7).alias("k"), F.lit(-1).cast("bigint").alias("v")) \
        .write.parquet(str(tmp_path / "b"))
    target, batch = spark.read.parquet(str(tmp_path / "t")), spark.read.parquet(str(tmp_path / "b"))
    df = upsert(target, batch, ["k"], update_cols=["v"], strategy="narrow")
    df.write.format("noop").mode("overwrite").save()
    lines = plan_of(df).splitlines()
    for i, line in enumerate(lines):
        if "FileScan parquet" in line and "s#" in line:
            assert "Exchange" not in lines[i - 1]
    assert "SortMergeJoin" not in plan_of(df)
    assert df.where("v = -1").count() == 10 and df.count() == 200000


def test_a_merge_shuffles_each_side_once_and_holds_no_table_of_keys(spark, tmp_path):
    from matchlake.operators.tables import upsert

    spark.range(1000).selectExpr("id as k", "id % 7 as d", "id as v").write.parquet(str(tmp_path / "t"))
    table = spark.read.parquet(str(tmp_path / "t"))
    merged = upsert(table, table, ["k", "d"])
    plan = plan_of(merged)
    assert "HashAggregate" not in plan and plan.count("Exchange hashpartitioning") == 2
    assert merged.count() == 1000
