"""The bucketed ranking equals a global window, whatever the number of partitions."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tillroll.operators.ranking import ordered_positions


def _rows(n=500, seed=3):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        spend = rnd.choice([None, 0.0, 10.0, 10.0, 25.5, -3.0]) if i % 7 == 0 else round(rnd.uniform(0, 100), 1)
        if i < n // 3:
            spend = 42.0  # a hot value shared by a third of the rows
        out.append((f"C{i:05d}", rnd.choice(["east", "west", None]), spend))
    return out


def _brute(rows, by):
    df = pd.DataFrame(rows, columns=["cid", "region", "spend"])
    df["_null"] = df["spend"].isna()
    df["_neg"] = -df["spend"].fillna(0.0)
    keys = (["region"] if by else [])
    df["_rk"] = df["region"].isna()
    df = df.sort_values((["_rk", "region"] if by else []) + ["_null", "_neg", "cid"], na_position="last")
    df["_filled"] = df["spend"].fillna(0.0)
    df["_seen"] = df["spend"].notna().astype(int)
    df["_g"] = 1
    grp = df.groupby(["region"], dropna=False) if by else df.groupby("_g")
    df["pos"] = grp.cumcount() + 1
    df["running"] = grp["_filled"].cumsum().where(grp["_seen"].cumsum() > 0)
    df["n"] = grp["cid"].transform("size")
    return {r.cid: (r.pos, r.n, r.running) for r in df.itertuples()}, keys


@pytest.mark.parametrize("partitions", [None, 1, 13, 100])
@pytest.mark.parametrize("by", [False, True])
def test_positions_equal_brute_force(spark, partitions, by):
    rows = _rows()
    df = spark.createDataFrame(rows, "cid string, region string, spend double")
    out = ordered_positions(df, [("spend", True), ("cid", False)], by=["region"] if by else [],
                            value="spend", partitions=partitions)
    want, _ = _brute(rows, by)
    got = {r.cid: (r._pos, r._group_n, r._running) for r in out.collect()}
    assert set(got) == set(want)
    for cid, (pos, n, run) in want.items():
        gpos, gn, grun = got[cid]
        assert (gpos, gn) == (pos, n), cid
        if pd.isna(run):
            assert grun is None or pd.isna(grun)
        else:
            assert grun == pytest.approx(run, rel=1e-12, abs=1e-9)


def test_no_task_numbers_all_rows(spark):
    df = spark.createDataFrame(_rows(), "cid string, region string, spend double")
    out = ordered_positions(df, [("spend", True), ("cid", False)], partitions=10, keep_bucket=True)
    sizes = [r["count"] for r in out.groupBy("_bucket").count().collect()]
    assert len(sizes) == 10
    assert max(sizes) <= 3 * 500 / 10


def test_same_result_for_any_partitioning(spark):
    rows = _rows(300, seed=9)
    a = spark.createDataFrame(rows, "cid string, region string, spend double").repartition(1)
    b = spark.createDataFrame(rows, "cid string, region string, spend double").repartition(13)
    pa = ordered_positions(a, [("spend", True), ("cid", False)], partitions=9).select("cid", "_pos")
    pb = ordered_positions(b, [("spend", True), ("cid", False)], partitions=9).select("cid", "_pos")
    assert sorted(pa.collect()) == sorted(pb.collect())
    assert pa.agg(F.countDistinct("_pos")).first()[0] == 300


def test_hot_key_is_spread_over_buckets(spark):
    n, hot = 60_000, 20_000
    df = spark.range(n).select(
        F.when(F.col("id") < hot, F.lit("hot")).otherwise(F.concat(F.lit("s"), (F.col("id") % 997).cast("string")))
        .alias("session"),
        (F.col("id") * 7 % 100_003).alias("seq"),
        F.lit(1).alias("one"))
    out = ordered_positions(df, [("seq", False)], by=["session"], value="one", partitions=12,
                            keep_bucket=True).cache()
    sizes = [r["count"] for r in out.groupBy("_bucket", "session").count().collect()]
    assert max(sizes) <= 2 * 5_000
    hot_rows = out.filter(F.col("session") == "hot")
    assert hot_rows.select("_bucket").distinct().count() >= 3
    assert hot_rows.agg(F.max("_pos"), F.max("_running"), F.countDistinct("_pos")).first() == (hot, hot, hot)
    out.unpersist()
