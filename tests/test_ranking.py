from pyspark.sql import Window
from pyspark.sql import functions as F

from careerlake.functions.ranking import global_row_number, group_row_number, running_max_before, top_k_per_group


def _data(spark, n=5000):
    # One hot group holds a third of the rows.
    return spark.range(n).select(
        "id", F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("g"), (F.col("id") % 17).cast("string")))
        .alias("g"), ((F.col("id") * 7919) % 997).alias("k"))


def test_global_numbering_is_a_permutation_and_stable(spark):
    df = _data(spark)
    r = global_row_number(df, [F.col("k").desc(), F.col("id").asc()], "rank")
    # The numbering used twice in one plan must agree with itself.
    twice = r.alias("a").join(r.alias("b"), F.col("a.id") == F.col("b.id")) \
        .filter(F.col("a.rank") != F.col("b.rank"))
    assert twice.count() == 0
    got = {row["id"]: row["rank"] for row in r.collect()}
    want = {row["id"]: row["rank"] for row in df.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("k").desc(), F.col("id").asc()))).collect()}
    assert got == want


def test_group_numbering_matches_window(spark):
    df = _data(spark)
    got = {row["id"]: row["p"] for row in group_row_number(df, ["g"], [F.col("k").asc(), F.col("id").asc()], "p")
           .collect()}
    want = {row["id"]: row["p"] for row in df.withColumn("p", F.row_number().over(
        Window.partitionBy("g").orderBy(F.col("k").asc(), F.col("id").asc()))).collect()}
    assert got == want


def test_top_k_and_running_max(spark):
    df = _data(spark, 2000)
    top = top_k_per_group(df, ["g"], [F.col("k").desc(), F.col("id").asc()], 3, "r").collect()
    assert max(r["r"] for r in top) == 3 and len([r for r in top if r["g"] == "hot"]) == 3
    rm = running_max_before(df, ["g"], "id", F.col("k"), "m", chunk_width=64)
    rows = sorted(df.collect(), key=lambda r: r["id"])
    best, want = {}, {}
    for r in rows:
        want[r["id"]] = best.get(r["g"])
        best[r["g"]] = max(best.get(r["g"], -1), r["k"])
    assert {r["id"]: r["m"] for r in rm.collect()} == want
