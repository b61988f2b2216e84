import os

from pyspark.sql import functions as F

from starforge.plans import listening


def test_listener_estimates_within_bounds(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    log = spark.read.parquet(os.path.join(data_dir, "listen_events.parquet"))
    est = listening.estimate_listeners_per_song(log)
    exact = (log.where((F.col("page") == "NextSong") & (F.col("userId") != ""))
             .groupBy("song", "artist").agg(F.count_distinct("userId").alias("exact"),
                                            F.count_distinct("sessionId", "itemInSession").alias("exact_plays")))
    rows = est.join(exact, ["song", "artist"]).collect()
    assert len(rows) == exact.count() == est.count()
    rel = [abs(r.listeners - r.exact) / r.exact for r in rows]
    assert sum(x <= 0.05 for x in rel) >= 0.95 * len(rel)
    assert max(rel) <= 0.15
    assert all(r.plays == r.exact_plays for r in rows)


def test_length_quantiles_rank_error(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    log = spark.read.parquet(os.path.join(data_dir, "listen_events.parquet"))
    est = {r.level: r for r in listening.estimate_length_quantiles(log).collect()}
    plays = log.where("page = 'NextSong' AND length IS NOT NULL").dropDuplicates(["sessionId", "itemInSession"])
    for level, r in est.items():
        lengths = sorted(x.length for x in plays.where(F.col("level") == level).select("length").collect())
        n = len(lengths)
        assert r.plays == n
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            # Lengths repeat, so a value covers a range of ranks; the rank
            # error is the distance from q to that range.
            below = sum(x < v for x in lengths) / n
            upto = sum(x <= v for x in lengths) / n
            assert v in lengths
            assert below - 0.01 <= q <= upto + 0.01
