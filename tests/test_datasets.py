"""Datasets under a fixed name: replaced whole or by partitions."""

import glob

from starforge.plans import dimensions
from starforge.sources import datasets
from starforge.sources.datasets import in_partitions, replace_dataset, replace_partitions


def frame(spark, rows):
    return spark.createDataFrame(rows, "v string, year int, month int")


def test_a_name_gives_the_last_rows(spark, tmp_out):
    for name, parts, fine in (("named_a", None, False), ("named_b", ["year", "month"], False), ("named_c", ["year"], True)):
        root = f"{tmp_out}/{name}"
        replace_dataset(spark, name, frame(spark, [("a", 1, 2), ("b", None, 3)]), root, parts, fine)
        # The new rows may come from the dataset itself.
        assert replace_dataset(spark, name, spark.table(name).where("v = 'a'"), root, parts, fine) == []
        assert [r.asDict() for r in spark.table(name).collect()] == [{"v": "a", "year": 1, "month": 2}]
        assert len(glob.glob(f"{root}/v*")) == 1


def test_partitions_are_replaced_added_and_dropped(spark, tmp_out):
    replace_dataset(spark, "months_test", frame(spark, [("a", 1, 1), ("b", 1, 2), ("c", 2, 1)]), tmp_out, ["year", "month"])
    kept = glob.glob(f"{tmp_out}/v*/year=2/month=1/*.parquet")
    chosen = frame(spark, [("", 1, 1), ("", 1, 2), ("", 3, 3), ("", 4, 4)]).select("year", "month").collect()
    assert {r.v for r in in_partitions(spark.table("months_test"), chosen).collect()} == {"a", "b"}
    assert replace_partitions(spark, "months_test", frame(spark, [("x", 1, 1), ("y", 3, 3)]), chosen, tmp_out) == []
    assert sorted(map(tuple, spark.table("months_test").select("v", "year", "month").collect())) == [("c", 2, 1), ("x", 1, 1), ("y", 3, 3)]
    assert sorted(spark.read.option("recursiveFileLookup", "true").parquet(tmp_out).toPandas()["v"]) == ["c", "x", "y"]
    assert glob.glob(f"{tmp_out}/v*/year=2/month=1/*.parquet") == kept


def test_folders_of_earlier_processes_stay(spark, tmp_out, monkeypatch):
    replace_dataset(spark, "earlier_test", frame(spark, [("a", 1, 1)]), tmp_out)
    monkeypatch.setattr(datasets, "_written", {})
    left = replace_dataset(spark, "earlier_test", frame(spark, [("b", 1, 1)]), tmp_out)
    assert [r.v for r in spark.table("earlier_test").collect()] == ["b"]
    assert [r.v for r in spark.read.parquet(*left).collect()] == ["a"]


def test_reruns_of_dimensions_replace_them(spark, small_dir, tmp_out):
    for k, job in enumerate([dimensions.time_dim_seconds, dimensions.songs_partitioned_roundtrip]):
        plain = job(spark, small_dir).toPandas()
        for _ in range(2):
            named = job(spark, small_dir, f"{tmp_out}/{k}", f"rerun_test_{k}").toPandas()
        key = plain.columns[0]
        assert named.sort_values(key).reset_index(drop=True).equals(plain.sort_values(key).reset_index(drop=True))
        assert len(spark.table(f"rerun_test_{k}").toPandas()) == len(plain)
