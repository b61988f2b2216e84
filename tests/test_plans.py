"""Physical plan properties that matter at scale."""

import os

from starforge.plans import arrivals, dimensions, listening, lookups


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs_or_cartesian_products(spark, small_dir):
    jobs = [
        listening.top_songs(spark, small_dir),
        listening.level_changes(spark, small_dir),
        listening.catalogue_match_rate_daily(spark, small_dir),
        dimensions.song_match_single(spark, small_dir),
        arrivals.city_port_match(spark, small_dir),
        arrivals.arrivals_decoded(spark, small_dir),
    ]
    for df in jobs:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan


def test_scans_are_pruned_and_filters_pushed(spark, small_dir, tmp_out):
    plan = _plan(listening.top_songs(spark, small_dir))
    assert "ReadSchema: struct<artist:string,itemInSession:int,page:string,sessionId:bigint,song:string>" in plan
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)]" in plan
    table = lookups.plays_by_user_session(spark, small_dir, os.path.join(tmp_out, "pbus"))
    read = _plan(lookups.user_session(table, 7, 1))
    assert "EqualTo(user_id,7)" in read and "EqualTo(session_id,1)" in read


def test_latest_row_is_reduced_before_the_shuffle(spark, small_dir):
    plan = _plan(dimensions.users_latest(spark, small_dir))
    assert "partial_max_by" in plan
