from starforge.plans.funnels import funnel_by_week
from starforge.plans.profiles import SOURCES, profile_table, source_profile
from starforge.sources.tables import read_table

DAY = 24 * 3600 * 1000
MONDAY = 1_541_376_000_000  # 2018-11-05 00:00 UTC


def test_funnel_counts_steps_within_seven_days_in_order(spark):
    # Made-up listeners: day, page and level of each row.
    listeners = {
        "all": [(0, "Upgrade", "free"), (1, "Submit Upgrade", "free"), (2, "NextSong", "paid"), (2, "Upgrade", "free")],
        "next week": [(6, "Upgrade", "free"), (8, "Submit Upgrade", "free"), (12, "NextSong", "paid")],
        "too late": [(0, "Upgrade", "free"), (6, "Submit Upgrade", "free"), (7, "NextSong", "paid")],
        "wrong order": [(0, "Submit Upgrade", "free"), (1, "Upgrade", "free"), (2, "NextSong", "paid")],
        "paid": [(0, "Upgrade", "paid"), (1, "Submit Upgrade", "paid")],
        "": [(0, "Upgrade", "free"), (1, "Submit Upgrade", "free")],
    }
    rows = [(user, MONDAY + day * DAY, n, k, page, level) for n, (user, own) in enumerate(listeners.items()) for k, (day, page, level) in enumerate(own)]
    log = spark.createDataFrame(rows + rows[:3], "userId string, ts long, sessionId long, itemInSession int, page string, level string")
    assert [tuple(r)[1:] for r in funnel_by_week(log).collect()] == [(4, 3, 2, 0.5)]
    assert funnel_by_week(log.limit(0)).count() == 0


def test_profile_of_odd_values(spark):
    rows = [("", 1.5), ("  ", float("nan")), ("NaN", -2.0), ("é😀x", None), (None, 1.5), (None, 1.5)]
    frame = spark.createDataFrame(rows, "`a.b` string, n double")
    got = {r[0]: tuple(r)[1:] for r in profile_table(frame).collect()}
    assert got == {"a.b": (6, 2, 3, 4, None, None, 0, 3), "n": (6, 1, 1, 3, -2.0, 1.5, None, None), "*": (6, 0, 0, 5, None, None, None, None)}
    none = {r[0]: tuple(r)[1:] for r in profile_table(frame.limit(0)).collect()}
    assert none == dict.fromkeys(["a.b", "n", "*"], (0, 0, 0, 0, None, None, None, None))


def test_every_source_column_has_a_profile(spark, small_dir):
    rows = {(r["table_name"], r["column_name"]): r for r in source_profile(spark, small_dir).collect()}
    for name in SOURCES:
        table = read_table(spark, small_dir, name)
        assert {c for t, c in rows if t == name} == {"*", *table.columns}
        assert rows[name, "*"]["distinct_values"] == table.distinct().count()
        column = table.columns[0]
        exact = table.select(column).where(f"{column} IS NOT NULL").distinct().count()
        assert abs(rows[name, column]["distinct_values"] - exact) <= 0.05 * exact
