import datetime as dt

from clickwise.plans import nightly_scores as ns
from tests.oracle import assert_same


def test_matches_sql(spark, sf_small, odd_dir):
    for d in (sf_small, odd_dir):
        assert_same(ns.refresh_target_scores_nightly(spark, d), ns.REFRESH_TARGET_SCORES_NIGHTLY_SQL, d)


def test_a_night_that_runs_again_replaces_its_share(spark, tmp_path):
    schema = "app int, device int, os int, channel int, is_attributed int"
    first, second, third = (dt.date(2026, 3, d) for d in (2, 3, 4))
    clicks = [(1, 1, 1, 0, 1), (1, 1, 1, 0, 0), (2, 1, 1, None, None)]
    store = str(tmp_path / "scores")

    def run(night, rows):
        ns.store_night(spark.createDataFrame(rows, schema), night, store)

    def apps():
        return {(r.night, r.code): (r.clicks, r.n, r.conversions) for r in ns.scores_by_night(spark, store)
                .where("column_name = 'app'").collect()}
    run(first, clicks)
    run(second, clicks[:1])
    run(third, [])
    before = apps()
    assert before == {(first, 1): (2, 2, 1), (first, 2): (1, 0, None), (second, 1): (3, 3, 2), (second, 2): (1, 0, None),
                      (third, 1): (3, 3, 2), (third, 2): (1, 0, None)}
    run(first, clicks)
    assert apps() == before
    run(first, clicks[1:2])
    assert apps() == {(first, 1): (1, 1, 0), (second, 1): (2, 2, 1), (third, 1): (2, 2, 1)}
    run(second, [])
    assert apps()[third, 1] == (1, 1, 0)
