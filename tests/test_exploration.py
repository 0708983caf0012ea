import pytest
from pyspark.sql import functions as F

from clickwise.operators import profiling
from clickwise.operators.heavy_hitters import heavy_hitters
from clickwise.plans import exploration as ex
from tests.oracle import assert_same, duck

CASES = [
    (ex.describe_click_columns, ex.DESCRIBE_CLICK_COLUMNS_SQL),
    (ex.profile_click_log, ex.PROFILE_CLICK_LOG_SQL),
    (ex.click_histograms, ex.CLICK_HISTOGRAMS_SQL),
    (ex.category_cardinality, ex.CATEGORY_CARDINALITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_mid, odd_dir, job, sql):
    for d in (sf_mid, odd_dir):
        assert_same(job(spark, d), sql, d)


def test_quartiles_hand_case(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    r = profiling.describe(df, ["x"]).first()
    assert (r["count"], r["mean"], round(r["std"], 6)) == (4, 4.0, 4.082483)
    assert (r.q25, r.q50, r.q75) == (1.75, 2.5, 4.75)


def test_quantiles_with_few_buckets_match_pandas(spark):
    # many repeated values across few buckets stress the bucket-and-rank path
    values = [float(v % 37) * 1.5 + (v % 3) for v in range(2000)] + [1e6]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    q = profiling.exact_quantiles(profiling.numeric_long(df, ["x"]), (0.1, 0.25, 0.5, 0.9, 1.0), buckets=7)
    import pandas as pd
    s = pd.Series(values)
    got = {r.p: r.q for r in q.collect()}
    for p, v in got.items():
        assert abs(v - s.quantile(p)) < 1e-9


def test_histogram_edges(spark):
    df = spark.createDataFrame([(1.0, 7.0), (2.0, 7.0), (3.0, None), (10.0, None)], "a double, b double")
    h = {(r.column_name, r.bin): r.rows for r in profiling.histogram(df, ["a", "b"]).collect()}
    assert [h[("a", i)] for i in range(10)] == [1, 1, 1, 0, 0, 0, 0, 0, 0, 1]
    assert [h[("b", i)] for i in range(10)] == [0, 0, 0, 0, 0, 2, 0, 0, 0, 0]


def test_cardinality_counts_null(spark):
    df = spark.createDataFrame([(1,), (None,), (1,)], "x int")
    r = profiling.cardinality(df, ["x"]).first()
    assert (r.distinct_values, r.has_null) == (2, True)


def test_schema_profile(spark, sf_mid):
    got = ex.click_schema_profile(spark, sf_mid).orderBy("position").collect()
    assert [r.data_type for r in got[:3]] == ["bigint", "int", "int"]
    assert got[6].data_type == "timestamp_ntz"
    want = duck("SELECT count(*) AS n, count(click_time) AS t FROM ad_clicks", sf_mid).iloc[0]
    assert got[6].non_null == want.t and got[0].rows == want.n


def test_approx_quartiles_rank_error(spark, sf_mid):
    got = {r.column_name: r for r in ex.approx_click_quartiles(spark, sf_mid).collect()}
    for col in ["ip", "app", "click_id"]:
        vals = duck(f"SELECT {col}::DOUBLE AS v FROM ad_clicks WHERE {col} IS NOT NULL", sf_mid).v
        n = len(vals)
        assert got[col]["count"] == n
        for p, q in ((0.25, got[col].q25), (0.5, got[col].q50), (0.75, got[col].q75)):
            lo, hi = (vals < q).sum(), (vals <= q).sum()
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_approx_distinct_ips(spark, sf_mid):
    got = {r.app: r for r in ex.approx_distinct_ips_by_app(spark, sf_mid).collect()}
    want = duck("SELECT app, count(*) c, count(DISTINCT ip) d FROM ad_clicks WHERE app IS NOT NULL GROUP BY app", sf_mid)
    assert len(got) == len(want)
    for r in want.itertuples():
        assert got[r.app].clicks == r.c
        assert abs(got[r.app].ips_approx - r.d) <= 0.05 * r.d + 2


def test_heavy_hitters_bounds(spark, sf_mid):
    want = duck("SELECT ip, count(*) c FROM ad_clicks GROUP BY ip", sf_mid).set_index("ip").c
    rows = int(want.sum())
    got = ex.approx_top_ips(spark, sf_mid).collect()
    listed = {r.ip: r.clicks_est for r in got}
    assert len(listed) <= 50
    for ip, c in want.items():
        if c > 0.02 * rows:
            assert ip in listed
    for ip, est in listed.items():
        assert want[ip] >= 0.005 * rows
        assert want[ip] - 0.001 * rows <= est <= want[ip] + 0.001 * rows


def test_heavy_hitters_tiny_capacity(spark):
    # capacity 2 forces reductions in every task; the bound rows/(capacity+1) must still hold
    rows = [(1,)] * 50 + [(2,)] * 30 + [(k,) for k in range(3, 23)]
    df = spark.createDataFrame(rows, "k int").repartition(3)
    got = {r.k: r.est for r in heavy_hitters(df, "k", capacity=2).collect()}
    bound = len(rows) / 3
    assert 50 - bound <= got[1] <= 50
    assert all(v >= 1 for v in got.values())


def test_heavy_hitter_fold_ships_without_the_package(tmp_path):
    # the per-task function must run on Python workers that cannot import this package
    import subprocess
    import sys
    from pyspark import cloudpickle
    from clickwise.operators.heavy_hitters import _summaries
    payload = tmp_path / "fold.pkl"
    payload.write_bytes(cloudpickle.dumps(_summaries("ip", 2)))
    script = (
        "import pickle, sys, pandas as pd\n"
        "sys.path = [p for p in sys.path if p not in ('', '.')]\n"
        f"fold = pickle.loads(open({str(payload)!r}, 'rb').read())\n"
        "out = pd.concat(fold(iter([pd.DataFrame({'ip': [1, 1, 2, 3]})])))\n"
        "print(int(out.part_rows.sum()))\n"
    )
    done = subprocess.run([sys.executable, "-c", script], cwd=str(tmp_path), capture_output=True, text=True)
    assert done.returncode == 0, done.stderr
    assert done.stdout.strip() == "4"


def test_large_whole_numbers_are_counted_apart(spark):
    from clickwise.operators import profiling
    ids = spark.createDataFrame([(2**62 + i,) for i in range(100)], "id long")
    assert profiling.profile(ids, ["id"]).first().cardinality == 100
