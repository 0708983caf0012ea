from clickwise.cli import main


def test_cli_writes_result(spark, sf_small, tmp_path):
    out = str(tmp_path / "leaderboard")
    main(["app_conversion_leaderboard", sf_small, "--output", out])
    assert spark.read.parquet(out).columns == ["app", "clicks", "conversions", "channels", "score"]
