import pytest

from scourline import cli


@pytest.fixture(autouse=True)
def running_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda name: spark)


def test_prints_rows_when_no_output_dir_is_given(source, capsys):
    cli.main(["duplicate_keys", "--source", source, "--k", "1"])
    assert "occurrences" in capsys.readouterr().out


def test_missing_column_raises_instead_of_reading_nulls(spark, tmp_path):
    spark.range(1).toDF("subscriber_id").write.parquet(
        f"{tmp_path}/raw_subscribers.parquet"
    )
    with pytest.raises(ValueError, match="lacks the columns .*'email'"):
        cli.main(["malformed_emails", "--source", str(tmp_path)])


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    for args in [[], *([name] for name in cli.discover_jobs())]:
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([*args, "--help"])
        assert exc_info.value.code == 0
        assert "usage: scourline" in capsys.readouterr().out


def test_named_destinations_preserve_order():
    options = cli.build_parser().parse_args(
        ["deliver_with_fallback", "--source", "s", "--destinations", "b=/x=1", "a=/y"]
    )
    assert list(options.destinations.items()) == [("b", "/x=1"), ("a", "/y")]
