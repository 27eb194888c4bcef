import pytest

from clickloom import cli
from tests.builders import campaign, event, write_tables
from tests.compare import collect_sorted


@pytest.fixture
def data_dir(spark, tmp_path):
    events = [event(n, campaign_id=n, was_clicked=True) for n in range(7, 0, -1)]
    return write_tables(tmp_path / "data", campaigns=[campaign(1)], ad_events=events)


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.discover_jobs())


def test_passes_typed_options_to_job(spark, data_dir, tmp_path):
    output_dir = str(tmp_path / "out")
    cli.main(
        [
            "--output",
            output_dir,
            "campaign_performance",
            data_dir,
            "--k",
            "2",
            "--anchor",
            "2025-01-15 12:00",
        ]
    )
    assert collect_sorted(spark.read.parquet(output_dir)) == [(1, 100.0), (2, 100.0)]


def test_run_sql_binds_named_parameters(data_dir, capsys):
    query = "SELECT count(*) * 111 FROM ad_events_latest WHERE campaign_id > :above"
    cli.main(["run_sql", data_dir, query, "--parameters", '{"above": 4}'])
    assert "333" in capsys.readouterr().out
