"""Test the command-line interface."""

import pytest

from stowage import cli
from stowage.commands import COMMANDS
from tests.checking import collect_sorted
from tests.tables import replica, write_tables


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_help_lists_every_command():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in COMMANDS)


def test_command_applies_options_and_saves_result(spark, tmp_path, capsys):
    root = write_tables(
        tmp_path,
        replica(dataset="/p/large/RAW", size=9),
        replica(dataset="/p/small/RAW"),
    )
    cli.main(
        [
            "campaign_rank_changes",
            root,
            "--limit",
            "1",
            "--save",
            str(tmp_path / "saved"),
        ]
    )
    assert "large" in capsys.readouterr().out
    assert collect_sorted(spark.read.parquet(str(tmp_path / "saved")), "campaign") == [
        ("large",)
    ]


def test_jobs_accept_selection_criteria_as_options():
    args = cli.build_parser().parse_args(
        "campaign_tier_top tables --era E --created-from 20150101".split()
    )
    assert (args.era, args.created_from, args.tiers) == ("E", "20150101", "")


def test_invalid_day_exits_with_error_message(empty_root, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["replica_daily", empty_root, "--day", "yesterday"])
    assert exc_info.value.code == 2 and "YYYYMMDD" in capsys.readouterr().err
