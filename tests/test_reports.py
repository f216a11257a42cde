"""Tests for the Markdown reports."""

import re

import pytest

from stowage.jobs.campaigns import site_campaign_count
from stowage.jobs.tiers import report_tiers
from stowage.plain_sql import get_equivalent_sql
from stowage.plans.campaigns.sites import campaign_site_share
from stowage.reports.campaigns import (
    report_campaign_overview,
    report_campaign_tier,
    report_campaigns,
)
from stowage.reports.storage import live_storage_footprint, storage_footprint
from tests.checking import run_sql, read_csv_parts, collect_sorted
from tests.tables import replica, storage_stream, stored_file, write_tables


def parse_report_tables(path):
    """Return the report title and a mapping of section headings to table body rows."""
    title, *sections = re.split(
        r"\n\n## ", path.read_bytes().decode().removesuffix("\n")
    )
    tables = {}
    for section in sections:
        heading, blank, header, separator, *lines = section.split("\n")
        assert (
            not blank
            and re.fullmatch(r"\|( --- \|)+", separator)
            and header.count("|") == separator.count("|")
        )
        tables[heading] = lines
    return title, tables


def test_footprint_table_ends_with_bold_total(spark, tmp_path):
    streams = [
        storage_stream("Logs", "/logs"),
        storage_stream("Total", "/total"),
        storage_stream("Idle", "/idle"),
    ]
    files = [
        stored_file("/logs/a", 1024),
        stored_file("/logs_old/a", 999),
        stored_file("/total/x/y", 512),
    ]
    storage_footprint(spark, write_tables(tmp_path, *streams, *files), str(tmp_path))
    assert (tmp_path / "storage_footprint.md").read_text().splitlines()[4:] == [
        "| Stream | Size |",
        "| --- | --- |",
        "| Logs | 1.0 KB |",
        "| Total | 512.0 B |",
        "| Idle | 0.0 B |",
        "| **Total** | **1.5 KB** |",
    ]


def test_live_footprint_sums_directory_sizes(spark, tmp_path):
    for name, size in {
        "a b/x.json": 1000,
        "a b/try=1/é%.avro": 24,
        "a b_old/z": 7,
    }.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(b"." * size)
    stream_dirs = {"All": "a b", "Retries": "a b/try=1", "Missing": "none"}
    root = write_tables(
        tmp_path,
        *(
            storage_stream(name, f"{tmp_path}/{path}")
            for name, path in stream_dirs.items()
        ),
    )
    expected = [
        (1, "All", 1024),
        (2, "Retries", 24),
        (3, "Missing", 0),
        (4, "Total", 1048),
    ]
    assert (
        collect_sorted(
            live_storage_footprint(spark, root), "position", "stream", "bytes"
        )
        == expected
    )


def test_live_footprint_includes_hidden_files(spark, tmp_path):
    for name in ("a", "_b", ".c", "_tmp/d"):
        (tmp_path / "logs" / name).parent.mkdir(exist_ok=True)
        (tmp_path / "logs" / name).write_bytes(b"." * 1000)
    root = write_tables(tmp_path, storage_stream("Logs", f"{tmp_path}/logs"))
    assert collect_sorted(live_storage_footprint(spark, root), "stream", "bytes") == [
        ("Logs", 4000),
        ("Total", 4000),
    ]


def test_live_footprint_is_zero_when_no_directory_exists(spark, tmp_path):
    footprint_df = live_storage_footprint(
        spark, write_tables(tmp_path, storage_stream("Gone", f"{tmp_path}/gone"))
    )
    assert collect_sorted(footprint_df) == [
        (1, "Gone", 0, "0.0 B"),
        (2, "Total", 0, "0.0 B"),
    ]


def test_tier_report_lists_sections_in_order(spark, sample_root, tmp_path):
    rows = collect_sorted(report_tiers(spark, sample_root, str(tmp_path)))
    title, tables = parse_report_tables(tmp_path / "tiers.md")
    *tier_tables, stream_table = tables.values()
    assert title == "# Data tiers on 2017-02-28"
    assert tier_tables == [
        [row[-1] for row in rows if row[0] == section]
        for section in ("T1", "T2", "T3", "catalog")
    ]
    assert len(stream_table) == 11 and stream_table[-1].startswith("| **Total** |")
    assert (
        read_csv_parts(tmp_path / "replicas/2017/02/28")[1]
        and read_csv_parts(tmp_path / "datasets")[1]
    )


def test_tier_report_is_not_written_when_aggregation_fails(spark, tmp_path):
    root = write_tables(tmp_path / "in", replica())
    # Inject a corrupt Parquet file so the replica aggregation fails.
    (tmp_path / "in/block_replicas.parquet/part-9.parquet").write_text("not parquet")
    with pytest.raises(ExceptionGroup, match="replica entries"):
        report_tiers(spark, root, str(tmp_path / "out"))
    assert not (tmp_path / "out/tiers.md").exists()


def test_campaign_report_shows_snapshot_date_and_is_overwritten_on_rerun(
    spark, sample_root, tmp_path
):
    report_campaigns(spark, sample_root, str(tmp_path))
    rows = collect_sorted(
        report_campaigns(spark, sample_root, str(tmp_path), "20170302")
    )
    title, tables = parse_report_tables(tmp_path / "campaigns.md")
    assert title == "# Campaigns on 2017-03-02"
    assert ["catalog" in heading for heading in tables] == [True, False]
    assert list(tables.values()) == [
        [row[-1] for row in rows[:10]],
        [row[-1] for row in rows[10:]],
    ]


def test_campaign_tier_report(spark, sample_root, tmp_path):
    rows = collect_sorted(report_campaign_tier(spark, sample_root, str(tmp_path)))
    assert list(parse_report_tables(tmp_path / "campaign_tiers.md")[1].values()) == [
        [row[-1] for row in rows]
    ]


def test_site_report_shows_top_ten_sites(spark, sample_root, tmp_path):
    rows = collect_sorted(
        site_campaign_count(spark, sample_root, str(tmp_path)),
        "position",
        "site",
        "campaign_count",
    )
    (lines,) = parse_report_tables(tmp_path / "site_campaign_count.md")[1].values()
    assert lines == [f"| {site} | {count} |" for _, site, count in rows[:10]]


def test_overview_includes_all_campaign_tables(spark, root, tmp_path):
    expected = [
        (f"campaigns_by_{row[0]}", row[1], row[-1])
        for row in run_sql(root, get_equivalent_sql(report_campaigns))
    ]
    expected += [
        ("campaign_tiers", row[0], row[-1])
        for row in run_sql(root, get_equivalent_sql(report_campaign_tier))
    ]
    sites = run_sql(root, get_equivalent_sql(site_campaign_count))
    expected += [
        ("sites", position, f"| {site} | {count} |")
        for site, count, position in sites
        if position <= 10
    ]
    shares_sql = f"""SELECT 'shares_by_' || ranking,
                 row_number() OVER (PARTITION BY ranking ORDER BY position, -size, site),
                 printf('| %s | %s | %.1f |', campaign, site, share * 100) FROM ({get_equivalent_sql(campaign_site_share)})"""
    expected += run_sql(root, shares_sql)

    assert collect_sorted(
        report_campaign_overview(spark, root, str(tmp_path))
    ) == sorted(expected)
    text = (tmp_path / "campaign_overview.md").read_bytes().decode()
    assert text.count("\n## ") == 6 and all(
        f"\n{line}\n" in text for *_, line in expected
    )
