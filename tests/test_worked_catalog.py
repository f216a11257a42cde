"""Tests for catalog queries using small inputs and hand-computed expected results."""

from datetime import date, timedelta

from tests.tables import DAY, access_type, block, dataset, file, replica

FEBRUARY_1970 = 31 * 86_400


def test_referential_integrity_is_checked_per_instance_and_flags_null_keys(result):
    rows = [access_type(), dataset(1), dataset(2, access_type_id=None)]
    rows += [block(1), block(2, None), block(1, inst="PHYS01")]
    rows += [
        file(1, block_id=1),
        *[file(2, 2, block_id=1)] * 3,
        file(3, None),
        file(4, block_id=2),
    ]
    assert result("catalog_integrity_checks", rows) == [
        ("block_without_dataset", "GLOBAL", 2),
        ("block_without_dataset", "PHYS01", 1),
        ("dataset_without_type", "GLOBAL", 2),
        ("file_dataset_mismatch", "GLOBAL", 2),
        ("file_repeated", "GLOBAL", 2),
        ("file_without_block", "GLOBAL", 3),
        ("file_without_dataset", "GLOBAL", 3),
    ]


def test_block_audit_reports_null_or_mismatched_declarations(result):
    declared = [(2, 5), (0, 0), (None, 0), (1, 4), (1, 1)]
    rows = [
        block(n, declared_files=file_count, declared_bytes=size)
        for n, (file_count, size) in enumerate(declared)
    ]
    rows += [
        *[file(1, size=5, block_id=0)] * 2,
        file(2, size=None, block_id=0),
        file(3, size=3, block_id=3),
    ]
    rows += [file(4, block_id=9), file(1, inst="PHYS01", block_id=4)]
    expected = [
        ("GLOBAL", 2, None, 0, 0, 0),
        ("GLOBAL", 3, 1, 1, 4, 3),
        ("GLOBAL", 4, 1, 0, 1, 0),
    ]
    assert result("block_declaration_audit", rows) == expected


def test_file_names_are_deduplicated_per_instance_using_max_size(result):
    entries = [("PHYS02", 4), ("PHYS02", 3), ("GLOBAL", 7), ("PHYS01", None)]
    rows = [
        file(n, size=size, inst=inst, file_name="f")
        for n, (inst, size) in enumerate(entries)
    ]
    rows += [
        file(5, file_name="F"),
        file(6, file_name="F"),
        file(7),
        file(7, inst="PHYS01"),
    ]
    assert result("cross_instance_files", rows) == [
        ("f", ["GLOBAL", "PHYS01", "PHYS02"], 7, 4)
    ]


def test_missing_name_parts_are_null_and_empty_parts_are_preserved(result):
    names = ["/a/b/c ", "/a/b", "/a/b/", "a/b/c", "/a/b/c/d", "", None]
    assert [
        row[2:]
        for row in result(
            "dataset_parts", [dataset(*id_and_name) for id_and_name in enumerate(names)]
        )
    ] == [
        ("a", "b", "c ", True),
        ("a", "b", None, False),
        ("a", "b", "", False),
        ("b", "c", None, False),
        ("a", "b", "c", False),
        (None, None, None, False),
        (None, None, None, False),
    ]


def make_mixed_validity_datasets():
    """Build catalog rows in which access type 1 is valid only in GLOBAL.

    Datasets 1 and 2 share a name, dataset 3 has a null size and dataset 4 has no files.
    """
    rows = [
        access_type(),
        access_type(1, "Valid", "PHYS01"),
        dataset(1, "/p/foreign/RAW", "PHYS01"),
    ]
    rows += [
        dataset(1),
        dataset(2),
        dataset(3, "/p//RAW"),
        dataset(4, "/p/fileless/RAW"),
        dataset(5, None),
    ]
    rows += [
        *[file(1, 1, size=2, events=3)] * 2,
        file(2, 2, size=5),
        file(3, 3, size=None),
        file(5, 5),
    ]
    return [*rows, file(1, size=100, inst="PHYS01")]


def test_valid_dataset_sizes_group_by_name_and_include_duplicate_rows(result):
    expected = [("GLOBAL", "/p//RAW", 1, None), ("GLOBAL", "/p/c/RAW", 3, 9)]
    assert result("valid_dataset_sizes", make_mixed_validity_datasets()) == expected


def test_scoped_campaign_sizes_exclude_files_from_other_instances(result):
    assert result("campaign_catalog_sizes_scoped", make_mixed_validity_datasets()) == [
        ("", 0),
        ("c", 9),
    ]


def test_stream_valid_campaign_sizes_deduplicates_files(result):
    expected = [("", "RAW", 1, 0, 0), ("c", "RAW", 2, 3, 7)]
    assert (
        result("stream_valid_campaign_sizes", make_mixed_validity_datasets())
        == expected
    )


def test_common_campaigns_require_site_and_valid_file_but_allow_null_size(result):
    rows = [
        replica(dataset="/p//RAW", size=None),
        replica(dataset="/p/fileless"),
        replica(dataset="/p/foreign/RAW"),
    ]
    rows += [replica(None), replica(day=DAY - timedelta(days=1)), replica(dataset="/p")]
    assert result("common_campaign_count", rows + make_mixed_validity_datasets()) == [
        (3, 2, 1)
    ]


def test_outliers_require_at_least_five_files_and_over_10x_deviation_from_median(
    result,
):
    sizes = [19, 20, 200, 201, 2001, 2002]
    rows = [file(n, size=size, events=2) for n, size in enumerate(sizes)] + [
        file(9, size=5, events=0)
    ]
    rows += [
        file(10 + n, 2, size=size, events=1) for n, size in enumerate([1, 1, 1, 500])
    ] * 2
    assert result("file_size_outliers", rows) == [
        ("GLOBAL", 0, 1, 9, 100),
        ("GLOBAL", 5, 1, 1001, 100),
    ]


def test_monthly_growth_fills_gaps_through_latest_month_across_tiers(result):
    rows = [
        dataset(1),
        dataset(2, "/p/c/USER"),
        *[file(1, size=2, created=FEBRUARY_1970 - 1)] * 2,
        file(4),
    ]
    rows += [
        file(2, size=None, created=FEBRUARY_1970),
        file(3, 2, size=7, created=2 * FEBRUARY_1970),
    ]
    assert result("catalog_growth_monthly", rows) == [
        ("RAW", date(1970, 1, 1), 1, 2, 2),
        ("RAW", date(1970, 2, 1), 1, 0, 2),
        ("RAW", date(1970, 3, 1), 0, 0, 2),
        ("USER", date(1970, 3, 1), 1, 7, 7),
    ]
