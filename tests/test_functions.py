"""Test column expressions and argument validation."""

from datetime import date
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from stowage.arguments import (
    format_day,
    parse_day,
    parse_day_range,
    parse_instance,
    parse_list,
)
from stowage.functions import formatting, names, times
from stowage.operators.bounded import create_local_dataframe

few_examples = settings(max_examples=15, deadline=None, database=None, derandomize=True)


def evaluate(spark, expression, schema, *columns):
    return [
        row[0]
        for row in create_local_dataframe(spark, zip(*columns), schema)
        .select(expression)
        .collect()
    ]


@few_examples
@given(st.lists(st.text("/ aé\n", max_size=9), min_size=20), st.integers(1, 3))
def test_name_segments_match_python_split(spark, texts, index):
    expected = [
        segments[index] if index < len(segments := text.split("/")) else None
        for text in texts
    ]
    assert evaluate(
        spark, names.get_name_segment(index), "dataset string", [*texts, None]
    ) == [*expected, None]


def test_well_formed_names_require_exactly_three_non_empty_segments(spark):
    malformed = ["/a/b", "/a/b/", "a/b/c", "/a//c", "/a/b/c/d", "/a/b/c/", "", None]
    flags = evaluate(
        spark,
        names.is_well_formed(),
        "dataset string",
        ["/a/b/c", "/a/b/ \n", *malformed],
    )
    assert flags == [True, True] + [False] * len(malformed)


def test_is_disk_excludes_only_exact_suffix_matches(spark):
    sites = [
        "T1_X_MSS",
        "T1_X_Buffer",
        "T1_X_Export",
        "T1_X_Disk",
        "T1_MSS_X",
        "T1_X_mss",
        "T1_X_MSS ",
        None,
    ]
    assert evaluate(spark, names.is_disk(), "site string", sites) == [False] * 3 + [
        True
    ] * 4 + [None]


def test_converts_between_epoch_seconds_and_utc_dates(spark):
    days = evaluate(
        spark,
        times.format_day_column(times.epoch_to_utc_date("t")),
        "t bigint",
        [1488240000, 1488239999, 0, -1, None],
    )
    assert days == ["20170228", "20170227", "19700101", "19691231", None]
    assert times.day_to_epoch_seconds(date(2017, 2, 28)) == 1488240000


@few_examples
@given(
    st.lists(
        st.tuples(
            st.integers(0, 10**16), st.sampled_from([1, 3, 8, 40, 200, 1024, 10**15])
        ),
        min_size=20,
    )
)
@pytest.mark.parametrize("rounding", [ROUND_HALF_UP, ROUND_HALF_EVEN])
def test_ratios_round_exactly(spark, rounding, ratios):
    ratio_expr = formatting.format_ratio(
        "a", "b", 2, ties_to_even=rounding == ROUND_HALF_EVEN
    )
    with localcontext(prec=60):
        expected = [
            str((Decimal(a) / b).quantize(Decimal("0.01"), rounding)) for a, b in ratios
        ]
    assert evaluate(spark, ratio_expr, "a bigint, b bigint", *zip(*ratios)) == expected


def test_undefined_ratio_is_formatted_as_na(spark):
    row_expr = formatting.format_markdown_row(
        "a", formatting.format_ratio("a", "b", 2), lit("")
    )
    assert evaluate(spark, row_expr, "a bigint, b bigint", [3, 1], [2, 0]) == [
        "| 3 | 1.50 |  |",
        "| 1 | n/a |  |",
    ]


def test_readable_sizes(spark):
    expected = {
        0: "0.0 B",
        1023: "1023.0 B",
        1024: "1.0 KB",
        1280: "1.2 KB",
        1792: "1.8 KB",
        1024**2 - 1: "1024.0 KB",
        1536 * 1024**2: "1.5 GB",
        5 * 2**58 + 1: "1.3 EB",
        1024**8: "1.0 YiB",
    }
    sizes = map(Decimal, expected)
    assert evaluate(
        spark, formatting.format_readable_size("size"), "size decimal(38,0)", sizes
    ) == list(expected.values())


def test_format_petabytes_strips_trailing_zero_only_in_second_decimal_place(spark):
    expected = {
        0: "0.0 - 0.0",
        25 * 10**13: "0.25 - 0.2",
        5 * 10**12: "0.01 - 0.0",
        10**16: "10.0 - 8.9",
    }
    assert evaluate(
        spark, formatting.format_petabytes("size"), "size bigint", expected
    ) == list(expected.values())


@pytest.mark.parametrize(
    "text",
    [
        "",
        "2017228",
        "2017-02-28",
        "20170229",
        "20171301",
        "20170228\n",
        "２0170228",
        None,
    ],
)
def test_parse_day_rejects_invalid_input(text):
    with pytest.raises(ValueError):
        parse_day(text)


def test_parses_days_and_day_ranges():
    assert format_day(parse_day("20160229")) == "20160229"
    assert parse_day_range("20170228", "20170228") == (date(2017, 2, 28),) * 2
    with pytest.raises(ValueError, match="after its end"):
        parse_day_range("20170301", "20170228")


@pytest.mark.parametrize("name", ["", "GLOBAL", "phys04", "global,phys01", None])
def test_parse_instance_rejects_unknown_names(name):
    with pytest.raises(ValueError, match="unknown catalog instance"):
        parse_instance(name)


def test_parse_list_preserves_whitespace():
    assert parse_list("") == []
    assert parse_list("RAW,,USER ") == parse_list(("RAW", "USER ")) == ["RAW", "USER "]
