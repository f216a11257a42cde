"""Markdown reports. Spark formats the rows; only a bounded number of lines is collected to the driver."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stowage import filesystem
from stowage.operators.bounded import collect_bounded

MAX_REPORT_LINES = 10_000


@dataclass(frozen=True)
class Section:
    """A report section with a heading and a table."""

    heading: str
    header: Sequence[str]
    lines: Sequence[str]

    def render(self) -> str:
        """Render the section as Markdown."""
        header = f"| {' | '.join(self.header)} |"
        separator = "|" + " --- |" * len(self.header)
        return "\n".join([f"## {self.heading}", "", header, separator, *self.lines])


def _collect_ordered(df: DataFrame, *columns: str) -> list:
    rows = collect_bounded(
        df.select("position", *columns), MAX_REPORT_LINES, "report lines"
    )
    return sorted(rows, key=lambda row: row.position)


def collect_lines(df: DataFrame) -> list[str]:
    """Collect the ``line`` column, ordered by ``position``."""
    return [row.line for row in _collect_ordered(df, "line")]


def collect_lines_by_section(
    df: DataFrame, section_column: str
) -> dict[str, list[str]]:
    """Collect ``line`` values per section, ordered by ``position``. Missing sections map to an empty list."""
    lines_by_section = defaultdict(list)
    for row in _collect_ordered(df, section_column, "line"):
        lines_by_section[row[section_column]].append(row.line)
    return lines_by_section


def write_report(
    spark: SparkSession, path: str, title: str, sections: Sequence[Section]
) -> None:
    """Write the report as a single Markdown file, overwriting any existing file."""
    blocks = [f"# {title}", *(section.render() for section in sections)]
    filesystem.write_text(spark, path, "\n\n".join(blocks) + "\n")
