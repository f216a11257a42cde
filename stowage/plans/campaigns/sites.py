"""Distribution of campaign data across sites.

All queries start from one row per campaign and site. A campaign's row count is bounded by the number of
sites regardless of its replica count, so per-campaign windows and arrays stay small.
"""

from __future__ import annotations

import json
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    from_json,
    get,
    lit,
    map_from_arrays,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from stowage.arguments import DEFAULT_DAY
from stowage.functions.names import with_campaign
from stowage.functions.numbers import null_to_zero, to_wide_decimal
from stowage.operators.bounded import collect_site_names
from stowage.operators.filters import filter_not_null
from stowage.operators.ranking import top_n
from stowage.plans.campaigns.sizes import (
    get_top_campaigns_per_ranking,
    compute_catalog_sizes,
)
from stowage.sources.catalog import Catalog
from stowage.sources.tables import read_snapshot
from stowage.workspace import checkpoint_frame

CHARTED_CAMPAIGNS = 6
MIN_CHARTED_PERCENT = 1


def _site_sizes(replicas: DataFrame) -> DataFrame:
    return (
        with_campaign(filter_not_null(replicas, "site"))
        .groupBy("campaign", "site")
        .agg(F.sum("size").alias("size"))
    )


def campaign_site_sizes(
    spark: SparkSession, root: str, day: str = DEFAULT_DAY
) -> DataFrame:
    """Return replica bytes per campaign and site, or null where all input sizes are null."""
    return _site_sizes(read_snapshot(spark, root, day))


def build_size_vectors(site_sizes: DataFrame, sites: list[str]) -> DataFrame:
    """Build a ``sizes`` array per campaign with its bytes at each of ``sites``, defaulting to 0."""
    site_columns = [f"site_{index}" for index in range(len(sites))]
    # Repartition by campaign before pivoting to shuffle narrow rows instead of wide, sparse ones.
    pivoted = (
        site_sizes.repartition("campaign")
        .groupBy("campaign")
        .pivot("site", sites)
        .sum("size")
    )
    sizes_sql = ", ".join(f"coalesce({column}, 0)" for column in site_columns)
    return pivoted.toDF("campaign", *site_columns).selectExpr(
        "campaign", f"CAST(array({sizes_sql}) AS array<bigint>) AS sizes"
    )


def get_top_two_sites(site_sizes: DataFrame) -> DataFrame:
    """Return each campaign's count of non-empty ``sites`` and its top two (null if missing), breaking ties by name."""
    size_window = Window.partitionBy("campaign").orderBy(desc("size"), "site")
    site_rank = when(col("size") > 0, row_number().over(size_window))

    def value_at_rank(rank: int, column: str) -> Column:
        return F.max(when(col("place") == rank, col(column)))

    return (
        site_sizes.withColumn("place", site_rank)
        .groupBy("campaign")
        .agg(
            count("place").cast("int").alias("sites"),
            value_at_rank(1, "site").alias("mss_name"),
            value_at_rank(1, "size").alias("mss"),
            value_at_rank(2, "site").alias("second_mss_name"),
            value_at_rank(2, "size").alias("second_mss"),
        )
    )


def _pad_with_empty_sites(top_sites: DataFrame, sites: list[str]) -> DataFrame:
    """Fill missing top-two entries with the first unused names in ``sites`` and a size of 0."""
    first_default, second_default = (
        lit(name).cast("string") for name in [*sites, None, None][:2]
    )
    top_site = coalesce("mss_name", first_default)
    second_site = coalesce(
        "second_mss_name",
        when(top_site == first_default, second_default).otherwise(first_default),
    )
    return top_sites.withColumns(
        {
            "mss_name": top_site,
            "mss": null_to_zero("mss"),
            "second_mss_name": second_site,
            "second_mss": when(second_site.isNotNull(), null_to_zero("second_mss")),
        }
    )


def campaign_top_sites(
    spark: SparkSession, root: str, day: str = DEFAULT_DAY
) -> DataFrame:
    """Return each campaign's non-empty site count and top two sites by size (``mss``: most significant site)."""
    return get_top_two_sites(campaign_site_sizes(spark, root, day))


class CampaignTables:
    """Lazily computed, cached tables shared by one day's campaign rankings, charts and reports.

    If ``selection`` is given, only replicas of the selected dataset names are included; otherwise all are.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        day: str = DEFAULT_DAY,
        instances: str = "",
        **selection: str | None,
    ):
        self._catalog = Catalog(spark, root, instances, **selection)
        replicas = read_snapshot(spark, root, day)
        if self._catalog.is_narrowed:
            # Pre-aggregate so that the join sees at most one row per dataset and site.
            per_dataset = replicas.groupBy("dataset", "site").agg(
                F.sum("size").alias("size")
            )
            replicas = per_dataset.join(self._catalog.datasets, "dataset", "left_semi")
        self._site_sizes = _site_sizes(replicas)

    @cached_property
    def site_sizes(self) -> DataFrame:
        """Bytes per campaign and site, checkpointed so that the snapshot is scanned only once."""
        return checkpoint_frame(self._site_sizes)

    @cached_property
    def sites(self) -> list[str]:
        """The sites that hold any campaign, in ascending order."""
        return collect_site_names(self.site_sizes)

    @cached_property
    def sizes(self) -> DataFrame:
        """``replica_size`` and ``catalog_size`` of the campaigns that have both replicas and valid files."""
        replica_sizes = self.site_sizes.groupBy("campaign").agg(
            F.sum("size").alias("replica_size")
        )
        return checkpoint_frame(
            replica_sizes.join(compute_catalog_sizes(self._catalog), "campaign")
        )

    def site_counts(self, limit: int) -> DataFrame:
        """Return the top ``limit`` sites by campaign count."""
        counts = self.site_sizes.groupBy("site").agg(count("*").alias("campaign_count"))
        return top_n(counts, limit, [desc("campaign_count"), "site"])

    def with_leading_sites(self, top_campaigns: DataFrame) -> DataFrame:
        """Add each campaign's site count, top two sites and per-site ``sizes`` array to ``top_campaigns``.

        All sites are ranked, with 0 bytes where the campaign is absent and ties broken by name. A single-site
        campaign therefore gets a second site with 0 bytes, whereas ``campaign_top_sites`` omits empty sites.
        """
        site_entry = when(
            col("size") > 0, struct((-col("size")).alias("order"), "site", "size")
        )
        joined = self.site_sizes.join(broadcast(top_campaigns), "campaign")
        ranked_sites = joined.groupBy(*top_campaigns.columns).agg(
            sort_array(collect_list(site_entry)).alias("holders")
        )
        first = get("holders", 0)
        second = get("holders", 1)
        size_by_site = map_from_arrays("holders.site", "holders.size")
        all_sites = from_json(lit(json.dumps(self.sites)), "array<string>")
        summary = ranked_sites.select(
            *top_campaigns.columns,
            size("holders").alias("sites"),
            first["site"].alias("mss_name"),
            first["size"].alias("mss"),
            second["site"].alias("second_mss_name"),
            second["size"].alias("second_mss"),
            transform(all_sites, lambda site: null_to_zero(size_by_site[site])).alias(
                "sizes"
            ),
        )
        return _pad_with_empty_sites(summary, self.sites)

    def site_shares(self, limit: int) -> DataFrame:
        """Return the sites above the pie chart threshold for the top ``limit`` campaigns of each ranking."""
        joined = self.site_sizes.join(
            broadcast(get_top_campaigns_per_ranking(self.sizes, limit)), "campaign"
        )
        return joined.filter(
            to_wide_decimal("size") * 100
            > to_wide_decimal("replica_size") * MIN_CHARTED_PERCENT
        )


def campaign_site_share(
    spark: SparkSession,
    root: str,
    day: str = DEFAULT_DAY,
    instances: str = "",
    limit: int = CHARTED_CAMPAIGNS,
) -> DataFrame:
    """Return pie chart data for the top campaigns of each ranking: the sites with a share above 1%."""
    shares = CampaignTables(spark, root, day, instances).site_shares(limit)
    return shares.selectExpr(
        "ranking",
        "campaign",
        "site",
        "position",
        "size",
        "size / replica_size AS share",
    )
