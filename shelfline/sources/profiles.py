"""Shop profiles and the per-job view of the input tables.

The ``shops`` table holds one row per shop profile (layout, base, API and
CDN URLs, page size).  It is configuration, bounded by the number of shops,
so it is loaded once per job.  Knowing the sites of a layout up front lets
every job filter ``captures`` by ``site`` inside the Parquet scan, before the
shuffle that picks the live capture of each request.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.sinks.snapshots import snapshot
from shelfline.sources.captures import every_fetch, latest_captures, without_bytes
from shelfline.sources.tables import read_table

MAX_PROFILES = 10_000

LAYOUTS = ("search_json", "feed_json", "data_attrs", "microdata", "tracking_attrs", "mixed_listing")


@dataclass(frozen=True)
class Profile:
    site: str
    layout: str
    base_url: str
    api_url: str
    cdn_url: str
    currency: str
    locales: tuple
    page_size: int
    refresh_supported: bool


class Inputs:
    """Lazily opened tables of one tables folder, shared by the steps of a job."""

    def __init__(self, spark: SparkSession, root: str, captures: DataFrame | None = None,
                 shared: bool = False, only_sites: list[str] | None = None, all_fetches: bool = False):
        """``shared=True`` is for jobs that read every shop: the live captures are
        then computed once (one scan, one shuffle) and persisted for all shops.
        Single-shop jobs leave it off, so the shop filter reaches the Parquet scan
        before the shuffle.  With ``all_fetches`` every successful fetch counts as
        a live page, not only the newest of its request."""
        self.spark = spark
        self.root = root
        self._captures = captures
        self.shared = shared
        self.all_fetches = all_fetches
        self.only_sites = None if only_sites is None else set(only_sites)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def shops(self) -> DataFrame:
        shops = self.table("shops")
        if self.only_sites is not None:
            shops = shops.filter(F.col("site").isin(sorted(self.only_sites)))
        return shops

    @cached_property
    def profiles(self) -> dict[str, Profile]:
        rows = self.shops.limit(MAX_PROFILES + 1).collect()
        if len(rows) > MAX_PROFILES:
            raise ValueError("the shops table holds more rows than a profile table may")
        return {r.site: Profile(r.site, r.layout, r.base_url, r.api_url, r.cdn_url, r.currency,
                                tuple(r.locales or ()), r.page_size, bool(r.refresh_supported))
                for r in rows if self.only_sites is None or r.site in self.only_sites}

    def sites(self, *layouts: str) -> list[str]:
        return sorted(p.site for p in self.profiles.values() if not layouts or p.layout in layouts)

    def shops_of(self, *layouts: str) -> DataFrame:
        """The shops rows of these layouts, marked for broadcast (size checked)."""
        df = self.shops.filter(F.col("layout").isin(list(layouts))) if layouts else self.shops
        # the profiles were loaded with a row bound, which proves the size
        return F.broadcast(df) if len(self.profiles) <= MAX_PROFILES else df

    @cached_property
    def captures(self) -> DataFrame:
        """The captures table (or the frame given instead, e.g. the captures received so far)."""
        return self._captures if self._captures is not None else self.table("captures")

    def _live_of(self, captures: DataFrame) -> DataFrame:
        captures = without_bytes(captures)
        return every_fetch(captures) if self.all_fetches else latest_captures(captures)

    @cached_property
    def live_all(self) -> DataFrame:
        """Live captures of every shop, computed once and persisted."""
        return self._live_of(self.captures).persist()

    def store_live(self) -> None:
        """Write the live captures once, with a folder for each layout, for jobs whose steps read a shop's pages many times.

        Each step then reads the pages of its own shops alone, and no memory is held for them.
        """
        layout = F.lit(None).cast("string")
        for name in LAYOUTS:
            layout = F.when(F.col("site").isin(self.sites(name)), F.lit(name)).otherwise(layout)
        self.live_all = snapshot(self.spark, self._live_of(self.captures).withColumn("shop_layout", layout), "live_captures", ("shop_layout",))

    def live(self, *layouts: str) -> DataFrame:
        """Live captures (newest successful fetch per request, without image bytes) of the shops of these layouts."""
        if self.shared:
            live = self.live_all
            if "shop_layout" in live.columns:
                live = (live.filter(F.col("shop_layout").isin(list(layouts))) if layouts else live).drop("shop_layout")
            return live.filter(F.col("site").isin(self.sites(*layouts))) if layouts else live
        caps = self.captures
        if layouts:
            caps = caps.filter(F.col("site").isin(self.sites(*layouts)))
        return self._live_of(caps)

    def live_with_profile(self, *layouts: str) -> DataFrame:
        """Live captures joined to their shop's profile columns."""
        prof = self.shops_of(*layouts).select("site", "layout", "base_url", "api_url", "cdn_url",
                                              "page_size")
        return self.live(*layouts).join(prof, "site")
