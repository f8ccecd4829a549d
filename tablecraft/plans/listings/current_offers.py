"""Incrementally upserted table holding the latest state of each offer."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tablecraft.plans.listings.offers import parse_listings
from tablecraft.sources.editions import Editions
from tablecraft.sources.tables import create_literal_table
from tablecraft.sources.workspace import materialize

# ``offer_pos`` is stored with each offer because it is the final tiebreaker when selecting the latest record.
_SCHEMAS = {
    "offers": """
        offer_id string, last_seen timestamp_ntz, page_id bigint, offer_pos int, brand string,
        price double, hidden boolean, sightings bigint, first_seen timestamp_ntz""",
    "without_id": "page_id bigint, offer_pos int, fetched_at timestamp_ntz, brand string, price double, hidden boolean",
    "merged_pages": "page_id bigint",
}
# Once this many parts exist, a merge compacts small recent parts into the one it writes.
PARTS_BEFORE_FOLDING = 8


class _VersionPart(NamedTuple):
    """Manifest entry with an output version's directory name and the number of pages its tables cover."""

    name: str
    pages: int


class CurrentOffersStore:
    """Table with one row per offer ID, versioned so that an interrupted merge leaves the previous version intact.

    The table is merge-on-read: each merge writes its own batch and a manifest of active parts, and reads
    combine those parts. A part is compacted only when later batches total at least half its size, so each
    row is rewritten a logarithmic number of times. Do not delete versions listed in the current manifest.

    Merged page IDs are tracked, which makes merges idempotent. Batches can arrive out of order, overlap
    or be replayed without changing the result.
    """

    def __init__(self, versioned_output: Editions):
        self.editions = versioned_output

    def read(self) -> DataFrame:
        """Return the latest record for each offer, with its occurrence count and first and last seen timestamps."""
        return _get_latest_per_offer(self._stored("offers", self._parts())).select(
            "offer_id",
            "page_id",
            "brand",
            "price",
            "hidden",
            "sightings",
            "first_seen",
            "last_seen",
        )

    def without_id(self) -> DataFrame:
        """Return the records that were quarantined because they have no ``offer_id``."""
        return self._stored("without_id", self._parts())

    def catch_up(self, pages_df: DataFrame, batches: int) -> None:
        """Merge unprocessed pages in equal-width ``page_id`` ranges, skipping earlier, fully merged ranges."""
        unmerged_df = pages_df.select("page_id").join(
            self._stored("merged_pages", self._parts()), "page_id", "left_anti"
        )
        min_page_id, max_page_id = unmerged_df.agg(
            F.min("page_id"), F.max("page_id")
        ).first()
        if min_page_id is None:
            return
        batch_width = (max_page_id - min_page_id) // batches + 1
        for start in range(min_page_id, max_page_id + 1, batch_width):
            self.merge(
                pages_df.filter(
                    col("page_id").between(
                        start, min(start + batch_width - 1, max_page_id)
                    )
                )
            )

    def merge(self, pages_df: DataFrame) -> None:
        """Upsert the offers in ``pages_df``, skipping pages that are already merged."""
        parts = self._parts()
        page_id_range = pages_df.agg(F.min("page_id"), F.max("page_id")).first()
        merged_ids_df = self._stored("merged_pages", parts).filter(
            col("page_id").between(*page_id_range)
        )
        new_ids_df = pages_df.select("page_id").join(
            merged_ids_df, "page_id", "left_anti"
        )
        page_count = new_ids_df.count()
        if not page_count:
            return
        parts_to_compact = []
        if len(parts) >= PARTS_BEFORE_FOLDING:
            while parts and parts[-1].pages <= 2 * page_count:
                page_count += parts[-1].pages
                parts_to_compact.append(parts.pop())

        listings_df = parse_listings(
            pages_df,
            ["offer_id", "brand", "price", "hidden"],
            ["page_id", "fetched_at"],
        )
        new_listings_df = materialize(
            listings_df.join(merged_ids_df, "page_id", "left_anti")
        )
        updates_df = new_listings_df.filter("offer_id IS NOT NULL").selectExpr(
            "* EXCEPT (fetched_at)",
            "1L AS sightings",
            "fetched_at AS first_seen",
            "fetched_at AS last_seen",
        )
        missing_id_df = new_listings_df.filter("offer_id IS NULL").drop("offer_id")
        tables = {
            "offers": _get_latest_per_offer(
                self._stored("offers", parts_to_compact).unionByName(updates_df)
            ),
            "without_id": self._stored("without_id", parts_to_compact)
            .unionByName(missing_id_df)
            .hint("rebalance"),
            "merged_pages": self._stored("merged_pages", parts_to_compact)
            .union(new_ids_df)
            .hint("rebalance"),
        }
        with self.editions.publish() as version:
            version.write_tables(tables)
            version.write_report(
                "parts",
                [*parts, _VersionPart(version.folder.rpartition("/")[2], page_count)],
            )

    def _parts(self) -> list[_VersionPart]:
        current_version = self.editions.current()
        return (
            [_VersionPart(*part) for part in current_version.read_report("parts")]
            if current_version
            else []
        )

    def _stored(self, name: str, parts: list[_VersionPart]) -> DataFrame:
        spark = self.editions.spark
        paths = [f"{self.editions.folder}/{part.name}/{name}" for part in parts]
        return (
            spark.read.schema(_SCHEMAS[name]).parquet(*paths)
            if paths
            else create_literal_table(spark, [], _SCHEMAS[name])
        )


def _get_latest_per_offer(offers_df: DataFrame) -> DataFrame:
    offer_state = struct(
        "last_seen", "page_id", "offer_pos", "brand", "price", "hidden"
    )
    return (
        offers_df.groupBy("offer_id")
        .agg(
            F.max(offer_state).alias("latest"),
            F.sum("sightings").alias("sightings"),
            F.min("first_seen").alias("first_seen"),
        )
        .select("offer_id", "latest.*", "sightings", "first_seen")
    )
