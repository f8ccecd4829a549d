from tablecraft.plans.listings import current_offers, jobs, sql
from tablecraft.plans.listings.crawl import build_brand_catalog
from tablecraft.plans.listings.current_offers import CurrentOffersStore
from tablecraft.sources.csv_files import read_csv
from tablecraft.sources.editions import Editions
from tablecraft.sources.tables import read_table
from tests.awkward_tables import UNPARSEABLE_BODIES, at, make_offer, make_page_body
from tests.support import (
    assert_matches_sql,
    assert_rows,
    get_current_version,
    parametrize_sql_jobs,
    write_tables,
)


@parametrize_sql_jobs(
    {
        jobs.listing_ingest: sql.LISTING_TABLE,
        jobs.listing_ingest_stream: sql.LISTINGS_WITH_FETCH_TIMES,
        jobs.listing_latest_upsert: sql.CURRENT_OFFERS,
        jobs.crawl_coverage: sql.CRAWL_COVERAGE,
        jobs.car_brand_catalog: sql.CAR_BRAND_CATALOG,
    }
)
def test_matches_sql(compare_with_sql, job, statement):
    compare_with_sql(job, statement)


def test_unparseable_pages_are_quarantined_and_counted(spark, awkward_dir, tmp_path):
    row_count = jobs.listing_ingest(spark, awkward_dir, str(tmp_path)).count()
    version = get_current_version(spark, tmp_path, "listings")
    assert version.read_report("rows_written") == {
        "listings": row_count,
        "unreadable_pages": len(UNPARSEABLE_BODIES),
    }
    quarantined_df = read_csv(
        spark, f"{tmp_path}/listings/latest/rows/kind=unreadable_page"
    ).select("page_id")
    assert_rows(
        quarantined_df, [(100 + index,) for index in range(len(UNPARSEABLE_BODIES))]
    )


def test_brand_catalog_applies_aliases_and_min_count(spark, awkward_dir):
    catalog = build_brand_catalog(
        read_table(spark, awkward_dir, "offer_pages"), 11, {"ALFA_TWO_MOTOR": "ALFA"}
    )
    assert_rows(catalog, [("ALFA", 11, False, True, 11)])


def test_upsert_handles_late_overlapping_and_replayed_batches(
    spark, awkward_dir, tmp_path
):
    pages = read_table(spark, awkward_dir, "offer_pages")
    store = CurrentOffersStore(Editions(spark, str(tmp_path), "offers"))
    for batch_filter in ("page_id != 2", "page_id <= 3", "page_id <= 3"):
        store.merge(pages.filter(batch_filter))
    store.catch_up(pages, batches=3)

    assert_matches_sql(store.read(), awkward_dir, sql.CURRENT_OFFERS)
    assert store.without_id().count() == 6
    assert len(list(store.editions.complete())) == 2


def write_offer_pages(data_dir, bodies) -> str:
    rows = [
        (page_id, 1, "ALFA", "007", page_id, at("2020-12-05"), body)
        for page_id, body in enumerate(bodies, start=1)
    ]
    return write_tables(data_dir, offer_pages=rows)


def test_json_parsing_accepts_duplicate_keys_and_rejects_trailing_text(spark, tmp_path):
    # The last two bodies are deliberately malformed so they look complete when parsed inside a JSON array.
    duplicate_key_offer = '{"id":"a","state":{"mileage":1,"mileage":2},"vehicle_info":{"equipment":{"abs":true,"abs":true}}}'
    malformed_bodies = ['{"offers":[{}]},"end of document"] <html>', '{"offers":[{}]}]']
    data_dir = write_offer_pages(
        tmp_path,
        [f'{{"offers":[{duplicate_key_offer},{{"id":"b"}}]}}', *malformed_bodies],
    )
    for job in (jobs.listing_ingest, jobs.listing_ingest_stream):
        assert_rows(
            job(spark, data_dir).select("page_id", "offer_pos", "mileage"),
            [(1, 1, 2), (1, 2, None)],
        )
    assert_rows(jobs.crawl_coverage(spark, data_dir), [("ALFA", 1, 3, 2, 2, 0, None)])


def test_compacting_small_batches_does_not_rewrite_large_part(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(current_offers, "PARTS_BEFORE_FOLDING", 3)
    bodies = [
        make_page_body(make_offer("often", price), make_offer(str(price)))
        for price in range(23)
    ]
    data_dir = write_offer_pages(tmp_path / "tables", bodies)
    pages = read_table(spark, data_dir, "offer_pages")
    store = CurrentOffersStore(Editions(spark, str(tmp_path), "offers"))
    for batch_filter in (
        "page_id <= 20",
        "page_id = 23",
        "page_id = 21",
        "page_id = 22",
    ):
        store.merge(pages.filter(batch_filter))

    assert [
        version.read_table("offers").count() for version in store.editions.complete()
    ] == [4, 2, 2, 21]
    assert [size for _, size in store.editions.current().read_report("parts")] == [
        20,
        3,
    ]
    assert_matches_sql(store.read(), data_dir, sql.CURRENT_OFFERS)
