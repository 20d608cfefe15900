"""Run the lake's stages on a directory of tables, writing layers to a new scratch directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_lake import schemas
from listing_lake.functions.columns import distinct_elements
from listing_lake.operators import flags, reshape
from listing_lake.operators.criteria import DEFAULT_SEARCH, filter_listings
from listing_lake.operators.nearest import Landmarks
from listing_lake.operators.snapshots import (
    get_latest_snapshot_date,
    get_snapshot_dates,
)
from listing_lake.plans.layers import (
    curate,
    erasure,
    extract,
    fetch,
    monthly,
    nested,
    process,
)
from listing_lake.schemas import SNAPSHOT_COLUMN
from listing_lake.sources import service
from listing_lake.sources.files import join
from listing_lake.sources.lake import Lake, Layer
from listing_lake.sources.scratch import make_scratch_path
from listing_lake.sources.tables import read_fields, read_table, read_text_table

AMENITY_CODES = {
    "elevator": flags.ELEVATOR,
    "pool": "POOL",
    "gym": "GYM",
    "balcony": "BALCONY",
    "furnished": "FURNISHED",
    "concierge": "CONCIERGE_24H",
}

KEYWORDS = {
    "sea_view": flags.SEA_VIEW_PHRASES,
    "needs_work": ("precisando de reparos",),
    "renovated": ("reformado", "reformada"),
    "financing": ("aceita financiamento",),
    "marble": ("mármore",),
}

ENERGY_FIELDS = (
    schemas.ExtraField("energy_label", "listing.energyRating.label", "string"),
    schemas.ExtraField("energy_audited", "listing.energyRating.audited", "boolean"),
)

UNIT_FIELDS = (
    ENERGY_FIELDS[0],
    schemas.ExtraField("unit_floor", "listing.unitFloor", "bigint"),
    schemas.ExtraField("unit_types", "listing.unitTypes", "array<string>"),
)

# Record fields exported to a price comparison site.
FEED_FIELDS = (
    "link.href",
    "listing.address.city",
    "listing.address.point",
    "listing.pricingInfos.businessType",
    "listing.pricingInfos.price",
    "medias.url",
)

ERASED_ACCOUNTS = ("acc-1",)

# A raw line is on time if it landed by the end of its snapshot date, in UTC.
IS_ON_TIME = f"unix_seconds(landed_at) < 86400L * (unix_date({SNAPSHOT_COLUMN}) + 1)"

CURATION_BY_CITY = curate.Curation(
    amenity_flags={"elevator": flags.ELEVATOR, "pool": "POOL"},
    phrase_flags={
        "oceanView": flags.SEA_VIEW_PHRASES,
        "financing": ["Aceita financiamento."],
    },
    partition_by="city",
    unknown_distance=None,
)


def paged_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each search's pagination from the response log and report its outcome."""
    paging = service.PaginationConfig()
    searches = service.get_recorded_attempts(
        read_table(spark, data_dir, "search_pages"), paging
    )
    return service.summarize_crawl_outcomes(
        service.crawl(searches, service.replay_transport, paging)
    )


def offset_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results on pages starting at or before offset 100."""
    return extract.get_results_up_to_offset(read_table(spark, data_dir, "search_pages"))


def extract_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw layer and return one row per line, with its source page."""
    responses = read_text_table(spark, data_dir, "search_pages")
    return extract.extract(responses, make_scratch_path(spark, "lake")).records


def processed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw lines to files, process them, and return the processed layer."""
    lines = read_table(spark, data_dir, "raw_lines")
    lake = Lake(spark, make_scratch_path(spark, "lake"))
    lake.raw.replace(lines, get_snapshot_dates(lines))
    process.process(
        spark, lake.raw.root, lake.processed.root, quarantine=lake.quarantine.root
    )
    return lake.processed.read()


def processed_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the raw lines, backfill the energy rating where present, and return all snapshots."""
    lines = read_table(spark, data_dir, "raw_lines")
    lake = Lake(spark, make_scratch_path(spark, "lake"))
    lake.raw.replace(lines, get_snapshot_dates(lines))
    process.process(spark, lake.raw.root, lake.processed.root)
    rebuilt_dates = process.backfill(
        spark, lake.raw.root, lake.processed.root, ENERGY_FIELDS
    )
    return lake.processed.read().withColumn(
        "backfilled", F.col(SNAPSHOT_COLUMN).isin(rebuilt_dates)
    )


def inferred_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the raw lines as nested Parquet with an inferred schema, and profile its fields."""
    lines = read_table(spark, data_dir, "raw_lines")
    lake = Lake(spark, make_scratch_path(spark, "lake"))
    lake.raw.replace(lines, get_snapshot_dates(lines))
    table = nested.store_nested(spark, lake.raw.root, join(lake.root, "nested"))
    return nested.profile_fields(table.records)


def nested_table_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load on-time and then late lines into the nested table, and report each snapshot's update."""
    lines = read_table(spark, data_dir, "raw_lines")
    lake = Lake(spark, make_scratch_path(spark, "lake"))
    paths = lake.raw.root, join(lake.root, "nested")
    lake.raw.append(lines.filter(IS_ON_TIME), "punctual")
    nested.store_nested(spark, *paths)
    lake.raw.append(lines.filter(~F.expr(IS_ON_TIME)), "late")
    return nested.build_update_report(
        nested.store_nested(spark, *paths, incremental=True)
    )


def curated_extra_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register extra fields for on-time lines, add late lines without redeclaring, and curate."""
    lines = read_table(spark, data_dir, "raw_lines")
    coast = Landmarks(read_table(spark, data_dir, "beach_points"))
    lake = Lake(spark, make_scratch_path(spark, "lake"))
    lake.raw.append(lines.filter(IS_ON_TIME), "punctual")
    process.process(spark, lake.raw.root, lake.processed.root, extra_fields=UNIT_FIELDS)
    lake.raw.append(lines.filter(~F.expr(IS_ON_TIME)), "late")
    process.process(spark, lake.raw.root, lake.processed.root)
    curate.curate(spark, lake.processed.root, lake.curated.root, coast)
    extra_columns = [field.name for field in UNIT_FIELDS]
    return lake.curated.read().select(
        "href",
        SNAPSHOT_COLUMN,
        "neighborhood",
        "area",
        *extra_columns,
        *schemas.DEFAULT_FLAG_COLUMNS,
        "dist_from_beach",
    )


def curated_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the processed rows and return the curated layer."""
    coast = Landmarks(read_table(spark, data_dir, "beach_points"))
    lake = Lake(spark, make_scratch_path(spark, "lake"))
    curate.publish_curated(
        read_table(spark, data_dir, "flat_listings"), lake.curated.root, coast
    )
    return lake.curated.read()


def curated_reconfiguration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the default curated layer, change its flags and partitioning, and return it."""
    coast = Landmarks(read_table(spark, data_dir, "beach_points"))
    listings = read_table(spark, data_dir, "flat_listings")
    root = make_scratch_path(spark, "curated")
    dates = get_snapshot_dates(listings)
    for settings in (curate.Curation(), CURATION_BY_CITY):
        curate.publish_curated(listings, root, coast, dates, settings)
    return CURATION_BY_CITY.layer(spark, root).read()


def pages_to_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline on every snapshot's responses and return the curated layer."""
    coast = Landmarks(read_table(spark, data_dir, "beach_points"))
    lake = Lake(spark, make_scratch_path(spark, "lake"))
    monthly.run_snapshots(
        read_text_table(spark, data_dir, "search_pages"), lake.root, coast
    )
    return lake.curated.read()


def snapshot_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish processed rows, rerun the records' latest snapshot, and count rows per partition."""
    listings = read_table(spark, data_dir, "flat_listings")
    records = read_table(spark, data_dir, "raw_listings")
    layer = Layer(
        spark,
        make_scratch_path(spark, "layer"),
        schemas.PROCESSED_SCHEMA,
        ["neighborhood"],
    )
    layer.replace(listings, get_snapshot_dates(listings))
    if latest_date := get_latest_snapshot_date(records):
        monthly.rerun_snapshot(layer, records, latest_date)
    return monthly.count_rows_per_partition(layer.read())


def advertiser_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the layers, erase one advertiser from them, and count remaining rows per snapshot."""
    lines = read_table(spark, data_dir, "raw_lines")
    coast = Landmarks(read_table(spark, data_dir, "beach_points"))
    lake = Lake(spark, make_scratch_path(spark, "lake"))
    lake.raw.replace(lines, get_snapshot_dates(lines))
    process.process(
        spark, lake.raw.root, lake.processed.root, quarantine=lake.quarantine.root
    )
    curate.curate(spark, lake.processed.root, lake.curated.root, coast)
    erased = erasure.erase_accounts(spark, lake.root, ERASED_ACCOUNTS, coast)
    return erasure.build_erasure_report(lake, erased)


def search_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of used residential apartments for sale in Santos."""
    return filter_listings(
        read_table(spark, data_dir, "raw_listings"), DEFAULT_SEARCH
    ).selectExpr(
        "record_id",
        SNAPSHOT_COLUMN,
        "listing.id AS listing_id",
        "link.href",
        "listing.address.neighborhood",
    )


def select_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project every record to the fields requested from the search service."""
    paths = ["record_id", SNAPSHOT_COLUMN, *fetch.REQUESTED_FIELDS]
    return read_fields(spark, data_dir, "raw_listings", paths)


def price_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project every record to its link, location, and nested prices and photo URLs."""
    return read_fields(
        spark, data_dir, "raw_listings", ["record_id", SNAPSHOT_COLUMN, *FEED_FIELDS]
    )


def flatten_all_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every record to the processed columns and source ids, even without a usable area."""
    listings = reshape.flatten_listings(
        read_table(spark, data_dir, "raw_listings"),
        ["record_id", SNAPSHOT_COLUMN, F.col("listing.id").alias("listing_id")],
        keep_without_area=True,
    )
    return listings.select(
        "record_id", "area_index", SNAPSHOT_COLUMN, "listing_id", *schemas.LISTING.names
    )


def typed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return amounts, areas and postcodes as typed values."""
    return process.with_typed_values(
        read_table(spark, data_dir, "flat_listings")
    ).select(
        "href",
        SNAPSHOT_COLUMN,
        "price",
        "monthlyCondoFee",
        "yearlyIptu",
        "area",
        "zipcode",
        "n_unparsed",
    )


def amenity_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return six amenity flags and the distinct amenity count for each row."""
    listings = flags.with_amenity_flags(
        read_table(spark, data_dir, "flat_listings"), AMENITY_CODES
    )
    n_amenities = F.coalesce(F.array_size(distinct_elements("amenities")), F.lit(0))
    return listings.select(
        "href",
        SNAPSHOT_COLUMN,
        "area",
        *AMENITY_CODES,
        n_amenities.alias("n_amenities"),
    )


def keyword_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five case- and accent-insensitive keyword flags, plus the literal sea-view flag."""
    listings = flags.with_curated_flags(
        read_text_table(spark, data_dir, "flat_listings")
    )
    listings = listings.select("href", SNAPSHOT_COLUMN, "oceanView", "description")
    return flags.with_keyword_flags(listings, KEYWORDS).drop("description")


def dist_from_beach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's nearest coast point and distance, plus the legacy first-point distance."""
    listings = read_table(spark, data_dir, "flat_listings").select(
        "href", SNAPSHOT_COLUMN, "lat", "lon"
    )
    return curate.with_beach_distances(
        listings, Landmarks(read_table(spark, data_dir, "beach_points"))
    )


def neighborhood_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize elevators, sea views and beach proximity per neighborhood from nested records."""
    coast = Landmarks(read_table(spark, data_dir, "beach_points"))
    return curate.neighborhood_summary(
        read_table(spark, data_dir, "raw_listings"), coast
    )
