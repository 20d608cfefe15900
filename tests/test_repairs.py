import math

from listing_lake.catalog import QUERIES
from listing_lake.plans.quality.repairs import repair_places
from listing_lake.sources.tables import read_table
from tests.support import listings, values


def test_repairs_and_labels_each_location_error(spark):
    def make_listing(
        href: str, lat, lon, neighborhood: str | None = "Boqueirão", number: int = 1
    ) -> dict:
        address = {"city": "Santos", "neighborhood": neighborhood, "street": "Rua A"}
        return {
            "href": href,
            "lat": lat,
            "lon": lon,
            "streetNumber": str(number),
            **address,
        }

    listings_df = listings(
        spark,
        *(make_listing("sound", -24 + step / 1000, -46.0) for step in range(9)),
        *(make_listing("pinned", -24.0, -46.01, number=number) for number in range(5)),
        make_listing("swapped", -46.0, -24.0, " BOQUEIRAO"),
        make_listing("far", 0.0, 0.0, None),
        make_listing("nan", math.nan, -46.0, ""),
        make_listing("half", None, -46.0),
        make_listing("unknown", None, None, "Vila"),
    )
    repaired_df = repair_places(listings_df)
    columns = ("href", "neighborhood", "respelled", "lat", "lon", "point_fault")
    assert values(repaired_df.filter("href != 'sound'"), *columns) == [
        ("far", None, False, None, None, "far_from_city"),
        ("half", "Boqueirão", False, None, None, "invalid"),
        ("nan", "", False, None, None, "invalid"),
        *[("pinned", "Boqueirão", False, None, None, "placeholder")] * 5,
        ("swapped", "Boqueirão", True, -24.0, -46.0, "swapped"),
        ("unknown", "Vila", False, None, None, None),
    ]
    valid_filter = "href = 'sound'"
    assert values(repaired_df.filter(valid_filter), *listings_df.columns) == values(
        listings_df.filter(valid_filter)
    )


def test_repairs_preserve_all_rows_and_unrelated_columns(spark, awkward_dir):
    listings_df = read_table(spark, awkward_dir, "flat_listings")
    other_columns = listings_df.drop("neighborhood", "lat", "lon").columns
    repaired_df = QUERIES["repaired_listings"](spark, awkward_dir)
    assert values(repaired_df, *other_columns) == values(listings_df, *other_columns)
