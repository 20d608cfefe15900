"""Fuzz raw line parsing against Python's JSON parser, using synthetically corrupted lines."""

import copy
import json
import random

from listing_lake.operators.lines import validate_lines, parse_lines
from listing_lake.operators.reshape import flatten_listings
from tests.support import assert_same_rows, create_df

RECORD = {
    "link": {"href": "/ad/1"},
    "listing": {
        "title": "Vista ao mar 🌊",
        "pricingInfos": [{"price": "500000", "yearlyIptu": "900"}, {"price": "2000"}],
        "address": {
            "zipCode": "01",
            "zipcode": "02",
            "point": {"lat": -23.5, "lon": -46},
        },
        "usableAreas": ["50", "60"],
        "bedrooms": [2, 3],
        "amenities": ["POOL"],
    },
    "medias": [{"url": "a.jpg"}],
}
REPLACEMENTS = [
    None,
    7,
    "7",
    "x",
    "",
    [],
    [None],
    ["7"],
    [7, {}],
    [[7]],
    {},
    {"price": 7},
]


def generate_corrupt_line(rng: random.Random) -> str:
    """Serialize `RECORD` with up to three mistyped values and an occasional single-character edit."""
    record = copy.deepcopy(RECORD)
    for _ in range(rng.randint(0, 3)):
        parent = record
        key = rng.choice(["link", "medias", *["listing"] * 8])
        while (
            parent[key] and isinstance(parent[key], dict | list) and rng.random() < 0.85
        ):
            parent = parent[key]
            key = rng.choice(
                list(parent) if isinstance(parent, dict) else range(len(parent))
            )
        parent[key] = copy.deepcopy(rng.choice(REPLACEMENTS))
    line = json.dumps(record, ensure_ascii=False)
    if rng.random() < 0.3:
        offset = rng.randrange(len(line) + 1)
        line = (
            line[:offset]
            + rng.choice(["", *"{}[],:\"'x"])
            + line[offset + rng.randint(0, 1) :]
        )
    return line + rng.choice([",", ""])


def get_at_path(value, *path):
    for key in path:
        if isinstance(key, int):
            value = value[key] if isinstance(value, list) and value else None
        else:
            value = value.get(key) if isinstance(value, dict) else None
    return value


def text(value):
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def number(value, numeric_type):
    try:
        return numeric_type(text(value))
    except (TypeError, ValueError):
        return None


def expected_rows(line: str) -> list[tuple]:
    try:
        record = json.loads(line.strip().removesuffix(","))
    except ValueError:
        return []
    listing = get_at_path(record, "listing")
    areas = get_at_path(listing, "usableAreas")
    amenities = get_at_path(listing, "amenities")
    postcodes = [get_at_path(listing, "address", key) for key in ("zipCode", "zipcode")]
    fields = (
        text(get_at_path(record, "link", "href")),
        text(get_at_path(listing, "title")),
        text(next((code for code in postcodes if code is not None), None)),
        number(get_at_path(listing, "address", "point", "lat"), float),
        text(get_at_path(listing, "pricingInfos", 0, "price")),
        number(get_at_path(listing, "bedrooms", 0), int),
        list(map(text, amenities)) if isinstance(amenities, list) else None,
    )
    return [(text(area), *fields) for area in areas] if isinstance(areas, list) else []


def test_parsing_corrupt_lines_matches_python_json_parser(spark):
    rng = random.Random(1)
    lines = dict(enumerate(generate_corrupt_line(rng) for _ in range(3_000)))
    lines_df = create_df(spark, "n bigint, line string", lines.items())
    columns = (
        "n",
        "area",
        "href",
        "title",
        "zipcode",
        "lat",
        "price",
        "bedrooms",
        "amenities",
    )
    assert_same_rows(
        flatten_listings(parse_lines(lines_df), ["n"]).select(*columns),
        [(n, *row) for n, line in lines.items() for row in expected_rows(line)],
    )
    assert_same_rows(
        validate_lines(lines_df).filter("reason IS NOT NULL").select("n"),
        [(n,) for n, line in lines.items() if not expected_rows(line)],
    )
