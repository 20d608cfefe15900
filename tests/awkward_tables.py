"""Synthetic edge-case tables, including fake phone numbers and malformed lines.

Values are sampled from short lists so that ties and duplicates are common, with a skew toward the
first value of each list. Every nullable field contains some nulls.
"""

import json
import math
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

DATES = [
    date(2023, 1, 1),
    date(2023, 2, 1),
    date(2023, 2, 15),
    date(2023, 5, 1),
    date(2023, 6, 1),
]
CITIES = ["Santos", "Guarujá", "Guarujá ", ""]
NEIGHBORHOODS = [
    "Orla",
    "007",
    "Beira/Cais",
    "Boqueirão",
    " BOQUEIRAO ",
    "a%20b=c:*",
    "",
]
AMENITIES = ["ELEVATOR", "POOL", "SEA_VIEW", "GYM", "elevator", " POOL", ""]
INVALID_NUMBERS = [
    *(
        "",
        "0",
        "000",
        "1",
        "-5",
        "+7",
        " 70",
        "70\n",
        "٧٠",
        "0000000000070",
        "9" * 12,
        "9" * 22,
    ),
    *(
        "450.000",
        "R$ 450.000,00",
        "72,5",
        "72.55 m²",
        "1.2345",
        "1,234",
        "R$",
        "sob consulta",
    ),
]
TEXTS = [
    "Sala ampla com piso de mármore.",
    "Linda vista para o mar, reformado.",
    "VISTA  PARA\nO MAR! Aceita financiamento 🌊",
    "Com vista para o marco zero, perto da marina",
    "Longe do mar e precisando de reparos",
    "Mármore2 <b>reformada</b> frente pro mar",
    "",
]
FREE_TEXT_QUERIES = [
    " MAR  vista",
    "mármore",
    "mar mar",
    "marina zero",
    "piso reformado",
    "?!",
    "",
]
# Coordinates on the coast, across the antimeridian and at a pole, followed by invalid ones.
CENTRES = [(-23.97, -46.33), (10.0, 179.9995), (89.999, 0.0)]
INVALID_POINTS = [
    *(
        (None, -46.33),
        (math.nan, -46.33),
        (-23.97, math.inf),
        (0.0, 0.0),
        (-46.33, -23.97),
    ),
    *((123.0, -46.33), (-23.97, 313.67), (90.0, 180.0), (-23.97, None)),
]
MALFORMED_LINES = [
    *(
        "",
        " \t",
        ",",
        "<html>502</html>",
        "[1, 2],",
        "null",
        "7",
        '"text"',
        "{}",
        "{},,",
    ),
    *(
        '{"listing": [1]}',
        '{"listing": {"usableAreas": "50"}}',
        '{"listing": {}} trailing',
    ),
    '{"link": 5, "listing": {"usableAreas": [null, 72, "72"], "bedrooms": "x", "address": []}}',
]
MALFORMED_BODIES = [
    "",
    "<html>",
    "[]",
    '{"search": {"result": {"listings": {}}}}',
    '{"search": null}',
]


class _RandomDataGenerator(random.Random):
    def pick(self, choices, null_rate: float = 0.06):
        if self.random() < null_rate:
            return None
        return choices[0] if self.random() < 0.4 else self.choice(choices)

    def maybe(self, value, null_rate: float = 0.04):
        return None if self.random() < null_rate else value

    def some(self, choices, max_size: int = 3):
        return self.maybe(
            [self.pick(choices) for _ in range(self.randint(0, max_size))]
        )

    def number(self, low: int, high: int, step: int = 1):
        if self.random() < 0.12:
            return self.maybe(self.choice(INVALID_NUMBERS), 0.2)
        return str(self.randrange(low, high, step))

    def point(self):
        if self.random() < 0.1:
            return self.choice(INVALID_POINTS)
        lat, lon = CENTRES[0] if self.random() < 0.7 else self.choice(CENTRES)
        if self.random() < 0.3:
            return lat, lon
        lat = lat + self.randint(-6, 0) * 0.00137
        lon = lon + self.randint(-4, 4) * 0.00151
        return lat, lon - 360 * (lon > 180)

    def moment(self, day: date, max_minutes: int) -> datetime:
        start = datetime(day.year, day.month, day.day, tzinfo=UTC)
        return start + timedelta(
            seconds=150 * self.randint(-1, max_minutes * 60 // 150)
        )


def write(output_dir: Path, layouts_from: str, seed: int = 1) -> None:
    rng = _RandomDataGenerator(seed)
    flat_listings = [_generate_flat_listing(rng) for _ in range(900)]
    tables = {
        "flat_listings": flat_listings + flat_listings[:20] * 5,
        "raw_listings": [
            _generate_raw_listing(rng, record_id) for record_id in range(700)
        ],
        "raw_lines": [_generate_raw_line(rng, line_id) for line_id in range(200)],
        "searches": [_search(rng, search_id) for search_id in range(80)],
        "search_pages": _generate_search_pages(rng),
        "beach_points": _generate_beach_points(),
        "landmark_lists": [
            _generate_landmark_list(rng, list_id) for list_id in range(70)
        ],
        "lake_objects": _generate_lake_objects(rng),
    }
    for name, rows in tables.items():
        schema = pq.read_schema(Path(layouts_from) / f"{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )


def _generate_address(rng: _RandomDataGenerator) -> dict:
    return {
        "street": rng.pick(["Rua A", "Rua B", ""]),
        "streetNumber": rng.pick([str(number) for number in range(1, 9)]),
        "neighborhood": rng.pick(NEIGHBORHOODS),
        "city": rng.pick(CITIES),
        "state": rng.pick(["São Paulo", "SP"]),
    }


def _generate_pricing(rng: _RandomDataGenerator) -> dict:
    return {
        "price": rng.number(300_000, 900_000, 50_000),
        "monthlyCondoFee": rng.number(0, 900, 100),
        "yearlyIptu": rng.number(0, 3_000, 500),
    }


def _generate_flat_listing(rng: _RandomDataGenerator) -> dict:
    lat, lon = rng.point()
    count_fields = ("bedrooms", "bathrooms", "suites", "parkingSpace")
    return {
        "href": rng.pick(["/ad/0", "", *(f"/ad/{number}" for number in range(1, 120))]),
        "title": rng.pick(TEXTS),
        "description": rng.pick(TEXTS),
        **_generate_address(rng),
        "zipcode": rng.pick(
            ["01234567", "01234-567", "0123456", "0-1234-567", "0123456x", ""]
        ),
        "lat": lat,
        "lon": lon,
        **_generate_pricing(rng),
        "area": rng.number(40, 100, 5),
        **{name: rng.pick([2, 1, 0, -1, 99]) for name in count_fields},
        "amenities": rng.some(AMENITIES, 4),
        "extracted_date": rng.pick(DATES, 0),
    }


def _generate_record(rng: _RandomDataGenerator) -> dict:
    lat, lon = rng.point()
    listing_id = rng.pick(["0", "", "é", "\U0001f30a", "～", *map(str, range(1, 260))])
    phones = [None, "123", *(f"(00) {n:04d}-0000" for n in range(60)), "0000050000"]
    account_id = rng.pick([f"acc-{number}" for number in range(50)])

    def sample_phone():
        return rng.choice(phones) if rng.random() < 0.03 else None

    pricing = [
        rng.maybe(
            {
                "businessType": rng.pick(["SALE", "RENTAL", "sale"]),
                **_generate_pricing(rng),
            }
        )
        for _ in range(rng.choice([0, 1, 1, 2, 2, 3]))
    ]
    address = _generate_address(rng)
    address |= {"country": rng.pick(["Brasil"]), "zipCode": rng.pick(["01234567"])}
    count_fields = ("bedrooms", "bathrooms", "suites", "parkingSpaces")
    listing = {
        "id": listing_id,
        "title": rng.pick(TEXTS),
        "description": rng.pick(TEXTS),
        "address": rng.maybe({**address, "point": rng.maybe({"lat": lat, "lon": lon})}),
        "pricingInfos": rng.maybe(pricing),
        "usableAreas": rng.maybe(
            [rng.number(40, 100, 5) for _ in range(rng.pick([1, 0, 2], 0))]
        ),
        **{name: rng.some([2, 1, 0, -1, 21]) for name in count_fields},
        "amenities": rng.some(AMENITIES, 4),
        "unitTypes": rng.some(["APARTMENT", "HOME"]),
        "unitSubTypes": rng.some(["LOFT", "PENTHOUSE", "UnitSubType_NONE"], 1),
        "usageTypes": rng.some(["RESIDENTIAL", "COMMERCIAL"]),
        "listingType": rng.pick(["USED", "DEVELOPMENT"]),
        "unitFloor": rng.pick([0, 1]),
        "whatsappNumber": sample_phone(),
        "advertiserContact": rng.maybe({"phones": rng.maybe([sample_phone()])}),
    }
    account = {
        "id": account_id,
        "name": rng.pick(["Casa", "Lar", ""], 0.4),
        "licenseNumber": rng.pick(["", "X-1", "X-2"], 0.4),
        "phones": rng.maybe({"primary": sample_phone(), "mobile": sample_phone()}),
    }
    photo = {
        "type": rng.pick(["IMAGE", "PLACEHOLDER"]),
        "url": rng.maybe(f"p{rng.randrange(150)}"),
    }
    return {
        "link": rng.maybe({"href": rng.maybe(f"/ad/{listing_id}")}),
        "listing": rng.maybe(listing),
        "account": rng.maybe(account, 0.1),
        "medias": rng.some([photo, {"type": "IMAGE", "url": ""}]),
    }


def _generate_record_json(rng: _RandomDataGenerator) -> str:
    text = json.dumps(_generate_record(rng), ensure_ascii=rng.random() < 0.5)
    return text.replace("NaN", "null").replace("Infinity", "1e3")


def _generate_raw_listing(rng: _RandomDataGenerator, record_id: int) -> dict:
    day = rng.choice(DATES)
    metadata = {
        "record_id": record_id,
        "extracted_date": day,
        "landed_at": rng.moment(day, 72_000),
    }
    return metadata | _generate_record(rng)


def _generate_raw_line(rng: _RandomDataGenerator, line_id: int) -> dict:
    day = rng.choice(DATES[:3])
    line = _generate_record_json(rng)
    variants = [
        line + ",",
        line,
        f" {line}, \t",
        line.replace('"zipCode"', '"zipcode"'),
        line.replace("[2", '["2"').replace('"price": "500000"', '"price": 500000'),
        line[:-1] + ', "new": [[1.5, {"deep": true}], []]}',
        line[: len(line) // 2],
    ]
    is_malformed = line_id in range(0, 9 * len(MALFORMED_LINES), 9)
    return {
        "line_id": line_id,
        "extracted_date": day,
        "file_name": rng.pick(["a.json", "b c.json"], 0),
        "landed_at": rng.moment(day, 72_000),
        "line": (
            MALFORMED_LINES[line_id // 9] if is_malformed else rng.pick(variants, 0)
        ),
    }


def _search(rng: _RandomDataGenerator, search_id: int) -> dict:
    lat, lon = rng.point()

    def sample_filter(*choices):
        return rng.pick(choices, 0.6)

    return {
        "search_id": search_id,
        "extracted_date": rng.pick([*DATES, date(2022, 12, 1)], 0),
        "city": sample_filter(*CITIES),
        "state": sample_filter("São Paulo", ""),
        "country": sample_filter("Brasil", ""),
        "neighborhood": sample_filter(*NEIGHBORHOODS),
        "business": sample_filter("SALE", "RENTAL", ""),
        "listing_type": sample_filter("USED", ""),
        "unit_types": sample_filter(["APARTMENT", None], ["HOME"], [], [None]),
        "unit_sub_types": sample_filter(
            ["UnitSubType_NONE", "LOFT"], ["PENTHOUSE"], []
        ),
        "usage_types": sample_filter(["RESIDENTIAL"], []),
        "point_lat": lat,
        "point_lon": lon,
        "radius_m": rng.pick(
            [400.0, 0.001, 152.24, 5e3, 3e7, 0.0, -1.0, math.inf, math.nan]
        ),
        "q": rng.pick(FREE_TEXT_QUERIES),
    }


def _generate_search_pages(rng: _RandomDataGenerator) -> list[dict]:
    rows = []
    for search_id in [*range(24), 999]:
        day, offset = rng.choice(DATES[:3]), 0
        for _ in range(rng.randint(1, 14)):
            page_size = rng.pick([20, 20, 3, 0], 0)
            elements = [rng.choice(["7", "null", "[]", "{}"]) for _ in range(page_size)]
            elements[:3] = [_generate_record_json(rng) for _ in elements[:3]]
            total = rng.pick(["57", "200", "0", "-3", "null"], 0)
            result = f'{{"listings": [{", ".join(elements)}]}}'
            body = f'{{"search": {{"result": {result}, "totalCount": {total}}}}}'
            status = rng.pick([200] * 9 + [429, 500, 503, 599, 403])
            if rng.random() < 0.06:
                body = rng.choice([*MALFORMED_BODIES, body[:-2], body + "}"])
            rows.append(
                {
                    "response_id": len(rows),
                    "search_id": search_id,
                    "extracted_date": day,
                    "page_offset": offset,
                    "fetched_at": rng.moment(day, 45),
                    "status": status,
                    "body": body if status else None,
                }
            )
            offset += rng.pick(
                [page_size, page_size, page_size, page_size, 0, 10], 0
            ) * (status == 200)
    rows += rng.sample(rows, 30)
    rng.shuffle(rows)
    return rows


def _generate_beach_points() -> list[dict]:
    points = [
        (-23.9712 - 0.00011 * step**2, -46.336 + 0.00173 * step) for step in range(9)
    ]
    points += [points[-1], (-23.97, -46.33)]
    points += [(10.001, 179.9991), (10.0012, -179.9983), (-48.0, -92.7)]
    return [
        {"point_id": 10 * index - 20, "lat": lat, "lon": lon}
        for index, (lat, lon) in enumerate(points)
    ]


def _generate_landmark_list(rng: _RandomDataGenerator, list_id: int) -> dict:
    points = [rng.point() for _ in range(rng.pick([6, 0, 1, 2, 3, 30], 0))]
    shift = 0.000311 + 0.0000173 * (list_id % 5)
    lats = [lat and lat - shift for lat, _ in points]
    lons = [lon and lon - shift for _, lon in points]
    return {
        "list_id": list_id,
        "kind": rng.pick(["PARK", "PIER", "park", ""]),
        "lats": rng.maybe(lats + [1.0] * (rng.random() < 0.08)),
        "lons": rng.maybe(lons),
    }


def _generate_lake_objects(rng: _RandomDataGenerator) -> list[dict]:
    days = ["2023-01-01", "2023-02-01", "2023-12-01"]
    days += ["2023-02-30", "2023-1-1", "2023-01-15", "2024-01-01"]
    subdirs = [
        "",
        "_temporary/0/",
        "neighborhood=/",
        "neighborhood=__HIVE_DEFAULT_PARTITION__/",
    ]
    subdirs += map(
        "neighborhood={}/".format, ("007", "A%2fB", "A%2FB", "a+b%zz%25%2", "S%E3o")
    )
    file_names = [
        "1.parquet",
        "2.parquet",
        "p.PARQUET",
        ".p.parquet.crc",
        "a.json",
        "_SUCCESS",
    ]
    keys = {
        "no-root",
        "lonely/readme.txt",
        "/processed/extracted_date=2023-01-01/a.parquet",
    }
    for _ in range(1_500):
        layer = rng.choice(["raw", "processed", "curated", "Curated"])
        prefix = f"{rng.pick('abcd', 0)}/{layer}/extracted_date={rng.pick(days, 0)}"
        keys.add(f"{prefix}/{rng.pick(subdirs, 0)}{rng.choice(file_names)}")
    sizes = [0, 16 * 2**20 - 1, 16 * 2**20, 128 * 2**20, 128 * 2**20 + 1]
    return [
        {
            "object_key": key,
            "size_bytes": rng.choice(sizes),
            "modified_at": rng.moment(DATES[0], 8),
        }
        for key in sorted(keys)
    ]
