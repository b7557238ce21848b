"""Small change feeds for tests. All names, addresses, phone numbers and reviews are synthetic."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse.defaults import FIRST_RUN, LATEST_RUN, RUN_TIMES
from tillhouse.model import OPERATIONAL_TABLES, REVIEWS

Feed = Mapping[str, Sequence[dict]]

TABLES = {table.name: table for table in (*OPERATIONAL_TABLES, REVIEWS)}
DEFAULT_TIMESTAMP = datetime(2025, 2, 1)
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "decimal(10,2)": pa.decimal128(10, 2),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_feed(output_dir: Path, feed: Feed) -> str:
    """Append one Parquet file to each table in ``output_dir``. Missing columns are written as null."""
    for name, table in TABLES.items():
        columns = (
            table.columns
            if table is REVIEWS
            else {**table.columns, "visible_at": "timestamp_ntz"}
        )
        schema = pa.schema(
            [(column, _ARROW_TYPES[data_type]) for column, data_type in columns.items()]
        )
        table_dir = output_dir / (
            "reviews.parquet" if table is REVIEWS else f"src_{name}.parquet"
        )
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(list(feed.get(name, ())), schema),
            table_dir / f"{uuid4().hex}.parquet",
        )
    return str(output_dir)


def version(
    timestamp: datetime = DEFAULT_TIMESTAMP,
    visible_at: datetime | None = None,
    **values,
) -> dict:
    return {**values, "updated_at": timestamp, "visible_at": visible_at or timestamp}


def seen(
    feed: Feed, table_name: str, as_of: datetime = datetime.max
) -> dict[int, dict]:
    """Return the latest version of each source row visible at ``as_of``, keyed by id."""
    rows = sorted(feed.get(table_name, ()), key=lambda row: row["visible_at"])
    return {
        row[TABLES[table_name].key]: row for row in rows if row["visible_at"] <= as_of
    }


def random_feed(
    seed: int, faults_from: datetime = datetime.min
) -> dict[str, list[dict]]:
    """Generate a feed with extreme ids and amounts, nulls, duplicates, late rows and stale or boundary timestamps.

    Rows that fail a quality check are not visible before ``faults_from``, and every table is fresh at each run.
    """
    return _FeedGenerator(Random(seed), faults_from).feed()


class _FeedGenerator:
    SIZES = {
        "customers": 30,
        "stores": 6,
        "products": 9,
        "employees": 10,
        "orders": 160,
        "order_items": 1400,
    }
    TEXTS = (
        *(None, "", "  ", "Plus", "PLUS", "plus ", 'a,"b"\n'),
        *(
            "O'Caf\N{LATIN SMALL LETTER E WITH ACUTE}",
            "O'Cafe\N{COMBINING ACUTE ACCENT}",
        ),
        *("\N{SHOPPING TROLLEY}", "\N{FULLWIDTH TILDE}"),
    )
    STATUSES = (
        *(None, "Placed", "Placed", " placed ", "Packed", "Pac\N{KELVIN SIGN}ed"),
        *("FULFILLED", "Voided", "Refunded"),
    )
    EMAILS = (
        "",
        " ",
        "a@shop.invalid",
        " A@shop.invalid ",
        *(f"user{i}@shop.invalid" for i in range(20)),
    )
    PHONES = (
        None,
        "000-0000",
        "n/a",
        "+999 0001",
        "(999) 0001",
        *(f"999 01{i}" for i in range(20)),
    )
    PRICES = (
        None,
        *map(
            Decimal, ("0", "-1.50", "0.01", "99999999.99", *["2.50", "19.99", "7"] * 6)
        ),
    )
    QUANTITIES = (None, 0, -3, 2**31 - 1, *[1, 2, 5] * 6)

    def __init__(self, rng: Random, faults_from: datetime):
        self.random = rng
        self.faults_from = faults_from
        boundary_ids = [-(2**63), 0, 2**63 - 1]
        self.ids = {
            name: boundary_ids
            + [rng.randrange(-(2**62), 2**62) for _ in range(size - len(boundary_ids))]
            for name, size in self.SIZES.items()
        }

    def feed(self) -> dict[str, list[dict]]:
        feed = {
            name: [row for id_ in ids for row in self.versions(name, id_)]
            for name, ids in self.ids.items()
        }
        feed["reviews"] = [self.review() for _ in range(150)]
        feed["reviews"] += [
            row | {"landed_at": self.time()} for row in feed["reviews"][:15]
        ]
        for rows in feed.values():
            rows += self.random.sample(rows, len(rows) // 10)
            self.random.shuffle(rows)
        return feed

    def time(self) -> datetime:
        boundaries = (
            *RUN_TIMES,
            datetime(2025, 12, 1),
            datetime(2026, 1, 1),
            datetime(2025, 3, 9, 2, 30),
        )
        if self.random.random() < 0.3:
            return self.random.choice(boundaries) + timedelta(
                microseconds=self.random.choice((-1, 0, 0, 1))
            )
        return LATEST_RUN - timedelta(
            days=self.random.randrange(130), hours=self.random.randrange(3)
        )

    def versions(self, table_name: str, id_: int) -> list[dict]:
        arrival_times = {self.time() for _ in range(self.random.choice((1, 1, 2, 4)))}
        if table_name == "orders":
            arrival_times.add(
                min(arrival_times) + timedelta(hours=self.random.choice((1, 48, 49)))
            )
        if table_name != "order_items" and self.faults_from > FIRST_RUN:
            arrival_times.add(DEFAULT_TIMESTAMP)
        zero_lag_times = set(RUN_TIMES) if id_ == 0 else set()
        if zero_lag_times:
            arrival_times |= zero_lag_times | {self.time() for _ in range(40)}
        lags = (
            [timedelta(0)] * 8
            + [timedelta(hours=h) for h in (1, 24, 72, 73, 900)]
            + [timedelta(seconds=-1.5)]
        )
        return [
            version(
                ts if ts in zero_lag_times else ts - self.random.choice(lags),
                ts,
                **self.values(table_name, id_, ts),
            )
            for ts in sorted(arrival_times)
        ]

    def values(self, table_name: str, id_: int | None, arrival_time: datetime) -> dict:
        table = TABLES[table_name]
        choice = self.random.choice
        allow_invalid = arrival_time >= self.faults_from
        by_column = {
            "email": (*self.EMAILS, *[None] * 3 * allow_invalid),
            "phone": self.PHONES,
            "order_status": self.STATUSES,
            "unit_price": self.PRICES,
            "quantity": self.QUANTITIES,
            "rating": (None, 0, 6, 1, 2, 3, 4, 5),
        }
        for column, parent in table.parents.items():
            by_column[column] = (
                (None, 12345)
                if allow_invalid and self.random.random() < 0.1
                else self.ids[parent.name]
            )
        by_type = {
            "string": self.TEXTS,
            "boolean": (None, False, True, True),
            "date": (None, *(self.time().date() for _ in range(9))),
            "timestamp_ntz": (
                None,
                *(min(self.time(), arrival_time) for _ in range(19)),
            ),
        }
        columns = [column for column in table.attributes if column != table.cursor]
        return {table.key: id_} | {
            c: choice(by_column.get(c) or by_type[table.columns[c]]) for c in columns
        }

    def review(self) -> dict:
        landed_at = self.time()
        return self.values(
            "reviews", self.random.choice((None, *range(40))), landed_at
        ) | {"landed_at": landed_at}
