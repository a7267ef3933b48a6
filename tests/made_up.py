"""Synthetic input tables for tests. All ids, titles and events are fictitious."""

import math
import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from reelwise.sources.schemas import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def append_parquet_file(
    data_dir: Path | str, table: str, rows: Iterable[Sequence]
) -> None:
    """Append one Parquet file to a table. Row values must be in schema order."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in SCHEMAS[table].items()}
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    # Write, then rename atomically, so a running stream never reads a partial file.
    pq.write_table(pa.Table.from_pylist(records, schema), table_dir / "_pending")
    (table_dir / "_pending").rename(table_dir / f"part-{part_number}.parquet")


def write_tables(data_dir: Path | str, **tables: Iterable[Sequence]) -> str:
    """Write the given tables to a directory and return its path."""
    for table, rows in tables.items():
        append_parquet_file(data_dir, table, rows)
    return str(data_dir)


def view(
    user, item, ratio=1.0, day=0, publisher="p", playlist="l", seconds=60.0
) -> tuple:
    """Build a view log row."""
    return user, item, publisher, playlist, seconds, ratio, day


def item(
    item_id, title="", studio="s", genre="g", language="en", minutes=1.0, seconds=60.0
) -> tuple:
    """Build a content catalogue row."""
    return item_id, studio, title, genre, minutes, language, seconds


def generate_dirty_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate dirty data for all input tables. One hot user and one hot item each get a third of the views."""
    rng = random.Random(seed)
    users = [
        "004164",
        "12e345",
        "",
        " padded ",
        "a,b",
        'quo"te',
        "\U0001f600",
        "￮",
        "U1",
    ]
    users += [f"u{i}" for i in range(110)]
    items = ["007", "7", "1e3", "\U0001f600", "￮", "I1", *(f"i{i}" for i in range(130))]
    publishers = ["0042", "1e5", "p/2", "P3", "p3", "été", "èté"]
    words = "Café café au_lait 2x НОЧЬ ночь ルオ the The river stone ½ x".split()
    words += [f"w{i}" for i in range(60)]

    def maybe_corrupt(value, *edge_cases, probability=0.06):
        return rng.choice([None, *edge_cases]) if rng.random() < probability else value

    def sample_skewed(values):
        if rng.random() < 1 / 3:
            return maybe_corrupt(values[0])
        return maybe_corrupt(values[int(len(values) * rng.random() ** 1.5)])

    def with_duplicates(rows):
        return rows + rng.sample(rows, len(rows) // 12)

    def sample_publisher_playlist():
        return maybe_corrupt(rng.choice(publishers)), maybe_corrupt(
            f"l{rng.randrange(12)}", probability=0.2
        )

    def sample_watch_seconds():
        return maybe_corrupt(float(rng.randrange(900)), math.nan, math.inf, -30.0)

    def generate_views(count, viewers, days):
        def sample_watch_ratio():
            return maybe_corrupt(
                rng.random() ** 0.6,
                math.nan,
                math.inf,
                0.6,
                -0.5,
                2.5,
                probability=0.12,
            )

        return with_duplicates(
            [
                (
                    sample_skewed(viewers),
                    sample_skewed(items),
                    *sample_publisher_playlist(),
                    sample_watch_seconds(),
                    sample_watch_ratio(),
                    maybe_corrupt(rng.choice(days)),
                )
                for _ in range(count)
            ]
        )

    def generate_metadata():
        title = rng.choice([" ", "-", ",\t", "\n"]).join(
            rng.choices(words, k=rng.randrange(1, 6))
        )
        duration_seconds = rng.choice(
            [0.0, 60.0, 60.0, 95.0, 300.0, 301.0, 640.0, 7000.0, -45.0]
        )
        return (
            maybe_corrupt(
                rng.choice(["Big", "Big", "big", "Big ", "", "unknown", "Small"])
            ),
            maybe_corrupt(title, "", "?!", "\U0001f3ac", probability=0.15),
            maybe_corrupt(f"g{rng.randrange(5)}"),
            maybe_corrupt(float(round(duration_seconds / 60)), math.nan, -math.inf),
            maybe_corrupt(rng.choice(["qaa", "qaa", "QAA", "qab"])),
            maybe_corrupt(duration_seconds, math.nan, math.inf),
        )

    def generate_subscription_events(count):
        rows = [
            (
                sample_skewed(users),
                sample_publisher_playlist()[0],
                maybe_corrupt(rng.randrange(365)),
            )
            for _ in range(count)
        ]
        return with_duplicates(rows)

    def generate_feed_record(record_id):
        received_at = datetime(2025, 1, 10) + timedelta(hours=rng.randrange(200))
        edge_case_times = (
            datetime(1970, 1, 1),
            datetime(2024, 1, 1),
            received_at,
            received_at + timedelta(1),
        )
        viewed_at = maybe_corrupt(
            received_at - timedelta(minutes=rng.randrange(9000)),
            *edge_case_times,
            probability=0.15,
        )
        ids = (
            maybe_corrupt(rng.randrange(150)),
            sample_skewed([*users, "newcomer"]),
            sample_skewed(items),
        )
        return (
            record_id,
            *ids,
            *sample_publisher_playlist(),
            sample_watch_seconds(),
            viewed_at,
            received_at,
        )

    def generate_change_record(change_id):
        item_id = rng.choice([*items[::4], *(f"new{i}" for i in range(25))])
        changed_at = datetime(2025, 1, rng.randrange(1, 4))
        if rng.random() < 0.2:
            return change_id, item_id, changed_at, True, *[None] * 6
        studio, *other_fields = generate_metadata()
        return (
            change_id,
            item_id,
            changed_at,
            False,
            rng.choice([studio, "Brand New"]),
            *other_fields,
        )

    shared_metadata = generate_metadata()
    catalogue = [
        (item_id, *generate_metadata())
        for item_id in [*items[:110], *items[:110:9], "unwatched"]
    ]
    return {
        "train_views": generate_views(1800, users[:100], range(292)),
        "test_views": generate_views(700, users[:1] + users[5:112], range(285, 365)),
        "view_feed": [generate_feed_record(i) for i in range(260)],
        "content_metadata": with_duplicates(
            catalogue + [(item_id, *shared_metadata) for item_id in items[110:128]]
        ),
        "content_changes": with_duplicates(
            [generate_change_record(i) for i in range(110)]
        ),
        "subscriptions": generate_subscription_events(420),
        "cancellations": generate_subscription_events(130)
        + [("only_cancels", "p3", 370)],
        "app_opens": [
            (sample_skewed([*users, "only_opens"]), *sample_publisher_playlist())
            for _ in range(900)
        ],
        "adventurers": [
            (
                user,
                maybe_corrupt(rng.randrange(18, 80), 0, 999),
                maybe_corrupt(rng.choice("NnSEWC")),
            )
            for user in [*users[3:], "no_activity"]
        ],
        "publishers": [
            ("0042", "Same, Name"),
            ("1e5", "Same, Name"),
            ("p3", None),
            ("idle", "Été"),
        ],
        "dated_app_opens": [
            (
                sample_skewed([*users, "only_opens"]),
                *sample_publisher_playlist(),
                maybe_corrupt(rng.randrange(400), -3),
            )
            for _ in range(900)
        ],
    }
