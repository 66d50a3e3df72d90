"""A small adversarial dataset with a high density of edge cases.

All data is synthetic, including the malformed messages and responses. The time series cross a week
boundary, a DST transition and the Unix epoch, and contain gaps exactly at the thresholds.
"""

import json
import math
import random
from datetime import UTC, datetime
from itertools import cycle
from pathlib import Path

from tests.support import (
    EXPORTED_BARS_SCHEMA,
    START,
    at,
    bar,
    coin,
    land_parquet_file,
    make_tick,
)
from tickloom.defaults import LEAD_COIN
from tickloom.sources import schemas

SCHEMAS = {
    "coins": schemas.COINS,
    "watchlists": schemas.WATCHLISTS,
    "market_snapshots": schemas.SNAPSHOTS,
    "topic_records": schemas.TOPIC,
    "bronze_messages": schemas.BRONZE,
    "silver_ticks": schemas.SILVER,
    "gold_bars": EXPORTED_BARS_SCHEMA,
    "alert_deliveries": schemas.DELIVERIES,
    "alert_log": schemas.ALERT_LOG,
}

# The last two ids sort differently in code point order and UTF-16 order.
LISTED_COIN_IDS = [
    LEAD_COIN,
    "twin",
    "cousin",
    "pegged",
    "two words-2",
    "o'brien",
    "élan",
    "ｗide",
    "𝒷old",
]
COIN_IDS = [*LISTED_COIN_IDS, "", " ÉLAN ", "ZORVANE", "unlisted", None]
EDGE_CASE_NUMBERS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -3.5,
    1e-7,
    0.125,
    2.675,
    1000.625,
]
STATUSES = [204, 204, 200, None]
EPOCH_OFFSET_SECONDS = -int(START.timestamp())

MALFORMED_MESSAGES = [
    *(None, "", " \t\r\n", "ping", "17", "null", '"text"', "{}", "[]"),
    '[{"timestamp": 60, "coin_id": "twin", "price": 1}]',
    '{"timestamp": 60, "coin_id": "twin", "price": 1} trailing',
    '{"timestamp": 60, "coin_id": "twin", "price": 1},{"price": 2}',
    '{"timestamp": 60, "coin_id": "twin", "price": "x", "volume_2',
    "{'timestamp': 60, 'coin_id': 'twin', 'price': 1}",
    '{"timestamp": 60, "coin_id": "twin", "price": "NaN", "volume_24h": "7"}',
    '{"timestamp": 61, "coin_id": "twin", "price": NaN, "volume_24h": Infinity}',
    '{"timestamp": 62, "coin_id": true, "price": 1}',
    '{"timestamp": 63, "coin_id": {"id": "twin"}, "price": [1]}',
    '{"timestamp": 64, "coin_id": 101, "price": 1}',
    '{"timestamp": 65, "coin_id": "a|\\"b\\":1,\\u00e9", "Price": 1, "price": -2E+1}',
    '{"timestamp": 0, "coin_id": "", "price": 0, "meta": {"price": "x"}}',
    '{"timestamp": -90.5, "coin_id": "twin", "price": 1, "volume_24h": 2}',
    '{"timestamp": 1729728000000, "coin_id": "twin", "price": 1, "volume_24h": 2}',
    '{"timestamp": NaN, "coin_id": "twin", "price": 1}',
    '{"timestamp": "2024-10-24", "coin_id": "twin", "price": 1}',
    ' {\n "price": 3, "coin_id": "twin", "note": "'
    + "x\\n" * 9000
    + '", "timestamp": 66}\n',
]

MALFORMED_RESPONSES = [
    *(
        None,
        "",
        "<html>",
        "[]",
        "{}",
        '{"id": "twin"}',
        '[{"id": "twin"',
        "[1]",
        "[[]]",
        "[{}]",
    ),
    '[{"id": "twin", "current_price": 1}, null]',
    '[{"id": "twin", "current_price": 1}] []',
    '[{"id": 7, "current_price": "1", "market_cap": NaN}, {"id": false, "total_volume": {}}]',
    '[{"id": "twin", "market_cap": 5}, {"id": "twin", "market_cap": -5, "current_price": NaN}]',
]

UPDATE_TIMES = [
    *("2024-10-23T23:58:00.250Z", "2024-10-24T01:59:00+02:00", "2024-10-23T23:50:00"),
    *(None, "", "12:00:00", "2024-13-01T00:00:00Z", 1729728000),
]


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all tables to `data_dir`. Those missing from `tables` are written empty."""
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        for part in (rows[::2], rows[1::2]):
            land_parquet_file(data_dir / f"{name}.parquet", part, schema)
    return str(data_dir)


def make_adversarial_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    ticks = _make_ticks(rng)
    messages = _make_messages(rng, ticks[::5] + _make_ticks(rng)[::3])
    alerts = _make_alerts(rng)
    return {
        "coins": [
            coin(coin_id, 50 - index, low_price=index % 2 == 1)
            for index, coin_id in enumerate([*LISTED_COIN_IDS, "never-quoted"])
        ],
        "watchlists": _make_watchlists(rng),
        "market_snapshots": _snapshots(rng),
        "topic_records": _topic(rng, messages),
        "bronze_messages": [
            (None, text, at(rng.randrange(-3, 3) * 40)) for text in messages
        ],
        "silver_ticks": ticks,
        "gold_bars": _make_bars(rng),
        "alert_deliveries": [
            (*alert[:6], at(rng.randrange(-9, 9) * 900.0005), rng.choice(STATUSES))
            for alert in rng.choices(alerts[200:], k=400)
        ],
        "alert_log": alerts[:250],
    }


def make_extreme_tables() -> dict[str, list[tuple]]:
    """Build the adversarial tables plus a coin whose price ratios overflow and underflow doubles."""
    tables = make_adversarial_tables()
    prices = [1.7e308, 5e-324, 1.0]
    tables["watchlists"].append((-1, "absurd,twin", None, 204))
    for minute, price in zip(range(-70, 70), cycle(prices)):
        tables["gold_bars"].append(
            bar("absurd", minute, price, min(prices), max(prices))
        )
        tables["silver_ticks"].append(make_tick("absurd", 60 * minute, price))
    # The second date falls in the gap of the Julian-to-Gregorian calendar cutover.
    for date in ((1, 1, 2), (1582, 10, 10), (9999, 12, 30)):
        tables["silver_ticks"].append(
            ("absurd", 1.0, 1.0, datetime(*date, tzinfo=UTC), at(0))
        )
    return tables


def _maybe_corrupt(
    rng: random.Random, value: float, probability: float = 0.04
) -> float | None:
    return rng.choice(EDGE_CASE_NUMBERS) if rng.random() < probability else value


def _make_ticks(rng: random.Random) -> list[tuple]:
    ticks = [make_tick(LEAD_COIN, 7.5, 100.0, ingested=40)] * 300
    steps = [0, 0.000001, 5, 10, 15, 30, 30, 60] * 4 + [
        299.999999,
        300,
        300.000001,
        900,
    ]
    for coin_id in COIN_IDS:
        price, volume = 100.0, 1000.0
        for seconds, count in (
            (EPOCH_OFFSET_SECONDS - 90, 8),
            (-4000, 130),
            (9 * 86400 + 3000, 30),
        ):
            for _ in range(count):
                seconds += rng.choice(steps)
                if rng.random() < (0.03 if coin_id == "pegged" else 0.6):
                    price *= math.exp(rng.gauss(0, 0.002))
                volume *= rng.choice([1, 1, 1.01, 0.93, 0.9, 2.1])
                delay = rng.choice([0] * 12 + [-40, 31, 95, 4000, 86400])
                ticks.append(
                    make_tick(
                        coin_id,
                        None if rng.random() < 0.02 else seconds,
                        _maybe_corrupt(rng, price),
                        _maybe_corrupt(rng, volume),
                        ingested=(max(seconds, -4000) + delay) // 20 * 20,
                    )
                )
    ticks += [
        make_tick("twin", EPOCH_OFFSET_SECONDS, 1.0, ingested=-90000),
        *rng.choices(ticks, k=100),
    ]
    rng.shuffle(ticks)
    return ticks


def _make_messages(rng: random.Random, ticks: list[tuple]) -> list[str | None]:
    messages = 2 * MALFORMED_MESSAGES + [
        json.dumps(
            {
                "timestamp": event_time and round(event_time.timestamp() * 4) / 4,
                "coin_id": coin_id,
                "price": price,
                "volume_24h": volume,
            }
        )
        for coin_id, price, volume, event_time, _ in ticks
    ]
    rng.shuffle(messages)
    return messages


def _topic(rng: random.Random, messages: list[str | None]) -> list[tuple]:
    values = [None if text is None else text.encode() for text in messages]
    values += [b"\xff", b"a\xe2\x82", b"\xf0\x9f\x92z\xc0\x80"]
    offsets = [2**31 - 300, 0, 2**18 - 200]
    records = []
    for index, value in enumerate(values):
        partition = rng.choice([0, 0, 0, 1, 2])
        offsets[partition] += rng.choice([1] * 40 + [2, 3, 2**20])
        key = rng.choice([None] * 20 + [b"", b"\xfekey"])
        sent_at = at(index // 9 - rng.randrange(3))
        records.append((offsets[partition], partition, key, value, sent_at))
    return records


def _make_bars(rng: random.Random) -> list[tuple]:
    dst_transition_minute = 3 * 1440 + 60
    minutes = [
        *range(EPOCH_OFFSET_SECONDS // 60 - 3, EPOCH_OFFSET_SECONDS // 60 + 3),
        *range(-70, 70),
        *range(dst_transition_minute - 5, dst_transition_minute + 5),
        *range(15 * 1440 - 20, 15 * 1440 + 20),
    ]
    market_returns = {minute: rng.gauss(0, 0.002) for minute in minutes}
    noise_stddev = {LEAD_COIN: 0.0, "twin": 0.0003, "cousin": 0.0012}
    bars = []
    for index, coin_id in enumerate(COIN_IDS):
        price = 10.0 ** (index % 6 - 1)
        corruption_rate = 0.0 if coin_id in [*noise_stddev, "pegged"] else 0.04
        for minute in minutes[: len(minutes) - index % 7]:
            if coin_id != "pegged":
                price *= math.exp(
                    market_returns[minute]
                    + rng.gauss(0, noise_stddev.get(coin_id, 0.004))
                )
            mean = float(f"{price:.3g}") if coin_id == "o'brien" else price
            half_range = mean * rng.choice(
                [0, 0, 0.0001, 0.000125, 0.000625, 0.004, -0.001]
            )
            prices = (
                _maybe_corrupt(rng, mean + offset, corruption_rate)
                for offset in (0, -half_range, half_range)
            )
            if rng.random() > 0.08 and not 20 < minute < 20 + index:
                bars.append(bar(coin_id, minute, *prices))
    rng.shuffle(bars)
    return [*bars, bar("lonely", 3, 1.0, 0.5, 1.5)]


def _make_watchlists(rng: random.Random) -> list[tuple]:
    entries = [*COIN_IDS[:-1], " twin", "never-quoted"]
    coin_lists = ["", ",", "twin,cousin", "cousin,twin,twin"]
    coin_lists += [
        ",".join(rng.choices(entries, k=rng.randrange(1, 9))) for _ in range(20)
    ]
    return [
        (
            index,
            coin_list,
            rng.choice([None, 0.0, 0.12, 1.0, -1.0]),
            rng.choice([204, 200, None]),
        )
        for index, coin_list in enumerate(coin_lists)
    ]


def _snapshots(rng: random.Random) -> list[tuple]:
    def make_quote() -> dict:
        return {
            "id": rng.choice(COIN_IDS),
            "current_price": _maybe_corrupt(rng, rng.uniform(9.99, 10.01)),
            "market_cap": _maybe_corrupt(rng, rng.choice([10, 20, 30]), 0.2),
            "total_volume": _maybe_corrupt(rng, 5e10, 0.2),
            "last_updated": rng.choice(UPDATE_TIMES),
        }

    well_formed_bodies = [
        json.dumps([make_quote() for _ in range(rng.randrange(1, 12))])
        for _ in range(80)
    ]
    responses = [(200, body) for body in MALFORMED_RESPONSES]
    responses += [
        (rng.choice([200] * 8 + [304, 400, 429, None]), body)
        for body in well_formed_bodies
    ]
    return [
        (index, index % 11 // 3, at(rng.randrange(-20, 20) * 15.25), *response)
        for index, response in enumerate(responses)
    ]


def _make_alerts(rng: random.Random) -> list[tuple]:
    price_stats = [
        (100.0, 99.0, 101.0, 2.0),
        (100.0, 99.0, 101.0, 2.02),
        (1000.625, 1000.0, 1001.125, 0.1124297314178638),
        (0.03125, 0.0, 2.675, 0.0),
        (-0.00001, -1.0, 0.5, 1e-05),
        (math.nan, 1.0, math.inf, math.nan),
    ]
    return [
        (
            f"{rng.getrandbits(96):024x}",
            rng.choice(LISTED_COIN_IDS[3:] + [LEAD_COIN] * 4),
            *rng.choice(price_stats),
            at(rng.randrange(-30, 30) * 150),
        )
        for _ in range(400)
    ]
