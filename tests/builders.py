"""Builders for small test datasets. All trades, messages and malformed strings here are synthetic."""

import json
import random
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapeline import schemas

MIDNIGHT = datetime(2026, 5, 30, tzinfo=UTC)
MIDNIGHT_MILLIS = int(MIDNIGHT.timestamp()) * 1000
RECEIVED_AT = "2026-05-30T00:10:00Z"


def at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after `MIDNIGHT`, rounded to the millisecond."""
    return MIDNIGHT + timedelta(milliseconds=round(seconds * 1000))


class Trade(NamedTuple):
    symbol: str
    trade_id: int
    price: float = 1.0
    quantity: float = 1.0
    is_buyer_maker: bool = False
    timestamp: datetime = MIDNIGHT
    collected_at: datetime = at(600)


class RawTrade(NamedTuple):
    arrival_seq: int
    symbol: str | None
    trade_id: int | None
    price: str | None = "1.0"
    quantity: str | None = "1.0"
    is_buyer_maker: bool | None = False
    timestamp: int | None = MIDNIGHT_MILLIS
    collected_at: str | None = RECEIVED_AT


class Message(NamedTuple):
    message_seq: int
    feed: str
    received_at: datetime
    value: str | None


SCHEMAS = {
    Trade: schemas.TRADE,
    RawTrade: schemas.SEQUENCED_RAW_TRADE,
    Message: schemas.FEED_MESSAGE,
}


def to_arrow(rows: Sequence[tuple], schema: StructType | None = None) -> pa.Table:
    schema = schema or SCHEMAS[type(rows[0])]
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def create_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str | None = None
) -> DataFrame:
    """Create a DataFrame from the rows, spread over several partitions."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(to_arrow(rows, schema))


def append_parquet_file(folder: Path, rows: Sequence[tuple]) -> None:
    """Write the rows to a new Parquet file in `folder`."""
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        to_arrow(rows), folder / f"{len(list(folder.iterdir())):04d}.parquet"
    )


def write_lines(path: Path, lines: Iterable[str]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def compact_json(value: object) -> str:
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def log_line(raw: RawTrade) -> str:
    return compact_json({name: getattr(raw, name) for name in schemas.TRADE_FIELDS})


def message_of(raw: RawTrade) -> Message:
    """Build the feed message that the collector would log as `raw`."""
    fields = {
        "s": raw.symbol,
        "t": raw.trade_id,
        "p": raw.price,
        "q": raw.quantity,
        "T": raw.timestamp,
        "m": raw.is_buyer_maker,
    }
    return Message(
        raw.arrival_seq,
        str(raw.symbol).lower(),
        at(600.75),
        compact_json({"e": "trade"} | fields),
    )


def group_by(rows: Iterable, key: Callable) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def sort_trades(trades: Iterable[Trade]) -> list[Trade]:
    return sorted(trades, key=lambda trade: (trade.timestamp, trade.trade_id))


def read_trades(archive: str) -> list[Trade]:
    return [
        Trade(**row)
        for row in pq.read_table(f"{archive}/stored_trades.parquet").to_pylist()
    ]


def _make_raw_trade(
    seq: int,
    symbol: str,
    trade_id: int,
    price: str | None,
    quantity: str,
    is_sell: bool,
    offset_millis: int,
) -> RawTrade:
    return RawTrade(
        seq, symbol, trade_id, price, quantity, is_sell, MIDNIGHT_MILLIS + offset_millis
    )


# One record per cleaning rule. Records 6, 7 and 10 have duplicate trade ids; 9, 11 and 12 are invalid.
SMALL_LOG = [
    _make_raw_trade(1, "BTCUSDT", 2, "101.00", "2.0", True, 0),
    _make_raw_trade(2, "BTCUSDT", 1, "100.00", "1.0", False, 0),
    _make_raw_trade(3, "BTCUSDT", 4, "99.00", "0.5", True, 59_999),
    _make_raw_trade(4, "BTCUSDT", 3, "105.00", "1.5", False, 47_834),
    _make_raw_trade(5, "BTCUSDT", 5, "102.00", "1.0", False, 60_000),
    _make_raw_trade(6, "BTCUSDT", 2, "999.00", "2.0", True, 0),
    _make_raw_trade(7, "ETHUSDT", 1, "20.00", "10.0", True, 1_000),
    _make_raw_trade(8, "ETHUSDT", 11, "21.00", "40.0", False, 180_500),
    _make_raw_trade(9, "ETHUSDT", 12, "0", "1.0", False, 181_000),
    _make_raw_trade(10, "ETHUSDT", 12, "22.00", "1.0", False, 181_000),
    _make_raw_trade(11, "BNBUSDT", 21, None, "1.0", False, 10_000),
    _make_raw_trade(12, "BNBUSDT", 22, "6.00", "-1.0", False, 11_000),
    _make_raw_trade(13, "BNBUSDT", 23, "6.00", "3.0", True, 12_000),
]

SMALL_LOG_TRADES = [
    Trade("BTCUSDT", 1, 100.0, 1.0, False, at(0)),
    Trade("BTCUSDT", 2, 101.0, 2.0, True, at(0)),
    Trade("BNBUSDT", 23, 6.0, 3.0, True, at(12)),
    Trade("BTCUSDT", 3, 105.0, 1.5, False, at(47.834)),
    Trade("BTCUSDT", 4, 99.0, 0.5, True, at(59.999)),
    Trade("BTCUSDT", 5, 102.0, 1.0, False, at(60)),
    Trade("ETHUSDT", 11, 21.0, 40.0, False, at(180.5)),
]

SMALL_LOG_CANDLES = [
    ("BNBUSDT", at(0), 6.0, 6.0, 6.0, 6.0, 3.0, 1),
    ("BTCUSDT", at(0), 100.0, 105.0, 99.0, 99.0, 5.0, 4),
    ("BTCUSDT", at(60), 102.0, 102.0, 102.0, 102.0, 1.0, 1),
    ("ETHUSDT", at(180), 21.0, 21.0, 21.0, 21.0, 40.0, 1),
]


def make_edge_case_trades(seed: int = 0) -> list[Trade]:
    """Generate valid edge-case trades: ties, horizon and day boundaries, unusual symbols and extreme ids.

    The data is skewed: one symbol has a third of all rows in a single millisecond.
    """
    rng = random.Random(seed)
    seconds_per_day = 86_400
    # Multiples of five seconds fall exactly on horizon boundaries; 1 ms of jitter falls just either side.
    seconds = [
        start + 5 * step + jitter
        for start in (-1500, seconds_per_day - 1500, 4 * seconds_per_day)
        for step in range(600)
        for jitter in (0, 0, 0.001, -0.001)
    ]
    start_ids = {
        "BTCUSDT": 2**37 - 300,
        "btcusdt": -(2**62),
        "BTCUSDT ": -400,
        "ＢTCUSDT": 2**62,
        "": 10**6,
        "🪙": 10**7,
    }
    market_moves = {
        minute: rng.gauss(0, 0.004) for minute in {second // 60 for second in seconds}
    }
    trades = []
    for symbol, trade_id in start_ids.items():
        for second in sorted(rng.choices(seconds, k=650)):
            trade_id += rng.choice([1, 1, 1, 1, 2, 50])
            price_factor = (
                1
                + market_moves[second // 60] * (symbol != "")
                + rng.gauss(0, 0.001)
                + (rng.random() < 0.002) * 0.02
            )
            quantity = rng.choice([1e-8, 0.1, 0.2, 0.3, 250.0, round(rng.random(), 8)])
            collected_at = at(int(second) + rng.choice([-1, 0, 0, 2 * seconds_per_day]))
            trades.append(
                Trade(
                    symbol,
                    trade_id,
                    round(100 * price_factor, 2),
                    quantity,
                    rng.random() < 0.5,
                    at(second),
                    collected_at,
                )
            )
    trades += [
        Trade(
            "HOT",
            2**16 * 1000 - 1000 + n,
            round(5 + rng.gauss(0, 0.01), 8),
            3000.0,
            n > 1500,
            at(-0.001),
        )
        for n in range(2100)
        if n != 300
    ]
    trades += [
        Trade("FLAT", 10**9 - n, 0.1, 7.0, timestamp=at(60 * n - 1500))
        for n in range(45)
    ]
    trades += [
        Trade("RISING", 2 * 10**9 + n, 40_000 + n / 4, timestamp=at(60 * n - 1500))
        for n in range(45)
    ]
    trades += [
        Trade("LONE", 2**63 - 1),
        Trade("EPOCH", -(2**63) + 5, timestamp=at(-MIDNIGHT.timestamp() - 0.5)),
    ]
    rng.shuffle(trades)
    return trades


def make_edge_case_records(seed: int = 0) -> list[RawTrade]:
    """Generate raw records in which each field may independently be null, unparseable or a boundary value."""
    rng = random.Random(seed)
    edge_case_values = {
        "symbol": [
            None,
            "",
            " ",
            'quote"\\',
            "line\nbreak\x00",
            "btcusdt",
            "ＢTCUSDT",
            "🪙",
            "null",
        ],
        "trade_id": [None, 0, -1, 2**63 - 1, -(2**63), 2**16 * 1000],
        "price": [
            None,
            "",
            "-0",
            "1e-150",
            "1e150",
            ".5",
            "5.",
            "+7",
            "1e999",
            "NaN",
            "1 ",
            "3.5d",
            "9" * 2000,
        ],
        "quantity": [None, "0", "1e-999", "1E-8", "-1", "١"],
        "is_buyer_maker": [None],
        "timestamp": [
            None,
            0,
            -1,
            1_780_081_740,
            253_402_300_799_999,
            253_402_300_800_000,
            2**62,
        ],
        "collected_at": [
            None,
            "",
            "1900-01-01T00:00:00Z",
            "9999-12-31T23:59:59Z",
            "2026-02-30T00:00:00Z",
        ],
    }
    records = []
    for index in range(3000):
        record = RawTrade(
            arrival_seq=(index - 1500) * 10**15,
            symbol=rng.choice(["BTCUSDT", "HOT"]),
            trade_id=rng.randrange(3000),
            price=f"{rng.gauss(100, 1):.2f}",
            is_buyer_maker=rng.random() < 0.5,
            timestamp=MIDNIGHT_MILLIS
            + 1000 * (index - 1500 - rng.choice([0, 0, 60, 61, 62])),
        )
        overrides = {
            name: rng.choice(values)
            for name, values in edge_case_values.items()
            if rng.random() < 0.08
        }
        records.append(record._replace(**overrides))
    rng.shuffle(records)
    return records


def make_edge_case_messages(seed: int = 1) -> list[Message]:
    """Generate messages from edge-case records, some truncated, with out-of-order `received_at` timestamps."""
    rng = random.Random(seed)
    return [
        message._replace(
            received_at=at(150 * rng.randrange(2000)),
            value=message.value[: rng.choice([None] * 20 + [0, 30])],
        )
        for message in map(message_of, make_edge_case_records(seed))
    ]
