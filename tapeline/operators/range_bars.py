"""Range bars: candles that close once the price has covered a given range.

Each bar's end depends on the previous bar's end, which would normally require one task per symbol and day. To
parallelize this, trades are partitioned into slices; a *run* is the trades of one symbol, day and slice. The bar
that is open when a run begins can only be completed by one of the run's first new highs or lows.

1. For each of these *candidates*, compute how many bars would follow in the run and which would stay open.
2. Scan each day's runs in order to select the candidate that completes the open bar. This reads no trades.
3. Split each run into bars starting from that candidate, then merge the partial bars that span runs.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    max_by,
    min_by,
    timestamp_micros,
    unix_micros,
)

from tapeline.functions.times import DAY, bucket_number
from tapeline.operators.ordered import SLICE, make_balanced_slicer
from tapeline.schemas import TRADE_ORDER

_RUN_KEYS = ["symbol", "day", "slice"]
_RUN_SCHEMA = "symbol string, day long, slice int"
_CANDIDATE_SCHEMA = f"{_RUN_SCHEMA}, place long, low double, high double, bars long, open_low double, open_high double"
_ENTRY_SCHEMA = f"{_RUN_SCHEMA}, first_end long, bars_before long"
_PARTIAL_BAR_SCHEMA = (
    f"{_RUN_SCHEMA}, bar_no long, start long, end long, "
    "open double, high double, low double, close double, volume double, trades long"
)


def build_range_bars(trades: DataFrame, ratio: float = 1.005) -> DataFrame:
    """Build range bars per symbol and day. A bar is `complete` once its high reaches its low times `ratio`."""

    def find_candidates(slice_pdf: pd.DataFrame) -> pd.DataFrame:
        return _Slice(slice_pdf, ratio).candidates()

    def resolve_states(candidates: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _resolve_entry_states(candidates, ratio)

    def build_partial_bars(
        slice_pdf: pd.DataFrame, entry_states: pd.DataFrame
    ) -> pd.DataFrame:
        return _Slice(slice_pdf, ratio).pieces(entry_states)

    sliced = trades.transform(make_balanced_slicer(trades, TRADE_ORDER)).select(
        "symbol",
        bucket_number("timestamp", DAY).alias("day"),
        col(SLICE).alias("slice"),
        unix_micros("timestamp").alias("time"),
        "trade_id",
        "price",
        "quantity",
    )
    entry_states = (
        sliced.groupBy("slice")
        .applyInPandas(find_candidates, _CANDIDATE_SCHEMA)
        .repartition("symbol", "day")
        .sortWithinPartitions(*_RUN_KEYS, "place")
        .mapInPandas(resolve_states, _ENTRY_SCHEMA)
    )
    return (
        sliced.groupBy("slice")
        .cogroup(entry_states.groupBy("slice"))
        .applyInPandas(build_partial_bars, _PARTIAL_BAR_SCHEMA)
        .groupBy(
            "symbol",
            date_from_unix_date(col("day").cast("int")).alias("trade_date"),
            "bar_no",
        )
        .agg(
            timestamp_micros(F.min("start")).alias("start_time"),
            timestamp_micros(F.max("end")).alias("end_time"),
            min_by("open", "slice").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            max_by("close", "slice").alias("close"),
            F.sum("volume").alias("volume"),
            F.sum("trades").alias("trades"),
        )
        .withColumn("complete", col("high") >= col("low") * ratio)
    )


def _resolve_entry_states(
    candidates: Iterator[pd.DataFrame], ratio: float
) -> Iterator[pd.DataFrame]:
    """Resolve each run's entry state by tracking the open bar across the day's sorted candidates.

    Every run yields a row with the number of previously completed bars and a `first_end` of -1. If one of its
    candidates completes the open bar, a second row gives that candidate's position in the run.
    """
    run_key = None
    for batch in candidates:
        entry_states = []
        for row in batch.itertuples(index=False):
            if run_key != (row.symbol, row.day, row.slice):
                if run_key is None or run_key[:2] != (row.symbol, row.day):
                    bar_count, low, high = 0, np.inf, -np.inf
                run_key = (row.symbol, row.day, row.slice)
                is_resolved = False
                entry_states.append((*run_key, -1, bar_count))
            if not is_resolved:
                low, high = min(low, row.low), max(high, row.high)
                if high >= low * ratio:
                    entry_states.append((*run_key, row.place, bar_count))
                    bar_count = bar_count + row.bars
                    low = row.open_low
                    high = row.open_high
                    is_resolved = True
        if entry_states:
            yield pd.DataFrame(
                entry_states, columns=[*_RUN_KEYS, "first_end", "bars_before"]
            )


class _Slice:
    """Sorted trades of one slice, with the precomputed bar that would open after each trade."""

    def __init__(self, trades: pd.DataFrame, ratio: float):
        run_ids = trades.groupby(["symbol", "day"]).ngroup().to_numpy()
        order = np.lexsort((trades["trade_id"], trades["time"], run_ids))
        self.trades = trades.iloc[order].reset_index(drop=True)
        self.run = run_ids[order]
        self.ratio = ratio
        run_ends = np.cumsum(np.bincount(self.run))
        self.run_starts = np.concatenate(([0], run_ends[:-1]))
        bar_ends, self.low_after, self.high_after = _extend_bars(
            self.trades["price"].to_numpy(), run_ends[self.run], ratio
        )
        # Index of the trade that completes the next bar, or the trade's own index if that bar stays open.
        self.next_end = np.where(
            bar_ends < run_ends[self.run], bar_ends, np.arange(len(bar_ends))
        )

    def candidates(self) -> pd.DataFrame:
        """Return trades that could complete an earlier run's bar, with the resulting bar count and open bar range."""
        index = np.arange(len(self.run))
        last_end = self.next_end
        bars_after = (self.next_end != index).astype("int64")
        while (last_end != last_end[last_end]).any():
            last_end, bars_after = last_end[last_end], bars_after + bars_after[last_end]

        prices = self.trades["price"].groupby(self.run)
        low = prices.cummin().to_numpy()
        high = prices.cummax().to_numpy()
        prev_low = np.roll(low, 1)
        prev_high = np.roll(high, 1)
        is_candidate = ((low < prev_low) | (high > prev_high)) & (
            prev_high < prev_low * self.ratio
        )
        position = index - self.run_starts[self.run]
        return self.trades[_RUN_KEYS].assign(
            place=position,
            low=low,
            high=high,
            bars=bars_after + 1,
            open_low=self.low_after[last_end],
            open_high=self.high_after[last_end],
        )[(position == 0) | is_candidate]

    def pieces(self, entry_states: pd.DataFrame) -> pd.DataFrame:
        """Aggregate the slice's trades into bars. The first and last bar of each run may be partial."""
        entry_states = entry_states.groupby(["symbol", "day"])[
            ["first_end", "bars_before"]
        ].max()
        first_end = entry_states["first_end"].to_numpy()
        is_bar_end = np.zeros(len(self.run), dtype=bool)
        is_bar_end[(self.run_starts + first_end)[first_end >= 0]] = True
        jump_pointers = self.next_end
        while not is_bar_end[jump_pointers[is_bar_end]].all():
            is_bar_end[jump_pointers[is_bar_end]] = True
            jump_pointers = jump_pointers[jump_pointers]

        ends_before = np.cumsum(is_bar_end) - is_bar_end
        bar_no = (
            ends_before
            + (entry_states["bars_before"].to_numpy() - ends_before[self.run_starts])[
                self.run
            ]
            + 1
        )
        return (
            self.trades.assign(bar_no=bar_no)
            .groupby([*_RUN_KEYS, "bar_no"], as_index=False, sort=False)
            .agg(
                start=("time", "first"),
                end=("time", "last"),
                open=("price", "first"),
                high=("price", "max"),
                low=("price", "min"),
                close=("price", "last"),
                volume=("quantity", "sum"),
                trades=("price", "size"),
            )
        )


def _extend_bars(
    prices: np.ndarray, limits: np.ndarray, ratio: float
) -> tuple[np.ndarray, ...]:
    """Start a bar after every trade and extend it while it is incomplete and before that trade's index limit.

    Returns each bar's exclusive end index, low and high. The search is vectorized and adds aligned blocks
    of 1, 2, 4, ... trades, then blocks of decreasing size, so the number of steps is logarithmic.
    """
    num_levels = len(prices).bit_length()
    lows = [np.resize(prices, 2**num_levels)]
    highs = [np.resize(prices, 2**num_levels)]
    for _ in range(num_levels - 1):
        lows.append(np.minimum(lows[-1][::2], lows[-1][1::2]))
        highs.append(np.maximum(highs[-1][::2], highs[-1][1::2]))

    bar_ends = np.arange(1, len(prices) + 1)
    low = np.full(len(prices), np.inf)
    high = np.full(len(prices), -np.inf)

    def extend_by_block(level: int, is_aligned: np.ndarray) -> None:
        bars = np.flatnonzero(is_aligned & (bar_ends + 2**level <= limits))
        blocks = bar_ends[bars] >> level
        new_low = np.minimum(low[bars], lows[level][blocks])
        new_high = np.maximum(high[bars], highs[level][blocks])
        within_range = new_high < new_low * ratio
        bars = bars[within_range]
        low[bars], high[bars] = new_low[within_range], new_high[within_range]
        bar_ends[bars] += 2**level

    for level in range(num_levels):
        extend_by_block(level, bar_ends & -bar_ends == 2**level)
    for level in reversed(range(num_levels)):
        extend_by_block(level, bar_ends & -bar_ends >= 2**level)
    return bar_ends, low, high
