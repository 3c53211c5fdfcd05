"""Technical indicators over each symbol's one-minute candles. Minutes without trades are skipped.

Candles are partitioned by symbol and by day or block, so partition size does not grow with a symbol's history.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    avg,
    col,
    collect_list,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    stddev_pop,
    try_divide,
    when,
    zeroifnull,
)

from tapeline.functions.columns import integer_divide
from tapeline.operators.ordered import (
    Running,
    make_daily_slicer,
    add_running_aggregates,
)
from tapeline.scratch import materialize

BLOCK_CANDLES = 1024

# Natural logs of the maximum scaling factor for a term, and of the weight at which a double underflows to zero.
_LOG_MAX_SCALING = 230
_LOG_UNDERFLOW = -746


def _get_indexed_closes(candles: DataFrame) -> DataFrame:
    """Return each close with its zero-based row `number` per symbol and its `change` from the previous close."""
    closes = add_running_aggregates(
        candles.select("symbol", "minute", "close"),
        ["symbol"],
        ["minute"],
        make_daily_slicer("minute"),
        count=Running("sum", lit(1)),
        previous=Running("last", "close").before(),
    )
    change = zeroifnull(col("close") - col("previous"))
    return closes.select(
        "symbol",
        "minute",
        "close",
        (col("count") - 1).alias("number"),
        change.alias("change"),
    )


def _with_decaying_sums(
    closes: DataFrame, terms: Mapping[str, tuple[Column, float]]
) -> DataFrame:
    """For each `name: (term, decay)`, add a column computing `sum = decay * sum + term`, starting from zero.

    Within a block this is a running sum of terms scaled by `decay ** -offset`. Each block is seeded from the
    totals of the preceding blocks, looking back until their weight underflows to zero in double precision.
    """
    log_decays = [math.log(decay) for _, decay in terms.values()]
    block_size = min(BLOCK_CANDLES, int(_LOG_MAX_SCALING / -min(log_decays)))
    lookback_blocks = math.ceil(_LOG_UNDERFLOW / (block_size * max(log_decays)))
    offset = pmod("number", lit(block_size))
    scaled = materialize(closes).withColumns(
        {name: term / F.pow(decay, offset) for name, (term, decay) in terms.items()}
        | {"block": integer_divide("number", block_size)}
    )

    lookback_window = (
        Window.partitionBy("symbol").orderBy("block").rowsBetween(-lookback_blocks, -1)
    )

    def compute_seed(name: str, decay: float) -> Column:
        totals = collect_list(name).over(lookback_window)
        return aggregate(
            totals, lit(0.0), lambda acc, total: (acc + total) * decay**block_size
        )

    seeds = (
        scaled.groupBy("symbol", "block")
        .agg(*[F.sum(name).alias(name) for name in terms])
        .withColumns(
            {name: compute_seed(name, decay) for name, (_, decay) in terms.items()}
        )
    )
    # Seed rows have a null `number`, so they sort first in their block.
    running_window = (
        Window.partitionBy("symbol", "block")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        scaled.unionByName(seeds, allowMissingColumns=True)
        .withColumns(
            {
                name: F.sum(name).over(running_window) * F.pow(decay, offset)
                for name, (_, decay) in terms.items()
            }
        )
        .filter(isnotnull("number"))
    )


def compute_bollinger_bands(
    candles: DataFrame, period: int = 20, num_stddevs: float = 2.0
) -> DataFrame:
    """Compute the moving average of `period` closes, with bands at +/- `num_stddevs` population standard deviations."""
    block_size = max(BLOCK_CANDLES, period)
    source_block = integer_divide("number", block_size)
    # Replicate each block's trailing candles into the next block so that its rolling windows are complete.
    blocks = array_distinct(
        array(source_block, integer_divide(col("number") + period - 1, block_size))
    )
    rolling_window = (
        Window.partitionBy("symbol", "block")
        .orderBy("number")
        .rowsBetween(1 - period, 0)
    )
    average = when(col("number") >= period - 1, avg("close").over(rolling_window))
    return (
        _get_indexed_closes(materialize(candles.select("symbol", "minute", "close")))
        .withColumn("block", explode(blocks))
        .withColumns(
            {
                "moving_average": average,
                "band": num_stddevs * stddev_pop("close").over(rolling_window),
            }
        )
        .filter(col("block") == source_block)
        .select(
            "symbol",
            "minute",
            "close",
            "moving_average",
            (col("moving_average") + col("band")).alias("upper_band"),
            (col("moving_average") - col("band")).alias("lower_band"),
        )
    )


def compute_macd(
    candles: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute the fast and slow EMAs of the close, their difference `macd`, and its EMA `signal`.

    An exponential moving average (EMA) of span n starts at the first value and has smoothing factor 2 / (n + 1).
    """
    if not 2 <= fast < slow or signal < 2:
        raise ValueError(
            "spans must be at least 2, and the fast one shorter than the slow one"
        )
    decay = {span: (span - 1) / (span + 1) for span in (fast, slow, signal)}
    lag = {span: col(f"lag_{span}") for span in decay}
    # Track each EMA's lag (close - EMA) so that a constant price yields exactly zero.
    terms = {
        f"lag_{span}": (decay[span] * col("change"), decay[span]) for span in decay
    }
    macd_df = _with_decaying_sums(_get_indexed_closes(candles), terms).withColumn(
        "macd", lag[slow] - lag[fast]
    )

    if signal in (fast, slow):
        macd_df = _with_decaying_sums(
            macd_df, {"signal": ((1 - decay[signal]) * col("macd"), decay[signal])}
        )
    else:
        # An EMA of an EMA with a different span is a linear combination of the two single EMAs, which saves a pass.
        signal_terms = {
            span: (span - 1) / (span - signal) * (lag[span] - lag[signal])
            for span in (fast, slow)
        }
        macd_df = macd_df.withColumn("signal", signal_terms[slow] - signal_terms[fast])

    ema_columns = [
        (col("close") - lag[span]).alias(f"ema_{span}") for span in (fast, slow)
    ]
    return macd_df.select("symbol", "minute", "close", *ema_columns, "macd", "signal")


def compute_rsi(candles: DataFrame, length: int = 14) -> DataFrame:
    """Compute Wilder's relative strength index (RSI), from 0 to 100.

    The RSI is null until there are `length` changes to average and the close has changed at least once.
    """
    if length < 2:
        raise ValueError(f"the length must be at least 2, not {length}")
    decay = (length - 1) / length
    # The first `length` changes form a simple average, so scale them up to cancel their decay during warm-up.
    weight = F.pow(decay, least(col("number") - length, lit(0))) / length
    changes = {"gain": col("change"), "loss": -col("change")}
    averages = _with_decaying_sums(
        _get_indexed_closes(candles),
        {
            name: (weight * greatest(change, lit(0.0)), decay)
            for name, change in changes.items()
        },
    )
    # Forward-fill over unchanged closes: both averages decay equally, keeping their ratio, but eventually underflow.
    needs_update = (col("number") == length) | (
        (col("number") > length) & (col("change") != 0)
    )
    rsi = when(needs_update, 100 * try_divide("gain", col("gain") + col("loss")))
    sparse_rsi = materialize(
        averages.select("symbol", "minute", "close", rsi.alias("rsi"))
    )
    return add_running_aggregates(
        sparse_rsi,
        ["symbol"],
        ["minute"],
        make_daily_slicer("minute"),
        rsi=Running("last", "rsi"),
    )
