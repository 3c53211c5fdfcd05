"""Time-based train/test splits, so that test data never precedes training data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros, zeroifnull

from tapeline.functions.times import DAY, bucket_start


def is_on_last_day(df: DataFrame, time_col: str) -> Column:
    """Return a predicate that is true where `time_col` falls on the last UTC day in `df`."""
    cutoff_micros = df.agg(
        zeroifnull(unix_micros(bucket_start(F.max(time_col), DAY)))
    ).first()[0]
    return col(time_col) >= timestamp_micros(lit(cutoff_micros))


def split_train_test_by_last_day(
    df: DataFrame, time_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into (train, test), holding out its last UTC day as the test set."""
    is_test = is_on_last_day(df, time_col)
    return df.filter(~is_test), df.filter(is_test)
