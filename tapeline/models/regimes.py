"""Identify market regimes by k-means clustering of traded minutes across all symbols."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, log, log1p

from tapeline.functions.times import MINUTE, bucket_start
from tapeline.functions.trades import bought, notional
from tapeline.scratch import materialize

FEATURES = ("log_trades", "log_turnover", "log_range", "buy_share")


def build_minute_features(trades: DataFrame) -> DataFrame:
    """Compute buy share and log-scaled trade count, turnover and price range (in bps) per symbol and minute."""
    high, low = F.max("price"), F.min("price")
    return trades.groupBy(
        "symbol", bucket_start("timestamp", MINUTE).alias("minute")
    ).agg(
        log(count("*")).alias("log_trades"),
        log(F.sum(notional())).alias("log_turnover"),
        log1p(10_000 * (high - low) / low).alias("log_range"),
        (F.sum(bought("quantity")) / F.sum("quantity")).alias("buy_share"),
    )


def _build_regime_labeler(clustered_df: DataFrame, regimes: int) -> SQLTransformer:
    """Build a pipeline stage that maps cluster IDs to regime IDs, ordered by ascending mean log turnover."""
    cluster_means = dict(
        clustered_df.groupBy("prediction").avg("log_turnover").collect()
    )
    sorted_clusters = sorted(
        range(regimes), key=lambda cluster: cluster_means.get(cluster, float("inf"))
    )
    regime_ids = ", ".join(
        str(sorted_clusters.index(cluster)) for cluster in range(regimes)
    )
    return SQLTransformer(
        statement=f"SELECT *, array({regime_ids})[prediction] AS regime FROM __THIS__"
    )


def learn_regimes(
    trades: DataFrame, model_folder: str, regimes: int = 4, seed: int = 0
) -> DataFrame:
    """Fit the scaler and k-means pipeline, save it to a new `model_folder`, and return the labelled minutes."""
    features_df = materialize(build_minute_features(trades))
    if features_df.isEmpty():
        return features_df.withColumn("regime", lit(None).cast("int"))
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="unscaled"),
        StandardScaler(inputCol="unscaled", outputCol="features", withMean=True),
        # The block solver fails if there are fewer distinct feature vectors than regimes.
        KMeans(k=regimes, seed=seed, maxIter=200, tol=0.005, solver="row"),
    ]
    cluster_model = Pipeline(stages=stages).fit(features_df)
    model = PipelineModel(
        [
            *cluster_model.stages,
            _build_regime_labeler(cluster_model.transform(features_df), regimes),
        ]
    )
    model.save(model_folder)
    return model.transform(features_df).select(*features_df.columns, "regime")


def label_regimes(trades: DataFrame, model_folder: str) -> DataFrame:
    """Assign a regime to each symbol and traded minute using a saved model."""
    features_df = build_minute_features(trades)
    return (
        PipelineModel.load(model_folder)
        .transform(features_df)
        .select(*features_df.columns, "regime")
    )
