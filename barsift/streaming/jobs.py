"""Structured Streaming jobs over a feed of landed price-line files.

Each micro-batch is merged into a ``BarStore`` inside ``foreachBatch``. Merging a batch again
changes nothing, so a batch that is run again after a failure needs no special care, and a stream
that starts with a new checkpoint reads everything once more without losing or doubling a bar. No
lateness limit applies: a line arriving weeks after its trading day still replaces its bar.

Downstream tables (features, ranking) are refreshed after each batch for the tickers that it brought
bars of. Finding out first which of these bars changed would move as much data as the refresh itself.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsift.operators.features import DEFAULT_AS_OF, asset_features
from barsift.operators.ranking import join_assets_features, screen, top_k
from barsift.schemas import PRICE_ROW_SCHEMA, RANKING_COLUMNS
from barsift.session import latest_complete_version, new_version_path
from barsift.streaming.features import refresh_features, touched_tickers
from barsift.streaming.store import BarStore

RANKED_FIELDS = ["ticker", "name", "industry", "sector", "asset_return", "volatility", "pe_ratio"]


def price_line_stream(spark: SparkSession, landing_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed price-line files under ``landing_path`` as a stream with the declared schema."""
    reader = spark.readStream.schema(PRICE_ROW_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(landing_path)


def stream_identity(spark: SparkSession, checkpoint_path: str) -> str:
    """The id that a query keeps as long as its checkpoint lives."""
    return json.loads(spark.read.text(f"{checkpoint_path}/metadata").first()[0])["id"]


class FeatureTable:
    """A per-ticker features table at ``path``, refreshed ticker by ticker.

    Each refresh writes a new ``version=`` folder and readers take the latest complete one, so
    a refresh never deletes or overwrites the table it reads.
    """

    def __init__(self, spark: SparkSession, path: str, as_of=None):
        self.spark = spark
        self.path = path
        self.as_of = as_of

    def read(self) -> DataFrame | None:
        latest = latest_complete_version(self.spark, self.path)
        return None if latest is None else self.spark.read.parquet(latest)

    def refresh(self, store: BarStore, changed: DataFrame) -> DataFrame:
        """Recompute the tickers of ``changed`` bars from the store's folders that hold them."""
        stored = self.read()
        if stored is None:
            fresh = asset_features(store.latest(values=["close"]), as_of=self.as_of)
        else:
            # a hash table of the few tickers spares the tasks a sort of all bars before the join
            touched = touched_tickers(changed, self.as_of).checkpoint(eager=True).hint("shuffle_hash")
            fresh = refresh_features(stored, store.latest(touched, ["close"]), touched, as_of=self.as_of)
        target = new_version_path(self.path)
        fresh.write.mode("error").parquet(target)
        return self.spark.read.parquet(target)


def run_price_stream(spark: SparkSession, stream: DataFrame, store: BarStore, checkpoint_path: str,
                     features: FeatureTable | None = None, assets: DataFrame | None = None,
                     ranking_path: str | None = None, available_now: bool = True, query_name: str | None = None):
    """Start the stream; each batch merges bars, then refreshes features and the ranking if asked.

    With ``available_now`` the query processes everything landed so far and stops; otherwise it
    keeps running and the caller owns the returned ``StreamingQuery``.
    """

    def handle(batch: DataFrame, epoch_id: int) -> None:
        merge = store.merge_lines(batch, F.lit(f"{stream_identity(spark, checkpoint_path)}-{epoch_id}"))
        if features is None:
            return
        feats = features.refresh(store, store.brought_by(merge))
        if ranking_path is not None and assets is not None:
            cands = screen(join_assets_features(feats, assets)).select(*RANKED_FIELDS)
            ranking = top_k(cands).select(*RANKING_COLUMNS).coalesce(1)
            ranking.write.mode("error").parquet(new_version_path(ranking_path))

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_path)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def stream_bars(spark: SparkSession, landing_path: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain the bar table at ``root`` from the feed; returns the table after the run."""
    store = BarStore(spark, f"{root}/store")
    run_price_stream(spark, price_line_stream(spark, landing_path, max_files_per_trigger), store, f"{root}/checkpoint")
    return store.bars()


def stream_quarantine(spark: SparkSession, landing_path: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain the bar table from the feed; returns the lines it rejected, with the number of their batch."""
    store = BarStore(spark, f"{root}/store")
    run_price_stream(spark, price_line_stream(spark, landing_path, max_files_per_trigger), store, f"{root}/checkpoint")
    number = F.substring_index("batch", "-", -1).cast("bigint")
    return store.quarantine().withColumn("batch_id", number).drop("batch")


def stream_features(spark: SparkSession, landing_path: str, root: str, as_of=None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain per-ticker features (as of ``as_of``; all bars when None) from the feed."""
    store = BarStore(spark, f"{root}/store")
    table = FeatureTable(spark, f"{root}/features", as_of)
    run_price_stream(spark, price_line_stream(spark, landing_path, max_files_per_trigger), store,
                     f"{root}/checkpoint", features=table)
    return table.read()


def stream_ranking(spark: SparkSession, landing_path: str, assets: DataFrame, root: str, as_of=DEFAULT_AS_OF,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the investment ranking current from the feed; returns the last published ranking."""
    store = BarStore(spark, f"{root}/store")
    table = FeatureTable(spark, f"{root}/features", as_of)
    run_price_stream(spark, price_line_stream(spark, landing_path, max_files_per_trigger), store,
                     f"{root}/checkpoint", features=table, assets=assets, ranking_path=f"{root}/ranking")
    return spark.read.parquet(latest_complete_version(spark, f"{root}/ranking"))
