"""Run checkpointed streaming queries and aggregate live events per session."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, current_timestamp, unix_millis

from nextbuy.scratch import literal_table, scratch_scope, stage
from nextbuy.sources.files import exists, list_dir, write_text
from nextbuy.streaming.sinks import (
    AppendTable,
    ChangedSessions,
    UpsertTable,
    declare_table,
    open_table,
)

# There is no watermark, so state grows without bound. RocksDB keeps it off-heap and checkpoints only the changelog.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamRunner:
    """Run a stream, storing its tables and checkpoint in ``folder``. Reusing the folder resumes the stream.

    Without a trigger ``interval``, such as ``"1 minute"``, the query processes all available data and then stops.
    """

    stream: DataFrame
    folder: str
    interval: str | None = None

    def table(
        self, name: str, schema: str, keys: Sequence[str] = ()
    ) -> AppendTable | UpsertTable:
        """Declare and open a sink table: an upsert table if ``keys`` are given, otherwise an append-only table."""
        spark = self.stream.sparkSession
        path = f"{self.folder}/{name}"
        declare_table(spark, path, schema, keys)
        return open_table(spark, path)

    def for_each_batch(
        self, updates_df: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> None:
        """Call ``handler`` on each micro-batch of new or updated rows, blocking until the query terminates.

        ``handler`` must be idempotent, as batches can be replayed. Data it stages or spools is freed after each batch.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                handler(batch_df, batch_id)

        conf = updates_df.sparkSession.conf
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            updates_df.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        # The state partition count is fixed on the first run and AQE cannot adjust it, so default to the core count.
        num_cores = updates_df.sparkSession.sparkContext.defaultParallelism
        defaults = {**STATE_SETTINGS, "spark.sql.shuffle.partitions": num_cores}
        unset_keys = [key for key in defaults if conf.get(key, None) is None]
        try:
            for key in unset_keys:
                conf.set(key, defaults[key])
            query = writer.option(
                "checkpointLocation", f"{self.folder}/progress"
            ).start()
        finally:
            for key in unset_keys:
                conf.unset(key)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _with_first_batch(self, first_seen_df: DataFrame, batch_id: int) -> DataFrame:
        """Log this batch's timestamp and add ``first_batch``, the lowest batch ID run at or after ``first_seen``."""
        spark = first_seen_df.sparkSession
        log_dir = f"{self.folder}/batch_times"
        min_first_seen, now = first_seen_df.agg(
            F.min("first_seen"), F.max("now")
        ).first()
        if now is None:
            return first_seen_df
        if not exists(spark, f"{log_dir}/{now}-{batch_id}"):
            write_text(spark, f"{log_dir}/{now}-{batch_id}", "")
        first_batch_by_time, min_batch_id = {}, batch_id
        for batch_time, logged_id in sorted(
            (tuple(map(int, name.split("-"))) for name in list_dir(spark, log_dir)),
            reverse=True,
        ):
            if batch_time >= min_first_seen:
                first_batch_by_time[batch_time] = min_batch_id = min(
                    min_batch_id, logged_id
                )
        return first_seen_df.join(
            literal_table(
                spark, first_batch_by_time.items(), "first_seen long, first_batch long"
            ),
            "first_seen",
        )

    def for_each_change(
        self,
        updates_df: DataFrame,
        events_df: DataFrame,
        handler: Callable[[DataFrame, ChangedSessions, int], None],
    ) -> None:
        """Like ``for_each_batch``, but also pass the batch's sessions in ``events_df`` and when each was first seen.

        First-seen timestamps are tracked in the state store, so looking them up requires no table scan.
        """
        now = unix_millis(current_timestamp()).alias("now")
        first_seen_df = (
            events_df.select("seq", now)
            .groupBy("seq")
            .agg(F.min("now").alias("first_seen"))
            .select("*", now)
        )

        def split_batch(batch_df: DataFrame, batch_id: int) -> None:
            staged_df = stage(batch_df)
            sessions_df = self._with_first_batch(
                staged_df.filter("now IS NOT NULL").select(*first_seen_df.columns),
                batch_id,
            )
            handler(
                staged_df.filter("now IS NULL").select(*updates_df.columns),
                ChangedSessions(sessions_df),
                batch_id,
            )

        self.for_each_batch(
            updates_df.unionByName(first_seen_df, allowMissingColumns=True), split_batch
        )

    def keep_per_session(
        self,
        events_df: DataFrame,
        group_cols: Sequence[str],
        table: UpsertTable,
        transform: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Maintain ``table`` as ``transform`` of all distinct events so far, recomputing only changed sessions.

        Events are deduplicated in the state store and counted by session and ``group_cols``. Grouping by more than
        the session spreads a hot session across all tasks. ``transform`` receives the changed sessions' aggregates
        as events with a ``repeats`` count and their maximum ``pos``, a format that the batch operators accept.
        """
        keys = ["seq", *group_cols]
        deduplicated_df = events_df.select(*keys, "pos").dropDuplicates(["seq", "pos"])
        counts_df = deduplicated_df.groupBy(*keys).agg(
            count("*").alias("repeats"), F.max("pos").alias("pos")
        )
        counts_table = self.table(
            "tallies",
            ", ".join(f"{name} {dtype}" for name, dtype in counts_df.dtypes),
            keys,
        )

        def refresh_sessions(
            batch_df: DataFrame, changed_sessions: ChangedSessions, batch_id: int
        ) -> None:
            counts_table.upsert(batch_df, batch_id)
            table.replace_sessions(
                transform(stage(counts_table.read(changed_sessions))),
                changed_sessions,
                batch_id,
            )

        self.for_each_change(counts_df, events_df, refresh_sessions)
        return table.read()
