"""Live list of accounts under attack or locked out: failed logins since the account's last successful one."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from auditlens.streaming.alerts import event_stream

SCHEMA = "user_id string, last_success long, failures long, addresses array<string>, first_failure long, last_failure long"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
# Keeps state on disk, entry by entry, so an account with very many failures needs no more memory.
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class OpenFailures(StatefulProcessor):
    """Per account the last success and the failures after it, by time and address. The order of arrival doesn't matter.

    Every look at stored state is a call to another process, so an account
    without open failures costs two at most, and only accounts that are, or
    were, on the list give a row.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.known = handle.getValueState("known", "last_success long, is_open boolean")
        self.failures = handle.getMapState("failures", "at long, address string", "n long")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        before, was_open = self.known.get() or (None, False)
        last, new = before, Counter()
        for _, result, at, address in rows:
            if result != "SUCCESS":
                new[at, address] += 1
            elif last is None or at > last:
                last = at
        still = {}
        if was_open:
            for failure, (n,) in self.failures.iterator():
                still[tuple(failure)] = n
            if last != before:
                for closed in [f for f in still if f[0] <= last]:
                    self.failures.removeKey(closed)
                    del still[closed]
        for failure, n in new.items():
            if last is None or failure[0] > last:
                still[failure] = still.get(failure, 0) + n
                self.failures.updateValue(failure, (still[failure],))
        if (last, bool(still)) != (before, was_open):
            self.known.update((last, bool(still)))
        if still or was_open:
            times = [at for at, _ in still]
            yield Row(user_id=key[0], last_success=last, failures=sum(still.values()), addresses=sorted({a[1:] for _, a in still if a}),
                      first_failure=min(times, default=None), last_failure=max(times, default=None))

    def close(self) -> None:
        pass


def start_open_failures(spark: SparkSession, table_paths: list[str], out_path: str, checkpoint_path: str,
                        available_now: bool = False) -> StreamingQuery:
    """Follow the event tables at ``table_paths`` and write the changes of each micro-batch to ``out_path/batch_id=N``.

    These are the accounts on the list that had logins, and those it took off the list.

    Late logins count like others, so state is kept without a time limit: only
    failures that no success has closed yet. A repeated micro-batch replaces
    its own folder. Read the list with :func:`read_open_failures`.
    """
    events = reduce(DataFrame.unionByName, [event_stream(spark, path) for path in table_paths])
    logins = events.where((F.col("action") == "LOGIN") & F.col("result").isin("SUCCESS", "FAILURE")).select(
        "user_id", "result", F.unix_micros("timestamp_utc").alias("at"), F.coalesce(F.concat(F.lit("="), "user_ip"), F.lit("")).alias("address"))
    changed = logins.groupBy("user_id").transformWithState(OpenFailures(), SCHEMA, "Update", "None")

    def publish(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(os.path.join(out_path, f"batch_id={batch_id}"))

    writer = changed.writeStream.outputMode("update").option("checkpointLocation", checkpoint_path).foreachBatch(publish)
    if available_now:
        writer = writer.trigger(availableNow=True)
    own = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKS_DB)  # a stream keeps the settings it starts with
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE, own)


def read_open_failures(spark: SparkSession, out_path: str) -> DataFrame:
    """The accounts with failed logins since their last successful one, as of the latest micro-batch."""
    rows = spark.read.schema(SCHEMA + ", batch_id long").parquet(out_path)
    fields = ["last_success", "failures", "addresses", "first_failure", "last_failure"]
    latest = rows.groupBy("user_id").agg(F.max_by(F.struct(*fields), "batch_id").alias("a")).where("a.failures > 0")
    time = lambda c: F.timestamp_micros(f"a.{c}").alias(c)
    return latest.select("user_id", time("last_success"), "a.failures", "a.addresses", time("first_failure"), time("last_failure"))
