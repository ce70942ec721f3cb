"""Continuous maintenance of keyed tables from streams.

Each job is a Structured Streaming query whose micro-batches are applied by
``foreachBatch`` with the batch operators of the library.  Every commit to a
keyed table records the stream's epoch in the same descriptor version as the
data, so a micro-batch replayed after a restart (Spark re-runs the last
epoch whose completion it had not yet recorded in the checkpoint) is
recognised and skipped: no change is lost or applied twice.

* ``apply_change_stream`` merges a change log stream into a table (and,
  optionally, a view of it): a change counts once, at its first delivery;
  its ``change_seq`` is remembered in a folder of applied sequence numbers
  so later re-deliveries are dropped; invalid changes are quarantined.
* ``answer_request_stream`` joins a stream of requested keys to a table
  and writes each found row once per (request, key).
* ``load_line_stream`` parses bulk-load lines file by file and upserts them,
  the line with the greatest (file_name, line_no) winning per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyshelf import fs
from keyshelf.functions.changes import first_deliveries, invalid_reason, norm_op, winner_rows, winners
from keyshelf.operators.lookup import lookup
from keyshelf.operators.maintain import apply_versioned, upsert_ranked
from keyshelf.operators.table import KeyedTable
from keyshelf.operators.views import refresh_view
from keyshelf.plans.loads import parse_lines
from keyshelf.session import keep

EPOCH = "stream_epoch"


def _done(table: KeyedTable, stream: str, epoch: int) -> bool:
    """Whether ``table`` holds this micro-batch; each stream, known by its checkpoint, has its own count."""
    return table.desc.get(EPOCH, {}).get(stream, -1) >= epoch


def _marker(table: KeyedTable, stream: str, epoch: int) -> dict:
    return {EPOCH: {**table.desc.get(EPOCH, {}), stream: epoch}}


def apply_change_stream(stream: DataFrame, table: KeyedTable, state: str, checkpoint: str,
                        view: KeyedTable | None = None, once: bool = True) -> StreamingQuery:
    """Start merging a change-log stream into ``table`` (and its ``view``).

    ``state`` is a folder of the job's own: ``state/seen`` holds the applied
    change_seq values per epoch and ``state/quarantine`` the rejected
    changes per epoch.  Both are written with overwrite per epoch before the
    table commit, so a replayed epoch rewrites the same files.
    """
    spark = stream.sparkSession
    root, name = table.root, table.name
    view_at = (view.root, view.name) if view is not None else None

    def apply(batch: DataFrame, epoch: int) -> None:
        base = KeyedTable.open(spark, root, name)
        if not _done(base, checkpoint, epoch):
            first = first_deliveries(batch)
            seen_path = f"{state}/seen"
            if fs.exists(spark, seen_path):
                earlier = spark.read.parquet(seen_path).where(F.col("epoch") < epoch).select("change_seq")
                first = first.join(earlier, "change_seq", "left_anti")
            first = keep(first.withColumn("reason", invalid_reason()))
            _write_epoch(first.select("change_seq"), seen_path, epoch)
            _write_epoch(first.where(F.col("reason").isNotNull()).select("change_seq", "batch_id", "reason"),
                         f"{state}/quarantine", epoch)
            valid = first.where(F.col("reason").isNull()).drop("reason").withColumn("op", norm_op())
            win = keep(base.route(winner_rows(winners(valid))))
            if view_at is not None:
                # Keys and their rows before the change, kept until the view commits.
                _write_epoch(win.select(*base.key), f"{state}/view_keys", epoch)
                _write_epoch(lookup(base, win.select(*base.key)), f"{state}/view_old", epoch)
            base = apply_versioned(base, win, extra=_marker(base, checkpoint, epoch))
        if view_at is not None:
            v = KeyedTable.open(spark, *view_at)
            if not _done(v, checkpoint, epoch):
                keys = _read_epoch(spark, f"{state}/view_keys", epoch)
                old_rows = _read_epoch(spark, f"{state}/view_old", epoch)
                refresh_view(v, old_rows, lookup(base, keys))._commit(**_marker(v, checkpoint, epoch))

    return _start(stream.writeStream.foreachBatch(apply), checkpoint, once)


def answer_request_stream(stream: DataFrame, table: KeyedTable, sink: str, checkpoint: str,
                          once: bool = True) -> StreamingQuery:
    """Start answering a stream of requested keys (``request_id`` plus the key).

    Repeats of a (request, key) pair are dropped by the stream's own state,
    so each pair is answered once across micro-batches and restarts; each
    micro-batch reads only the table ranges its keys fall in and overwrites
    its own epoch folder of the sink, which makes a replay harmless.
    """
    key = table.key
    spark = stream.sparkSession
    cols = [f.name for f in table.schema.fields]
    pairs = stream.select("request_id", *key).where(
        F.col("request_id").isNotNull() & F.col(key[0]).isNotNull() & F.col(key[-1]).isNotNull()
    ).dropDuplicates(["request_id", *key])

    def answer(batch: DataFrame, epoch: int) -> None:
        t = KeyedTable.open(spark, table.root, table.name)
        routed = t.route(batch)
        ranges = sorted(set(r[0] for r in routed.select("range_id").distinct().collect()) & set(t.ranges))
        rows = t.read(ranges=ranges)
        found = batch.join(rows, key).select("request_id", *cols).withColumn("epoch", F.lit(epoch))
        _write_epoch(found.drop("epoch"), sink, epoch)

    return _start(pairs.writeStream.foreachBatch(answer), checkpoint, once)


def load_line_stream(stream: DataFrame, table: KeyedTable, quarantine: str, checkpoint: str,
                     once: bool = True) -> StreamingQuery:
    """Start loading a stream of bulk-load lines (file_name, line_no, line) into ``table``.

    ``table`` carries the source position columns ``src_file`` and
    ``src_line`` beside the loaded columns, so the winning line per key is
    decided by (file_name, line_no) whatever order files arrive in.
    """
    spark = stream.sparkSession
    root, name = table.root, table.name

    def load(batch: DataFrame, epoch: int) -> None:
        t = KeyedTable.open(spark, root, name)
        if _done(t, checkpoint, epoch):
            return
        parsed = keep(parse_lines(batch))
        _write_epoch(parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason"),
                     quarantine, epoch)
        ok = parsed.where(F.col("reason").isNull())
        best = ok.groupBy("id", "name").agg(
            F.max_by(F.struct("descr", "dept", "salary", "hired", "file_name", "line_no"),
                     F.struct("file_name", "line_no")).alias("_w"))
        rows = best.select("id", "name", "_w.descr", "_w.dept", "_w.salary", "_w.hired",
                           F.col("_w.file_name").alias("src_file"), F.col("_w.line_no").alias("src_line"))
        upsert_ranked(t, rows, ["src_file", "src_line"], extra=_marker(t, checkpoint, epoch))

    return _start(stream.writeStream.foreachBatch(load), checkpoint, once)


def _write_epoch(df: DataFrame, path: str, epoch: int) -> None:
    """Write (or rewrite, on replay) one epoch's folder of a per-epoch table."""
    (df.withColumn("epoch", F.lit(epoch)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(path))


def _read_epoch(spark, path: str, epoch: int) -> DataFrame:
    return spark.read.parquet(path).where(F.col("epoch") == epoch).drop("epoch")


def _start(writer, checkpoint: str, once: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


__all__ = ["apply_change_stream", "answer_request_stream", "load_line_stream"]
