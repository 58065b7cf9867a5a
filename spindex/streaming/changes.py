"""Jobs over the corpus change feed as a stream: keeping the file index current, how long that takes, and standing searches.

In the index updater, each micro-batch goes through the same steps as the batch update and is published as one update of
the store. A batch replayed after a failure holds only changes that the store has seen, or none of
its changes have taken effect; either way nothing is lost or applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spindex.operators.analysis import AnalyzerSettings, term_arrays
from spindex.operators.changes import clean_changes
from spindex.operators.search import with_text_ids
from spindex.plans import change_jobs
from spindex.session import materialize
from spindex.sources.tables import SCHEMAS
from spindex.streaming.sources import file_stream, latest_per_key, read_sink, run_to_end, stage_batch, write_batch

UPDATE_LOG = "update_log"


def stream_index_updates(spark: SparkSession, source: str, root: str, settings: AnalyzerSettings, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply every change that reaches ``source`` to the store under ``root``; returns its index.

    Each micro-batch then lists its changes, with the time at which searches can see them, in the store's update log
    (batch_id, change_id, published_at). A replayed batch lists them anew.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        change_jobs.apply_changes(spark, batch, root, settings)
        visible = clean_changes(batch)[0].select("change_id", F.current_timestamp().alias("published_at"))
        write_batch(visible, f"{root}/{UPDATE_LOG}", batch_id)

    run_to_end(file_stream(spark, source, SCHEMAS["doc_changes"], max_files_per_trigger), handle, checkpoint)
    return change_jobs.live_index(spark, root)


def index_update_lag(spark: SparkSession, changes: str, update_log: str, sink: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """(batch_id, n_changes, min_delay_seconds, avg_delay_seconds, max_delay_seconds): how long changes waited to be searchable.

    Both the change feed and the update log are read as streams, and the state keeps each change's arrival and earliest
    publication, in whichever order they come. A change counts for the micro-batch that first published it; changes that only one of the two
    streams names are left out.
    """
    moment, place = T.TimestampType(), "struct<published_at: timestamp, batch_id: bigint>"
    arrivals = file_stream(spark, changes, T.StructType([SCHEMAS["doc_changes"][name] for name in ("change_id", "arrived_at")]), max_files_per_trigger)
    published = file_stream(spark, update_log, SCHEMAS["index_update_log"], max_files_per_trigger)
    both = arrivals.select("change_id", "arrived_at", F.lit(None).cast(place).alias("first")).unionByName(
        published.select("change_id", F.lit(None).cast(moment).alias("arrived_at"), F.struct("published_at", "batch_id").alias("first")))
    known = both.groupBy("change_id").agg(F.min("arrived_at").alias("arrived_at"), F.min("first").alias("first"))
    run_to_end(known, lambda batch, batch_id: write_batch(batch, sink, batch_id), checkpoint, output_mode="update")
    delay = (F.unix_micros("first.published_at") - F.unix_micros("arrived_at")) / 1_000_000
    changes_once = latest_per_key(read_sink(spark, sink, known.schema), ["change_id"]).where("arrived_at IS NOT NULL AND first IS NOT NULL")
    return changes_once.select(F.col("first.batch_id").alias("batch_id"), delay.alias("delay")).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_changes"), F.min("delay").alias("min_delay_seconds"), F.avg("delay").alias("avg_delay_seconds"),
        F.max("delay").alias("max_delay_seconds"))


def query_index(phrases: DataFrame) -> DataFrame:
    """(term, offset, qid, terms): each phrase under the one of its terms that the fewest phrases hold.

    A text can only match a phrase if it has this term, so an arriving document meets few of the phrases.
    """
    words = phrases.select("qid", "terms", F.posexplode("terms").alias("offset", "term"))
    holders = words.groupBy("term").agg(F.countDistinct("qid").alias("holders"))
    rarest_first = Window.partitionBy("qid").orderBy("holders", F.length("term").desc(), "offset")
    return words.join(holders, "term").withColumn("place", F.row_number().over(rarest_first)).where("place = 1").select("term", "offset", "qid", "terms")


def matching_phrases(docs: DataFrame, index: DataFrame, key: str) -> DataFrame:
    """(key, qid, n_hits) for every phrase of :func:`query_index` that the terms of ``docs`` (key, terms) hold, overlaps included."""
    places = docs.select(key, F.posexplode("terms").alias("pos", "term")).join(index.withColumnRenamed("terms", "phrase"), "term")
    able = places.where("pos >= offset").groupBy(key).agg(F.collect_list(F.struct("qid", (F.col("pos") - F.col("offset")).alias("start"), "phrase")).alias("able"))
    held = F.filter("able", lambda c: F.slice("terms", c["start"] + 1, F.size(c["phrase"])) == c["phrase"])
    return docs.join(able, key).select(key, F.explode(F.transform(held, lambda c: c["qid"])).alias("qid")).groupBy(key, "qid").agg(F.count(F.lit(1)).alias("n_hits"))


def stream_query_alerts(spark: SparkSession, source: str, queries: DataFrame, keys: list[str], settings: AnalyzerSettings, sink: str,
                        checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """(change_id, path, keys..., n_hits): which standing ``queries`` (keys..., terms) each new or changed document matches as a phrase.

    Every change that brings a text is reported once, however late it arrives. The queries are indexed once for the run; each micro-batch
    is analyzed and looked up in that index, and its alerts are appended to ``sink``.
    """
    distinct, lines = with_text_ids(queries, "terms")
    index, lines = materialize(query_index(distinct), "query-index"), materialize(lines, "query-lines")
    changes = file_stream(spark, source, SCHEMAS["doc_changes"], max_files_per_trigger).dropDuplicates(["change_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        upserts = stage_batch(clean_changes(batch)[0].where("op = 'upsert'").select("change_id", "path", "content"), f"{checkpoint}/_input", batch_id)
        docs = materialize(term_arrays(upserts, settings, ["change_id"], "content"), "changed-texts")
        alerts = matching_phrases(docs, index, "change_id").join(lines, "qid").join(upserts.select("change_id", "path"), "change_id")
        write_batch(alerts.select("change_id", "path", F.struct(*keys).alias("query"), "n_hits"), sink, batch_id)

    run_to_end(changes, handle, checkpoint)
    feed, query = SCHEMAS["doc_changes"], T.StructType([queries.schema[key] for key in keys])  # in a struct, as the sink has a batch_id of its own
    stored = T.StructType([feed["change_id"], feed["path"], T.StructField("query", query), T.StructField("n_hits", T.LongType())])
    return read_sink(spark, sink, stored).select("change_id", "path", "query.*", "n_hits")
