"""Shopper profiles, backfilled from history and updated incrementally from the topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, struct, when

from tillstream.functions.columns import aggregate_columns, all_not_null, alias_columns
from tillstream.sources.tables import IS_VIEW, read_files, table_path
from tillstream.sources.topics import MESSAGE_ID
from tillstream.streaming.aggregates import AggregateTable
from tillstream.streaming.batch import MicroBatch
from tillstream.streaming.inputs import message_stream, topic_stream
from tillstream.streaming.job import Job
from tillstream.streaming.messages import foreach_new_message
from tillstream.streaming.options import RunOptions
from tillstream.streaming.scope import scope_of_keys
from tillstream.workspace import new_scratch_path

RECORD_COLUMNS = ("user_id", "category_id", "behavior", "event_time")


def maintain_profiles(
    spark: SparkSession,
    history: str,
    topic: str,
    output: str,
    options: RunOptions | None = None,
) -> DataFrame:
    """Maintain `profiles`: each user's first and last seen times, views, buys and top category.

    The first run backfills batch 0 from `history`, the path to the `user_behavior` table; later
    runs skip it. Each micro-batch from the topic is merged into aggregates per user and category,
    and the affected profiles are upserted. Redelivered messages are deduplicated. The top category
    is the most viewed one.
    """
    job = Job(spark, "shopper_profiles", output, options)
    agg_exprs = (
        aggregate_columns(F.min, "first_seen")
        + aggregate_columns(F.max, "last_seen")
        + aggregate_columns(F.sum, "views", "buys")
    )
    stats_table = AggregateTable(job, "tallies", ["user_id", "category_id"], agg_exprs)
    results = job.results("profiles", ["user_id"])
    is_candidate = all_not_null("category_id") & (col("views") > 0)
    top_category = F.min(when(is_candidate, struct(-col("views"), "category_id")))[
        "category_id"
    ]

    def publish_profiles(stats: DataFrame, batch: MicroBatch) -> None:
        profiles = stats.groupBy("user_id").agg(
            *agg_exprs, top_category.alias("top_category_id")
        )
        results.publish(profiles, batch)

    def process_batch(batch: MicroBatch) -> None:
        stats_table.write(_aggregate_user_categories(batch.rows), batch.id)
        with scope_of_keys(
            stats_table.changes(batch.id), ["user_id"]
        ) as affected_users:
            publish_profiles(affected_users.read(stats_table), batch)

    if not results.has_published():
        records = read_files(spark, history, "user_behavior").filter(
            all_not_null("user_id", "event_time")
        )
        stats_table.write(_aggregate_user_categories(records), 0)
        publish_profiles(
            stats_table.read(),
            MicroBatch(0, records, clock_before=None, clock=None, is_last=False),
        )
    foreach_new_message(
        job,
        message_stream(topic_stream(job, topic), [*MESSAGE_ID, *RECORD_COLUMNS]),
        process_batch,
    )
    job.run()
    return results.read()


def _aggregate_user_categories(records: DataFrame) -> DataFrame:
    time_aggs = alias_columns(
        first_seen=F.min("event_time"), last_seen=F.max("event_time")
    )
    count_aggs = alias_columns(
        views=count_if(expr(IS_VIEW)), buys=count_if(col("behavior") == "buy")
    )
    return records.groupBy("user_id", "category_id").agg(*time_aggs, *count_aggs)


def shopper_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `maintain_profiles` on the behaviour history and topic, and return the profiles."""
    history, topic = (
        table_path(data_dir, table) for table in ("user_behavior", "behavior_topic")
    )
    return maintain_profiles(spark, history, topic, new_scratch_path(spark, "profiles"))
