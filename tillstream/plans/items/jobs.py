"""Streaming rankings of items and categories from the behaviour topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, unix_micros

from tillstream.operators.sliding import aggregate_pane_spans
from tillstream.plans.items.rules import HOT_WINDOW, RANKING_SIZE
from tillstream.sources.replay import replay
from tillstream.sources.tables import IS_VIEW, load, table_path
from tillstream.sources.topics import MESSAGE_ID
from tillstream.sources.validation import time_range_reason
from tillstream.streaming.batch import MicroBatch
from tillstream.streaming.inputs import message_stream, topic_stream
from tillstream.streaming.job import Job
from tillstream.streaming.messages import foreach_new_message
from tillstream.streaming.options import RunOptions
from tillstream.streaming.windows import RANKING_KEY, RankingView
from tillstream.workspace import new_scratch_path


def rank_hot_items(
    spark: SparkSession,
    topic: str,
    output: str,
    size: int = RANKING_SIZE,
    from_latest: bool = False,
    options: RunOptions | None = None,
) -> DataFrame:
    """Rank the most viewed items in a one-hour window sliding every five minutes.

    Writes the `rankings` table and human-readable `reports` as windows close. Late messages update
    their windows, and redeliveries are deduplicated. With `from_latest`, the first run starts
    from the topic's latest offsets.
    """
    job = Job(spark, "hot_items", output, options)
    return _rank_views(job, topic, "item_id", size, from_latest)


def rank_hot_categories(
    spark: SparkSession,
    topic: str,
    output: str,
    size: int = RANKING_SIZE,
    from_latest: bool = False,
    options: RunOptions | None = None,
) -> DataFrame:
    """Rank the most viewed categories in a one-hour window sliding every five minutes.

    Views are grouped by the `category_id` on each event. Otherwise behaves like `rank_hot_items`.
    """
    job = Job(spark, "hot_categories", output, options)
    return _rank_views(job, topic, "category_id", size, from_latest)


def _rank_views(
    job: Job, topic: str, key_column: str, size: int, from_latest: bool
) -> DataFrame:
    results = job.results(
        "rankings", RANKING_KEY, time="window_end", due=col("window_end")
    )
    rankings = RankingView(job, HOT_WINDOW, key_column, "views", size, results)
    rankings.write_reports()

    def count_views(batch: MicroBatch) -> None:
        views = batch.rows.filter(IS_VIEW)
        rankings.add(
            aggregate_pane_spans(views, HOT_WINDOW, [key_column], views=count("*")),
            batch,
        )

    columns = [*MESSAGE_ID, key_column, "behavior", "event_time"]
    reject_reason = time_range_reason(greatest=HOT_WINDOW.greatest_time, of=IS_VIEW)
    records = message_stream(
        topic_stream(job, topic, from_latest), columns, reject_reason
    )
    foreach_new_message(job, records, count_views)
    job.run()
    return results.read()


def hot_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `rank_hot_items` on the topic and return the top three items per window."""
    topic = table_path(data_dir, "behavior_topic")
    return rank_hot_items(spark, topic, new_scratch_path(spark, "hot-items"))


def hot_categories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `rank_hot_categories` on the topic and return the top three categories per window."""
    topic = table_path(data_dir, "behavior_topic")
    return rank_hot_categories(spark, topic, new_scratch_path(spark, "hot-categories"))


def topic_tail_from_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item rankings for a consumer that starts from the latest offsets, halfway
    through the topic's arrival time range."""
    scratch_dir = new_scratch_path(spark, "topic-tail")
    messages = load(spark, data_dir, "behavior_topic")
    for _ in replay(
        messages, unix_micros("arrived_at"), f"{scratch_dir}/topic", parts=2
    ):
        rankings = rank_hot_items(
            spark, f"{scratch_dir}/topic", f"{scratch_dir}/consumer", from_latest=True
        )
    return rankings
