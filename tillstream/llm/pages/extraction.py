"""Extract the main text of crawled pages by comparing pages from the same host."""

from collections.abc import Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    lit,
    lower,
    make_valid_utf8,
    pmod,
    regexp_extract,
    xxhash64,
)

from tillstream.llm.arrays import iter_chunk_slices
from tillstream.llm.pages.spool import Spool
from tillstream.llm.pages.wrappers import iter_main_texts
from tillstream.llm.tasks import CHUNK_BYTES, num_partitions_for, ship_package

HOST_PATTERN = r"^\s*(?:[A-Za-z][\w+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:]*)"

COHORT_PAGES = 48
# Only hosts with over 1 / MAX_SPLIT_HOSTS of all pages are salted, which bounds the broadcast size.
MAX_SPLIT_HOSTS = 200_000


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return `page_id`, `url` and the main `text` for each (`page_id`, `url`, `html`) row.

    The text is the article's blocks in page order, separated by blank lines, with character
    references decoded and whitespace collapsed. Pages are shuffled once, by host, and large hosts
    are salted to spread them across tasks. Each wrapper is induced from a cohort of a few dozen
    pages from one host. Every page is assigned to exactly one cohort by hash, so the result does
    not depend on input order or partitioning. Cohort size is independent of page size; pages that
    do not fit in memory spill to the executor's disk.

    Pages are parsed in full, however long or malformed. Null or empty HTML yields an empty string.
    Pages without a host are treated as one site. Null `page_id`s and duplicate rows are preserved,
    and empty input produces empty output. Other columns are ignored.
    """
    ship_package(pages.sparkSession)
    url = col("url").cast("string")
    pages_with_host = pages.select(
        col("page_id").cast("bigint"),
        url,
        make_valid_utf8(coalesce(col("html").cast("string"), lit(""))).alias("html"),
        xxhash64(lower(regexp_extract(coalesce(url, lit("")), HOST_PATTERN, 1))).alias(
            "host"
        ),
        xxhash64("page_id", url).alias("draw"),
    )
    bucket_size = max(
        2 * COHORT_PAGES, num_partitions_for(pages.count(), MAX_SPLIT_HOSTS)
    )
    bucket_counts = pages_with_host.groupBy("host").agg(
        ceil(count("*") / bucket_size).alias("shares")
    )
    partitioned_pages = (
        pages_with_host.join(
            broadcast(bucket_counts.filter("shares > 1")), "host", "left"
        )
        .withColumn("share", xxhash64("host", pmod("draw", "shares")))
        .repartition("share")
        .sortWithinPartitions("share", "draw")
        .select("share", "page_id", "url", "html")
    )
    return partitioned_pages.mapInArrow(
        _extract_partition, "page_id bigint, url string, text string"
    )


def _extract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"page_id": pa.int64(), "url": pa.string(), "text": pa.string()})
    pages = (
        page
        for batch in batches
        for chunk in iter_chunk_slices(batch["html"], CHUNK_BYTES)
        for page in batch[chunk].to_pylist()
    )
    for _, bucket_pages in groupby(pages, itemgetter("share")):
        for cohort in _iter_cohorts(bucket_pages):
            texts = iter_main_texts(page["html"] for page in chain(*cohort))
            rows, buffered_chars = [], 0
            for text, page in zip(texts, chain(*cohort)):
                if buffered_chars > CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_chars = [], 0
                rows.append(
                    {"page_id": page["page_id"], "url": page["url"], "text": text}
                )
                buffered_chars += len(text)
            yield pa.RecordBatch.from_pylist(rows, schema)


def _iter_cohorts(pages: Iterator[dict]) -> Iterator[list[Spool]]:
    """Yield cohorts of consecutive pages, reading one ahead to merge any remainder into the last."""

    def read_cohort() -> Spool:
        spool = Spool()
        for page in islice(pages, COHORT_PAGES):
            spool.append(page, len(page["html"]))
        return spool

    current_cohort = read_cohort()
    while len(next_cohort := read_cohort()) == COHORT_PAGES:
        yield [current_cohort]
        current_cohort = next_cohort
    yield [current_cohort, next_cohort]
