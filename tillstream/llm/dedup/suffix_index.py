"""An incremental suffix index, stored as a logarithmic number of suffix arrays.

Each batch of documents gets a suffix array, which is merge-joined with the existing levels and
then becomes a level itself. Levels with the same number of batches are compacted, like carries in
a binary counter (Bentley and Saxe, 1980). After n batches there are about log n levels, and each
suffix has been rewritten about log n times.

The arrays are sparse (see `suffix_sampling`) and sorted by a fixed-length prefix. Suffixes with the
same prefix are aggregated into one entry, so frequent passages cannot cause skew. All arrays are
bucketed identically on that prefix, so joins and compactions need no shuffle.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct, xxhash64

from tillstream.files import FileSystem
from tillstream.llm.dedup.suffix_sampling import sample_suffixes
from tillstream.llm.documents import DOC_KEY_COLUMNS
from tillstream.llm.tasks import CHECKPOINT_SETTINGS, save_checkpoint
from tillstream.session import default_settings, parallelism

CONTEXT_TYPE = "struct<batch:int, doc_id:long, version:long, start:long, end:long, lead:long, digest:binary>"
LEVEL_SCHEMA = f"prefix binary, context {CONTEXT_TYPE}, copies bigint"
MATCH_SCHEMA = f"seed bigint, context {CONTEXT_TYPE}, copies bigint, recalled boolean"


@dataclass(frozen=True)
class Manifest:
    """Index metadata as of a committed batch. Paths are relative to the index directory."""

    length: int
    prefix_bytes: int
    buckets: int
    levels: dict[str, int] = field(default_factory=dict)
    """The number of batches in each level, oldest first."""
    matches: list[str] = field(default_factory=list)
    """The path to each batch's matches."""


class SuffixIndex:
    """A suffix index stored in `index_dir`, used to find repeats of `length` bytes.

    An existing index uses the sizes in its manifest rather than the constructor arguments. A batch
    is committed only once its manifest is written, so a failed batch is safe to retry.
    """

    def __init__(
        self,
        spark: SparkSession,
        index_dir: str,
        length: int = 400,
        prefix_bytes: int = 48,
    ):
        self._spark = spark
        self._folder = index_dir.rstrip("/")
        self._files = FileSystem(spark, index_dir)
        if manifest_paths := self._files.glob(f"{self._folder}/manifest-*.json"):
            self.manifest = Manifest(
                **json.loads(self._files.read_text(max(manifest_paths)))
            )
        else:
            self.manifest = Manifest(
                length, min(prefix_bytes, length), parallelism(spark)
            )

    def add(self, docs: DataFrame) -> None:
        """Index a batch and record its matches, both within the batch and against earlier ones."""
        manifest = self.manifest
        batch_id = len(manifest.matches)
        levels = self._merge_equal_levels(manifest.levels)
        sampled = sample_suffixes(docs, manifest.length, manifest.prefix_bytes)
        sampled = sampled.select("prefix", _context_struct(batch_id), "copies")
        suffixes = save_checkpoint(sampled, "suffixes")
        new_level = self._write_level(suffixes)

        matches_dir = f"matches-{uuid.uuid4().hex}"
        matches = _find_batch_matches(
            suffixes, self._read_level(new_level), list(map(self._read_level, levels))
        )
        with default_settings(self._spark, CHECKPOINT_SETTINGS):
            matches.write.parquet(f"{self._folder}/{matches_dir}")
        self._commit(
            replace(
                manifest,
                levels={**levels, new_level: 1},
                matches=[*manifest.matches, matches_dir],
            )
        )

    def levels(self) -> list[DataFrame]:
        """Return the suffix arrays, oldest first.

        Each has one row per `prefix`, with its first `context` and occurrence count (`copies`).
        """
        return list(map(self._read_level, self.manifest.levels))

    def matches(self) -> DataFrame:
        """Return the `context` and prefix hash (`seed`) of sampled suffixes with a shared prefix.

        `recalled` marks an existing level entry that was matched by a later batch. The same entry
        can be matched by several batches.
        """
        paths = [f"{self._folder}/{name}" for name in self.manifest.matches]
        return self._spark.read.schema(MATCH_SCHEMA).parquet(*paths)

    def _merge_equal_levels(self, levels: dict[str, int]) -> dict[str, int]:
        """Compact levels, newest first, while the next one's batch count equals the merged total."""
        remaining = dict(levels)
        to_merge = []
        num_batches = 0
        for name, size in reversed(levels.items()):
            if to_merge and size != num_batches:
                break
            to_merge.append(name)
            num_batches += remaining.pop(name)
        if len(to_merge) < 2:
            return levels
        # Spark 4.1 does not preserve bucketing across a union of bare scans, so add a no-op filter.
        suffix_arrays = [
            self._read_level(name).filter("copies > 0") for name in to_merge
        ]
        merged_level = self._write_level(reduce(DataFrame.union, suffix_arrays))
        return {**remaining, merged_level: num_batches}

    def _write_level(self, suffixes: DataFrame) -> str:
        name = f"level-{uuid.uuid4().hex}"
        num_buckets = self.manifest.buckets
        entries = suffixes.groupBy("prefix").agg(
            F.min("context").alias("context"), F.sum("copies").alias("copies")
        )
        writer = entries.repartition(num_buckets, "prefix").write.bucketBy(
            num_buckets, "prefix"
        )
        with self._table_name() as table, default_settings(
            self._spark, CHECKPOINT_SETTINGS
        ):
            writer.sortBy("prefix").saveAsTable(
                table, "parquet", path=f"{self._folder}/{name}"
            )
        return name

    def _read_level(self, name: str) -> DataFrame:
        with self._table_name() as table:
            self._spark.sql(
                f"CREATE TABLE {table} ({LEVEL_SCHEMA}) USING parquet CLUSTERED BY (prefix)"
                f" SORTED BY (prefix) INTO {self.manifest.buckets} BUCKETS LOCATION {{path}}",
                path=f"{self._folder}/{name}",
            )
            return self._spark.table(table)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark reads bucketing metadata only from its catalog. The table is external, so dropping it
        leaves the data files in place.
        """
        table = f"suffix_level_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table}")

    def _commit(self, manifest: Manifest) -> None:
        temp_path = f"{self._folder}/_unfinished-{uuid.uuid4().hex}"
        self._files.write_text(temp_path, json.dumps(asdict(manifest)))
        self._files.rename(
            temp_path, f"{self._folder}/manifest-{len(manifest.matches):09}.json"
        )
        self.manifest = manifest


def find_suffix_matches(sampled: DataFrame) -> DataFrame:
    """Find matches among the `sampled` suffixes of a whole corpus without persisting a level."""
    hashed = sampled.select(
        xxhash64("prefix").alias("seed"), _context_struct(0), "copies"
    )
    suffixes = save_checkpoint(hashed, "suffixes")
    seed_counts = suffixes.groupBy("seed").agg(F.sum("copies").alias("copies"))
    shared_seeds = save_checkpoint(seed_counts.filter("copies > 1"), "shared-prefixes")
    matches = suffixes.join(shared_seeds, "seed", "left_semi").withColumn(
        "recalled", lit(False)
    )
    return save_checkpoint(matches, "matches")


def _context_struct(batch_id: int) -> Column:
    fields = [*DOC_KEY_COLUMNS, "start", "end", "lead", "digest"]
    return struct(lit(batch_id).alias("batch"), *fields).alias("context")


def _find_batch_matches(
    suffixes: DataFrame, new_level: DataFrame, levels: list[DataFrame]
) -> DataFrame:
    """Match a batch's `suffixes` against its own suffix array (`new_level`) and older `levels`."""
    level_matches = [
        level.join(new_level.hint("merge"), "prefix", "left_semi") for level in levels
    ]
    shared_prefixes = save_checkpoint(
        reduce(DataFrame.union, level_matches, new_level.filter("copies > 1")),
        "shared-prefixes",
    )
    batch_matches = suffixes.join(shared_prefixes, "prefix", "left_semi").withColumn(
        "recalled", lit(False)
    )
    # Entries with copies > 1 already had all their suffixes recorded when they first matched.
    earlier_matches = shared_prefixes.filter("copies = 1").withColumn(
        "recalled", lit(True)
    )
    seed = xxhash64("prefix").alias("seed")
    return batch_matches.unionByName(earlier_matches).select(
        seed, "context", "copies", "recalled"
    )
