"""Ordered stream processing for jobs whose results depend on the order of a column.

File order is arbitrary, so these jobs read all available files in one micro-batch. To process
less data at a time, they split that micro-batch into ranges of the ordering column.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr, lit

from tillstream.sinks.revisions import RevisionStore
from tillstream.workspace import materialize

SOURCE_FILE = "source_file"


class OutOfOrderError(RuntimeError):
    """Raised when new rows do not sort after the rows whose results are already final."""


@dataclass(frozen=True)
class ArrivalOrder:
    """The processing order of a stream that includes the `SOURCE_FILE` column."""

    position: str = "seq"
    """The integer SQL expression to order by."""
    checked: bool = True
    """Whether to validate that each micro-batch sorts after all previous ones."""

    def steps(
        self,
        plan_store: RevisionStore,
        batch_id: int,
        df: DataFrame,
        files_per_step: int | None,
    ) -> Iterator[tuple[int, DataFrame, bool]]:
        """Split a micro-batch into (step ID, rows, is last). IDs run from 1 across batches."""
        position = expr(self.position)
        file_count = count_distinct(SOURCE_FILE) if files_per_step else lit(1)
        low, high, file_count = df.agg(
            F.min(position), F.max(position), file_count
        ).first()
        previous = plan_store.notes(before=batch_id) or {"steps": 0, "reached": None}
        if (
            self.checked
            and None not in (low, previous["reached"])
            and low <= previous["reached"]
        ):
            raise OutOfOrderError(
                f"{self.position} {low} has arrived after {previous['reached']};"
                " run the job on a new output folder to take it into account"
            )
        num_steps = max(-(-file_count // (files_per_step or 1)), 1)
        plan = plan_store.settle(
            batch_id,
            cuts=[low + (high - low + 1) * i // num_steps for i in range(1, num_steps)],
            steps=previous["steps"] + num_steps,
            reached=previous["reached"] if high is None else high,
        )
        df = df.drop(SOURCE_FILE)
        if plan["cuts"]:
            # Sorting the files lets each step skip most data outside its own range.
            df = materialize(df.sortWithinPartitions(position), "backlog")
        ranges = pairwise([None, *plan["cuts"], None])
        for step_id, (start, end) in enumerate(ranges, previous["steps"] + 1):
            step_df = df if start is None else df.filter(position >= start)
            yield step_id, (
                step_df if end is None else step_df.filter(position < end)
            ), end is None
