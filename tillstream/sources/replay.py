"""Replay a stored log in arrival order to run a streaming job on historical data."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.columns import all_of, to_column
from tillstream.sinks.tables import AppendLog


def replay(
    log_df: DataFrame, arrival_col: Column | str, output_path: str, parts: int
) -> Iterator[int]:
    """Write all rows unchanged to `output_path` in `parts` equal-width ranges of `arrival_col`.

    Yields each batch ID once the batch is written, so that a job can run between batches.
    """
    arrival_col = to_column(arrival_col)
    first, last = (
        bound or 0
        for bound in log_df.agg(F.min(arrival_col), F.max(arrival_col)).first()
    )
    batch_starts = [
        first + (last - first + 1) * batch_id // parts for batch_id in range(parts)
    ]
    sink = AppendLog(log_df.sparkSession, output_path)
    for batch_id, start in enumerate(batch_starts):
        end_filters = [
            arrival_col < end for end in batch_starts[batch_id + 1 : batch_id + 2]
        ]
        sink.write(
            log_df.filter(all_of([arrival_col >= start, *end_filters])), batch_id
        )
        yield batch_id
