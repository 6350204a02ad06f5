"""Text file sink for human-readable reports."""

from pyspark.sql import DataFrame

from tillstream.sinks.revisions import RevisionStore


def write_reports(
    reports: DataFrame, store: RevisionStore, revision: int | None = None
) -> str:
    """Write the `report` column to a revision of `store` (default: the next) and return its path.

    Reading the files in name order yields the reports sorted by `window_end`.
    """
    sorted_reports = reports.orderBy("window_end").select("report")
    return store.commit(sorted_reports.write.text, revision)
