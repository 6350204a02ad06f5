"""Labelled console output for monitoring a running job."""

from pyspark.sql import DataFrame


def print_labelled(label: str, df: DataFrame) -> None:
    """Print every row as `label> name=value ...`. Only one partition is fetched at a time."""
    for row in df.toLocalIterator():
        print(f"{label}>", *(f"{name}={value}" for name, value in row.asDict().items()))


def print_lines(lines: DataFrame) -> None:
    """Print each value of a single-column text DataFrame verbatim."""
    for (line,) in lines.toLocalIterator():
        print(line)
