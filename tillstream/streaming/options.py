"""Run options for streaming jobs."""

from dataclasses import dataclass


@dataclass(frozen=True)
class RunOptions:
    """By default, a job processes all available input, emits all results and stops.

    Rerunning it with the same output directory processes the data that has arrived since.
    """

    interval: str | None = None
    """Run continuously with this micro-batch trigger interval, such as '1 minute'."""

    files_per_batch: int | None = None
    """Maximum input files per micro-batch; defaults to about 256 MB per task. Order-dependent
    jobs instead split their backlog into the equivalent number of ranges of the ordering column.
    Watermarked jobs always read all files in one batch, since splitting would make rows late."""

    more_to_come: bool = False
    """More input is expected after this run, so results that are not yet due stay pending."""

    text_files: bool = False
    """Read feeds and web server logs as plain text. Only needed while their directory is empty."""

    console: bool = False
    """Also print result changes to the console, labelled with the job name."""

    @property
    def input_ends(self) -> bool:
        """Whether the input ends with this run."""
        return not (self.interval or self.more_to_come)
