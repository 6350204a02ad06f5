"""Two-step pattern matching on streams, with the same semantics as in batch."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillstream.operators.patterns import Pattern, match_pattern
from tillstream.streaming.incremental import IncrementalView
from tillstream.streaming.job import Job
from tillstream.streaming.results import Results


def pattern_view(
    job: Job,
    name: str,
    pattern: Pattern,
    results: Results,
    transform: Callable[[DataFrame], DataFrame],
) -> IncrementalView:
    """Build a view over events that applies `transform` to match attempts and publishes the output.

    Each result must use the time of its first event. If a late event completes or invalidates
    an attempt that was already published, the result is corrected.
    """
    return IncrementalView(
        job.state(name, time="event_time"),
        results,
        lambda events: transform(match_pattern(events, pattern)),
        pattern.keys,
        looks_ahead=pattern.within,
        summarize=pattern.relevant,
    )
