"""Sliding-window totals and rankings, maintained incrementally from partial counts (spans)."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, explode, expr, sequence

from tillstream.functions.time import period_index
from tillstream.operators.joins import null_safe_join, union_all
from tillstream.operators.ranking import format_ranking_reports, top_n_per_group
from tillstream.operators.sliding import (
    SlidingWindow,
    rank_top_n_by_window,
    get_top_n_candidates,
)
from tillstream.session import run_concurrently
from tillstream.sinks.reports import write_reports
from tillstream.sinks.revisions import RevisionStore
from tillstream.streaming.batch import MicroBatch
from tillstream.streaming.incremental import IncrementalView
from tillstream.streaming.job import Job
from tillstream.streaming.results import Results
from tillstream.streaming.scope import Scope
from tillstream.workspace import cached

RANKING_KEY = ("window_end", "rank")


def sliding_view(
    job: Job,
    window: SlidingWindow,
    results: Results,
    transform: Callable[[DataFrame], DataFrame],
) -> IncrementalView:
    """Create an incremental view that updates the windows affected by incoming spans."""
    span_state = job.state("spans", time="first_end")
    return IncrementalView(span_state, results, transform, looks_back=window.reach)


@dataclass
class RankingView:
    """Maintains the top `size` values of `subject` by `measure` for each window in `results`.

    Counts never decrease, so a window's new top N must come from its previous top N or the subjects
    in the current batch. Only the batch's subjects are re-aggregated, and only near affected times.
    """

    job: Job
    window: SlidingWindow
    subject: str
    measure: str
    size: int
    results: Results

    def __post_init__(self):
        self._spans = self.job.state("spans", time="first_end")

    def add(self, spans: DataFrame, batch: MicroBatch) -> None:
        """Write a micro-batch's spans to state and update the rankings."""
        if not self._spans.has_revision(before=batch.id):
            self._spans.write(spans, batch.id)
            ranked = rank_top_n_by_window(
                self._spans.read(), self.window, *self._ranking
            )
            return self.results.publish(ranked, batch)
        with cached(spans):
            write_state = partial(self._spans.write, spans, batch.id)
            run_concurrently(
                self.job.spark, write_state, partial(self._revise, spans, batch)
            )

    def spans_to_sum(self, spans: DataFrame, batch: MicroBatch) -> DataFrame:
        """Union the new `spans` with potentially overlapping stored spans for the same subjects."""
        window_size = self.window.size
        time_bucket = period_index("first_end", window_size)
        affected_keys = spans.select(
            self.subject, explode(sequence(time_bucket - 1, time_bucket + 1))
        )
        stored_spans = self._spans.read(
            batch.id, batch.times.widened(window_size, window_size)
        )
        join_keys = [self.subject, "stretch"]
        nearby_spans = null_safe_join(
            stored_spans.withColumn("stretch", time_bucket),
            affected_keys.toDF(*join_keys),
            join_keys,
            "semi",
        )
        return nearby_spans.drop("stretch").unionByName(spans)

    def write_reports(self) -> None:
        """Register a callback that writes new or changed rankings as text to the job's `reports`."""
        report_store = RevisionStore(self.job.spark, self.job.path("reports"))

        def write_changed_rankings(rankings: DataFrame, revision: int) -> None:
            if "published" in rankings.columns:
                window_changed = expr(
                    "bool_or(published IS NOT TRUE) OVER (PARTITION BY window_end)"
                )
                rankings = rankings.withColumn("changed", window_changed).filter(
                    "changed"
                )
            write_reports(
                format_ranking_reports(rankings, self.subject, self.measure),
                report_store,
                revision,
            )

        self.results.companions.append(write_changed_rankings)

    @property
    def _ranking(self) -> tuple[str, str, int]:
        return self.subject, self.measure, self.size

    def _revise(self, spans: DataFrame, batch: MicroBatch) -> None:
        scope = Scope(batch.times.widened(0, self.window.size))
        updated_candidates = get_top_n_candidates(
            self.spans_to_sum(spans, batch), self.window, *self._ranking
        )
        # Sums may be incomplete for windows outside a subject's new spans; max keeps the prior total.
        max_measure_sql = f"max({self.measure})"
        candidates = (
            union_all(
                [
                    self.results.before(batch, scope),
                    scope.inside(updated_candidates, "window_end"),
                ]
            )
            .repartition("window_end")
            .groupBy("window_end", self.subject)
            .agg(
                expr(f"{max_measure_sql} AS {self.measure}"),
                expr(
                    f"IF({max_measure_sql} = {max_measure_sql} FILTER (WHERE published), max(rank), NULL) AS as_rank"
                ),
            )
        )
        ranked = top_n_per_group(
            candidates, ["window_end"], [desc(self.measure), self.subject], self.size
        )
        columns = [
            *RANKING_KEY,
            self.subject,
            self.measure,
            "rank = as_rank AS published",
        ]
        self.results.publish(ranked.selectExpr(*columns), batch, scope)
