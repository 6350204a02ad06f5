"""Detection rules for failed logins. A user's attempts are ordered by `event_time`, then `seq`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    format_string,
    get,
    isnull,
    lit,
    min_by,
    sequence,
    struct,
    transform,
    when,
)

from tillstream.functions.columns import alias_columns
from tillstream.functions.time import saturating_add
from tillstream.operators.ordered import first_after, order_rows, last_before
from tillstream.operators.patterns import Pattern
from tillstream.operators.stepping import Recurrence, with_previous_state

FAIL_SECONDS = 2
FAIL_COUNT = 2

# How far out of order the login log is expected to be.
DISORDER_SECONDS = 5

# Downstream consumers depend on the exact wording of these warnings.
PAIR_MESSAGE = "login fail in {seconds} seconds."
GROUP_MESSAGE = "login fail in {seconds} seconds for {fails} times"
PATTERN_MESSAGE = "login fail"

IS_FAIL = "event_type <=> 'fail'"
HAS_ADDRESS = "ip NOT IN ('', 'unknown')"


def build_consecutive_fail_pattern(within: int = FAIL_SECONDS) -> Pattern:
    """Build a pattern for two consecutive failures by a user, less than `within` seconds apart."""
    return Pattern(
        ("user_id",), first=IS_FAIL, then=IS_FAIL, within=within, strict=True
    )


def fail_pairs(match_attempts: DataFrame) -> DataFrame:
    """Return the failure pairs from completed matches of `build_consecutive_fail_pattern`."""
    return match_attempts.filter("then_seq IS NOT NULL").selectExpr(
        "user_id",
        "first_seq",
        "then_seq AS last_seq",
        "first_time AS first_fail_time",
        "then_time AS last_fail_time",
    )


def fail_groups(
    logins: DataFrame, min_fails: int = FAIL_COUNT, span: int = FAIL_SECONDS
) -> DataFrame:
    """Return a warning for each group of at least `min_fails` failures.

    A failure starts a group if none is open, and failures up to `span` seconds later belong to it.
    Any non-failure event in that window discards the group. Each group's start depends on where
    the previous one ended, so failures are counted per second and the age of the open group is
    carried forward as state.
    """
    time = col("event_time")
    is_fail = expr(IS_FAIL)
    neighbours = {
        "run_end": first_after(when(~is_fail, time)),
        "previous": last_before(struct(when(is_fail, time).alias("fail_time"))),
        "next_time": first_after(time),
    }
    prev_time = col("previous.fail_time")
    gap = when(prev_time >= saturating_add(time, -span), time - prev_time).otherwise(
        span + 1
    )
    is_isolated = (gap > span) & coalesce(
        col("next_time") > saturating_add(time, span), lit(True)
    )

    def advance_age(age: Column) -> Column:
        return when(age + col("pause") <= span, age + col("pause")).otherwise(0)

    # A run is the consecutive failures before a non-failure event. Those in the same second as
    # that event are always discarded, and filtering them out leaves each second in a single run.
    fails_per_second = (
        order_rows(logins, ["user_id"])
        .add(**neighbours)
        .rows.filter(is_fail & ~col("run_end").eqNullSafe(time))
        .filter(~is_isolated | lit(min_fails < 2))
        .groupBy("user_id", "run_end", "event_time")
        .agg(*alias_columns(fails=count("*"), first_seq=F.min("seq"), pause=F.max(gap)))
        .withColumn("step", transform(sequence(lit(0), lit(span)), advance_age))
    )
    # Each step is a state transition table: an array of new ages, indexed by previous age.
    age_recurrence = Recurrence(
        apply=lambda step, age: get(step, age.cast("int")),
        chain=lambda first, second: transform(
            first, lambda age: get(second, age.cast("int"))
        ),
    )
    message = format_string(GROUP_MESSAGE.format(seconds=span, fails="%d"), "fails")
    return (
        with_previous_state(fails_per_second, ["user_id"], age_recurrence)
        .withColumn("first_fail_time", time - advance_age(col("state")))
        .filter(
            isnull("run_end")
            | (col("run_end") > saturating_add("first_fail_time", span))
        )
        .groupBy("user_id", "first_fail_time")
        .agg(
            min_by("first_seq", "event_time").alias("first_seq"),
            F.max("event_time").alias("last_fail_time"),
            F.sum("fails").alias("fails"),
        )
        .filter(col("fails") >= min_fails)
        .select(
            "user_id",
            "first_seq",
            "first_fail_time",
            "last_fail_time",
            "fails",
            message.alias("message"),
        )
    )
