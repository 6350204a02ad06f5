"""Batch reports on attacks in the login history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    struct,
    when,
)

from tillstream.operators.graph import connected_components
from tillstream.operators.joins import null_safe_join
from tillstream.operators.ordered import (
    EVENT_ORDER,
    first_after,
    order_rows,
    last_before,
)
from tillstream.plans.logins.rules import FAIL_COUNT, FAIL_SECONDS, HAS_ADDRESS, IS_FAIL
from tillstream.sources.tables import load
from tillstream.workspace import materialize


def login_fail_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each user's consecutive failures less than two seconds apart into incidents."""
    follows_fail = (
        f"previous.failed AND event_time < previous.event_time + {FAIL_SECONDS}"
    )
    start_seq = expr(f"IF({follows_fail}, NULL, seq)")
    logins = (
        order_rows(
            _load_logins(spark, data_dir).withColumn("failed", expr(IS_FAIL)),
            ["user_id"],
        )
        .add(previous=last_before(struct("failed", "event_time")))
        .add(opened_by=last_before(start_seq))
        .rows
    )
    return (
        logins.filter("failed")
        .groupBy("user_id", coalesce(start_seq, "opened_by").alias("first_seq"))
        .agg(
            F.min("event_time").alias("first_fail_time"),
            F.max("event_time").alias("last_fail_time"),
            count("*").alias("fails"),
            count_distinct("ip").alias("addresses"),
        )
        .filter(col("fails") >= FAIL_COUNT)
    )


def login_takeover_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful logins right after consecutive failures, which suggest a guessed password.

    `new_ip` indicates whether this is the user's first successful login from that IP.
    """
    logins = _load_logins(spark, data_dir)
    non_fail_event = when(~expr(IS_FAIL), struct("event_type", "ip", *EVENT_ORDER))
    takeovers = (
        order_rows(logins, ["user_id"])
        .add(ending=first_after(non_fail_event))
        .rows.filter(f"{IS_FAIL} AND ending.event_type = 'success'")
        .groupBy(
            "user_id",
            col("ending.seq").alias("success_seq"),
            col("ending.event_time").alias("success_time"),
            col("ending.ip").alias("ip"),
        )
        .agg(count("*").alias("fails"), F.max("event_time").alias("last_fail_time"))
        .filter(
            f"fails >= {FAIL_COUNT} AND success_time < last_fail_time + {FAIL_SECONDS}"
        )
        .drop("last_fail_time")
    )
    first_successes = (
        logins.filter("event_type = 'success' AND ip IS NOT NULL")
        .groupBy("user_id", "ip")
        .agg(F.min(struct(*EVENT_ORDER)).alias("first_success"))
    )
    return null_safe_join(
        takeovers, first_successes, ["user_id", "ip"], "left"
    ).selectExpr(*takeovers.columns, "first_success.seq = success_seq AS new_ip")


def login_fail_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components (rings) of users linked by failed logins from shared IPs.

    Returns one row per user with the ring's id (its smallest user id), user count and IP count.
    """
    failures = (
        load(spark, data_dir, "login_log", "user_id")
        .filter(IS_FAIL)
        .filter(HAS_ADDRESS)
    )
    user_ips = materialize(failures.select("user_id", "ip").distinct(), "fail-links")
    # Linking each IP's users to one representative gives the same components as linking all pairs.
    representatives = user_ips.groupBy("ip").agg(F.min("user_id").alias("host"))
    edges = null_safe_join(user_ips, representatives, ["ip"]).selectExpr(
        "user_id AS a", "host AS b"
    )
    labelled = user_ips.join(
        connected_components(edges).toDF("user_id", "component"), "user_id", "left"
    ).withColumn("component", coalesce("component", "user_id"))
    members = labelled.select("user_id", "component").distinct()
    rings = labelled.groupBy("component").agg(
        F.min("user_id").alias("ring_id"),
        count_distinct("user_id").alias("ring_users"),
        count_distinct("ip").alias("ring_addresses"),
    )
    return null_safe_join(members, rings, ["component"]).drop("component")


def _load_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "login_log", "user_id", "event_time")
