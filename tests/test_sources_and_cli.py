"""Tests for text file sources, topics and the CLI. Hosts and log lines are synthetic."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.compare import collect_sorted_rows
from tests.support.tables import make_log_line
from tillstream import cli, read_table
from tillstream.plans.ingest.jobs import collect_text_files
from tillstream.plans.web.jobs import rank_hot_urls
from tillstream.sinks.tables import AppendLog, SnapshotTable
from tillstream.sources.topics import (
    KafkaTopic,
    Subscription,
    parse_kafka_records,
    open_topic,
)


def test_lines_are_numbered_by_file_arrival_and_position(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    orders = [f"line {i}" for i in range(900)]
    files = {
        "order-2.csv": "\n".join(orders),
        "login-1 +%.csv": "\ufeff\ufeff\né\r\r\n x\r \n",
    }
    for mtime, (name, text) in enumerate(files.items(), start=1):
        (input_dir / name).write_bytes(text.encode())
        os.utime(input_dir / name, (mtime, mtime))
    collect_text_files(session, str(input_dir), str(tmp_path / "output"))
    (input_dir / "feed=order").mkdir()
    (input_dir / "feed=order" / "late.csv").write_text("last\n")

    lines_df = collect_text_files(session, str(input_dir), str(tmp_path / "output"))
    logins = ["\ufeff", "é\r", " x\r "]
    assert collect_sorted_rows(lines_df) == [
        *((i, i, i, "order", "order-2.csv", line) for i, line in enumerate(orders, 1)),
        *(
            (900 + i, i, i, "login", "login-1 +%.csv", line)
            for i, line in enumerate(logins, 1)
        ),
        (904, 901, 1, "order", "late.csv", "last"),
    ]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
@pytest.mark.parametrize(
    "unwritten", [AppendLog, SnapshotTable], ids=["lines", "totals"]
)
def test_empty_and_duplicate_lines_are_preserved_across_restarts(
    spark, tmp_path, monkeypatch, unwritten, broadcast_limit
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def run_ingest():
        return collect_sorted_rows(
            collect_text_files(session, str(input_dir), str(tmp_path / "output"))
        )

    def fail_write(*_):
        raise OSError("stopped")

    assert run_ingest() == []
    (input_dir / "login-1.csv").touch()
    for name, text in (("order-1.csv", "a\n\na\n"), ("order-2.csv", "a\n")):
        (input_dir / name).write_text(text)
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(unwritten, "write", fail_write)
            run_ingest()
        rows = run_ingest()
    assert rows == [
        (1, 1, 1, "order", "order-1.csv", "a"),
        (2, 2, 2, "order", "order-1.csv", ""),
        (3, 3, 3, "order", "order-1.csv", "a"),
        (4, 4, 1, "order", "order-2.csv", "a"),
    ]


def test_cli_runs_job_directly_on_text_file_directory(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "login-1.csv").write_text("1,7,1,pv,0\n")
    for name, views in (("behavior-1.csv", 2), ("more.csv", 4)):
        (input_dir / name).write_text("1,7,1,pv,0\r\n2,7,1,pv,1\n")
        cli.main(
            f"count-page-views --source {input_dir} --output {tmp_path}/out".split()
        )
        assert collect_sorted_rows(read_table(spark, f"{tmp_path}/out/page_views")) == [
            (3600, views)
        ]


def test_rank_hot_urls_accepts_plain_text_access_log(spark, tmp_path):
    (tmp_path / "access.log").write_text(f"{make_log_line(0)}\n{make_log_line(1)}\n")
    rankings_df = rank_hot_urls(
        spark, str(tmp_path / "access.log"), str(tmp_path / "out")
    )
    assert collect_sorted_rows(rankings_df) == [
        (end, 1, '"-"', 2) for end in range(5, 601, 5)
    ]


def test_csv_to_topic_to_ranking_end_to_end(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    (tmp_path / "views.csv").write_text(
        "1,7,1,pv,0\n2,7,1,pv,1\n2,8,1,pv,2\n2,8,1,buy,3"
    )
    for command in (
        "collect-text-files --source {0}/views.csv --feed behavior --output {0}/collected",
        "publish-behavior --source {0}/collected/lines --topic {0}/topic --output {0}/producer",
        "rank-hot-items --topic {0}/topic --output {0}/hot --size 1 --files-per-batch 5",
        "read-table --path {0}/hot/rankings --save {0}/export",
    ):
        cli.main(command.format(tmp_path).split())
    exported_df = spark.read.parquet(f"{tmp_path}/export")
    assert collect_sorted_rows(exported_df) == [
        (end, 1, 7, 2) for end in range(300, 3601, 300)
    ]


def test_every_command_prints_help(capsys):
    parser = cli.build_parser()
    for command in [[], *([name] for name in cli.discover_commands())]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*command, "--help"])
        assert "usage: tillstream" in capsys.readouterr().out


def test_kafka_url_is_parsed_into_connector_options():
    topic = open_topic("kafka://a.example:9092,b.example:9092/views")
    assert topic == KafkaTopic("a.example:9092,b.example:9092", "views")
    assert topic.consumer_options(
        Subscription("hot_items", "unused", from_latest=True)
    ) == {
        "kafka.bootstrap.servers": "a.example:9092,b.example:9092",
        "subscribe": "views",
        "kafka.group.id": "hot_items",
        "startingOffsets": "latest",
    }
    assert topic.producer_options()["kafka.acks"] == "all"


def test_kafka_records_are_parsed_into_messages(spark):
    records = spark.sql(
        "SELECT encode('é', 'UTF-8') AS value, 3 AS partition, 9L AS offset, now() AS timestamp"
    )
    assert collect_sorted_rows(
        parse_kafka_records(records), "shard", "msg_offset", "payload"
    ) == [(3, 9, "é")]
