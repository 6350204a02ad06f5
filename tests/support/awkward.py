"""Synthetic edge-case logs for a small online shop.

Timestamps cluster around midnight, window boundaries and rule thresholds, some predate 1970, and
rows arrive out of order. One hot key accounts for a third of each log, records are duplicated, and
every field is sometimes null, empty or misspelt. Some text lines are deliberately malformed.
"""

import random
from datetime import UTC, datetime, timedelta, timezone
from itertools import count

from tillstream.functions.text import MONTHS
from tillstream.sources.parsing import FEED_FIELDS
from tillstream.sources.tables import LOG_FIELDS

MIDNIGHT = 1740787200
EDGE_CASE_TIMESTAMPS = [
    *(
        MIDNIGHT + offset
        for offset in (-86400 * 8, -3600, -900, 0, 0, 900, 1800, 3600, 86400)
    ),
    -3600,
    0,
]
FEED_TO_LOG_FIELDS = dict(zip(FEED_FIELDS, LOG_FIELDS))
ROW_COUNTS = {"user_behavior": 1500, "ad_click_log": 1500, "marketing_log": 300}


class EdgeCaseDataGenerator:
    """Generate rows for every table from a single random seed."""

    def __init__(self, seed: int):
        self._random = random.Random(seed)

    def tables(self) -> dict[str, list[dict]]:
        logs = {log: self._log(log) for log in LOG_FIELDS}
        return {
            **logs,
            "feed_lines": self._feed_lines(),
            "behavior_topic": self._messages(),
            "access_log": self._access_lines(),
            "ad_user_labels": [
                {"user_id": self._id(30), "is_fraud": self._pick(0, 0, 1, None)}
                for _ in range(40)
            ],
        }

    def _pick(self, *values):
        return self._random.choice(values)

    def _id(self, range_size: int) -> int:
        if self._random.random() < 1 / 3:
            return 7
        return self._pick(1, 1, 1, -1, 2**40) * self._random.randrange(range_size)

    def _time(self, max_jitter: int = 8) -> int:
        return self._pick(*EDGE_CASE_TIMESTAMPS) + self._random.randint(
            -max_jitter, max_jitter
        )

    def _transaction(self) -> str:
        return self._pick("", "TX7", *[f"tx{self._id(25)}"] * 8)

    def _record(self, log: str) -> list:
        pick = self._pick
        if log == "user_behavior":
            behavior = pick("pv", "pv", "pv", "cart", "fav", "buy", "buy", "PV", "")
            return [
                self._id(12),
                self._id(8),
                pick(1, 2, 3, -4),
                behavior,
                self._time(2),
            ]
        if log == "ad_click_log":
            location = [pick("north", "North", "", "雾岚泽"), pick("a town", "")]
            if self._random.random() < 0.5:
                return [7, 7, *location, MIDNIGHT + self._random.randint(-40, 20)]
            return [self._id(12), self._id(3), *location, self._time(2)]
        if log == "login_log":
            ip = pick(
                "",
                "unknown",
                "10.0.0.1",
                *[f"10.1.0.{self._random.randrange(250)}"] * 2,
            )
            event_type = pick(*["fail"] * 9, "success", "success", "FAIL")
            return [self._id(5), ip, event_type, self._time()]
        if log == "order_log":
            event_type = pick("create", "create", "pay", "pay", "refund", "PAY")
            return [
                self._id(70),
                event_type,
                self._transaction(),
                self._time(pick(1, 1, 9)),
            ]
        if log == "receipt_log":
            return [self._transaction(), pick("card", "wallet", ""), self._time(14)]
        behavior = pick(
            "CLICK", "CLICK", "DOWNLOAD", "INSTALL", "UNINSTALL", "uninstall"
        )
        time_ms = self._time(1) * 1000 + pick(-1, 0, 0, 1)
        return [
            pick("", f"device-{self._id(4)}"),
            behavior,
            pick("store", "chat", ""),
            time_ms,
        ]

    def _records(self, log: str) -> list[list]:
        records = []
        for _ in range(ROW_COUNTS.get(log, 700)):
            if records and self._random.random() < 0.08:
                records.append(self._pick(*records))
            else:
                records.append(
                    [self._pick(None, *[value] * 40) for value in self._record(log)]
                )
        return records

    def _positions(self):
        return (3 * i + self._random.randrange(3) for i in count())

    def _arrival(self, row_index: int, row_count: int) -> datetime:
        """Space arrivals evenly from a day before `MIDNIGHT`, with a two-hour outage after it."""
        hours = 45 * row_index / row_count
        seconds = 3600 * (hours if hours < 30 else hours + 2)
        return datetime.fromtimestamp(MIDNIGHT - 86400 + seconds + 0.25, UTC)

    def _log(self, log: str) -> list[dict]:
        records = self._records(log)
        return [
            {
                "seq": seq,
                **dict(zip(LOG_FIELDS[log], record)),
                "arrived_at": self._arrival(row_index, len(records)),
            }
            for row_index, (seq, record) in enumerate(zip(self._positions(), records))
        ]

    def _line(self, record: list) -> str:
        line = ",".join("" if value is None else str(value) for value in record)
        corrupted_lines = (
            "",
            f"\ufeff{line}",
            f"{line}\xa0",
            f"{line}\x7f",
            f"{line}\r",
            f"{line}.0",
            f"{line},extra,",
            f"{line.rpartition(',')[0]},{'9' * 19}",
            line.rpartition(",")[0],
            line.replace(",", ";"),
            line.replace(",", " \t, "),
            ",+0".join(line.rsplit(",", 1)),
        )
        return self._pick(*corrupted_lines) if self._random.random() < 0.1 else line

    def _feed_lines(self) -> list[dict]:
        lines = [
            (feed, self._line(record))
            for feed, log in FEED_TO_LOG_FIELDS.items()
            for record in self._records(log)
        ]
        lines += [("Login", "1,10.0.0.1,fail,5"), ("", "")]
        self._random.shuffle(lines)
        return [
            {"seq": seq, "feed": feed, "file_name": f"{feed}.csv", "line": line}
            for seq, (feed, line) in zip(self._positions(), lines)
        ]

    def _messages(self) -> list[dict]:
        records = self._records("user_behavior")
        messages = [
            {
                "shard": self._pick(0, 0, 1, 2),
                "msg_offset": offset,
                "payload": self._pick(None, *[self._line(record)] * 50),
                "arrived_at": self._arrival(row_index, len(records)),
            }
            for row_index, (offset, record) in enumerate(
                zip(self._positions(), records)
            )
        ]
        return messages + self._random.sample(messages, 100)

    def _access_line(self, epoch_seconds: int) -> str:
        tz = timezone(timedelta(minutes=self._pick(0, 480, -210, 1080)))
        local_time = datetime.fromtimestamp(epoch_seconds, tz)
        timestamp = local_time.strftime(
            f"%d/{MONTHS[local_time.month - 1]}/%Y:%H:%M:%S %z"
        )
        paths = (
            "/",
            "/?a=/b",
            "/é",
            "/\U0001f600",
            "/\uff5e",
            "*",
            f"/item/{self._id(9)}?x",
        )
        referrer = self._pick(
            "-", "https://else.example/", *["https://shop.example{}"] * 3
        )
        line = (
            f'10.0.0.{self._id(5) % 256} - - [{timestamp}] "GET {self._pick(*paths)} HTTP/1.1" '
            f"{self._pick(200, 200, 404, 599, 600, '20x')} {self._pick(12, '-', 10**11, 10**12)} "
            f'"shop.example" "{referrer.format(self._pick(*paths))}" - "agent" "-" host 200 0 0'
        )
        corrupted_lines = (
            "",
            line[:60],
            line.replace(" ", "  ", 1),
            line.replace(timestamp[:6], "30/Feb"),
            line.replace(timestamp[:6], timestamp[:6].upper()),
            line.replace(timestamp[-5:], "+1801"),
            line.replace(timestamp[11:14], ":24", 1),
        )
        return self._pick(*corrupted_lines) if self._random.random() < 0.08 else line

    def _access_lines(self) -> list[dict]:
        delays = (0, 0, 0, 0, 1, 2, 6, 59, 61, 63, 66, 300, 700)
        return [
            {
                "seq": seq,
                "line": self._access_line(MIDNIGHT - 750 + seq - self._pick(*delays)),
            }
            for seq, _ in zip(self._positions(), range(500))
        ]
