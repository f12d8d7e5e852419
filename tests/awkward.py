"""Small input tables, all made up for the tests, that are as awkward as the schemas allow.

One device, one user, one post and one application each hold a third of the rows. Times lie on a
half-hour grid, give or take a second, so that ties and exact boundaries are common. Some payloads
are corrupted on purpose.
"""

import random
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from feedloom.feed.events import HOME_PAGE
from feedloom.functions.times import DAY, HOUR, WEEK, epoch_second
from tests.building import (
    MONDAY,
    app_log,
    make_change_record,
    make_feed_message,
    make_app_log,
    moment,
)

_TEXT = pa.string()
_NUMBER = pa.int64()
_TIME = pa.timestamp("us")

_DEVICES = [*(f"d{number}" for number in range(25)), "D1", "é", "😀", "￮", "", "-"]
_USERS = [*range(2, 40), 0, 10**18 - 1, "007", "", "-", "x", "-3", 10**18]
_POSTS = [*range(2, 24), 0, "", "-", " 5"]
_STATUSES = ["sent", "sent", "seen", "hired", "Seen", "deleted", None]
_EDGE_CASE_PAYLOADS = [
    None,
    "",
    "request_body",
    '{"heartbeat":1}',
    '["request_body"]',
    '{"request_body":null,"__action":"insert"}',
    '{"request_body":"dmuser=1","request_body":"dmuser=2","__action":"INSERT","user_id":3}',
    '{"__action":"ddl","sql":"insert"}',
    '{"note":"__action insert"}',
    make_app_log(""),
    make_app_log("&&"),
    make_app_log(
        "=&a==&b=c=d@@e&&device_token=a=b&dmch=/p&dmalog=-&post_id=4&atype=show&"
    ),
    make_app_log("device_token=a\tb&dmch=line\nbreak&time=2024-2-30 1:2:3.5"),
    make_app_log("device_token=d1&time=2024-03-05+08%3a00%3A00"),
    make_app_log("device_token=d1&time=2024-03-05+08:00:00%"),
]
_EXTRA_PARAMS = [
    "",
    "&platform=ios&app_ver=1.9",
    "&platform=ios&app_ver=1.10&trial=banner@arm=a",
    "&platform=android&app_ver=1.9&trial=banner@arm=b",
    "&trial=colour@arm=a&kw=Caf%C3%A9+job",
    "&kw=%20caf%C3%A9%20%20JOB",
    "&kw=100%",
    "&dmch=/list@pn=2",
    "&dmch=/list@pn=3",
]


def write_tables(output_dir: Path, num_rows: int = 1500) -> None:
    """Write all input tables. ``raw_messages`` is a directory of part files, as on a cluster."""
    generator = _RandomRowGenerator(7)
    raw_rows = generator.raw_messages(num_rows)
    (output_dir / "raw_messages.parquet").mkdir()
    for part in range(3):
        _write(
            output_dir / "raw_messages.parquet" / f"part-{part}",
            raw_rows[part::3],
            topic=_TEXT,
            partition_id=_NUMBER,
            msg_offset=_NUMBER,
            received_at=_TIME,
            msg_key=_TEXT,
            value=_TEXT,
        )
    _write(
        output_dir / "offset_commits",
        generator.with_copies(
            [generator.commit(num_rows) for _ in range(num_rows // 10)]
        ),
        group_id=_TEXT,
        topic=_TEXT,
        partition_id=_NUMBER,
        next_offset=_NUMBER,
        committed_at=_TIME,
    )
    _write(
        output_dir / "feed_archive",
        generator.with_copies(generator.archive(num_rows)),
        partition_id=_NUMBER,
        msg_offset=_NUMBER,
        published_at=_TIME,
        value=_TEXT,
    )
    _write(
        output_dir / "event_lines",
        generator.with_copies(
            [(f"file-{n % 3}", n, generator.line()) for n in range(num_rows // 10)]
        ),
        file_name=_TEXT,
        line_no=_NUMBER,
        line=_TEXT,
    )
    _write(
        output_dir / "applications",
        [
            generator.application(application_id)
            for application_id in range(num_rows // 50)
        ],
        id=_NUMBER,
        user_id=_NUMBER,
        post_id=_NUMBER,
        status=_TEXT,
        create_at=_NUMBER,
        modify_at=_NUMBER,
        note=_TEXT,
    )
    _write(
        output_dir / "job_posts",
        [generator.post(post_id) for post_id in range(num_rows // 75)],
        post_id=_NUMBER,
        employer_id=_NUMBER,
        city=_TEXT,
        category=_TEXT,
        title=_TEXT,
        hourly_wage=pa.decimal128(8, 2),
        tags=pa.list_(_TEXT),
        published_at=_TIME,
        closed_at=_TIME,
    )
    _write(
        output_dir / "erasure_requests",
        [
            (request_id, user, None)
            for request_id, user in enumerate([1, 1, 0, 7, 999, None])
        ],
        request_id=_NUMBER,
        user_id=_NUMBER,
        requested_at=_TIME,
    )


def _write(path: Path, rows: list[tuple], **types: pa.DataType) -> None:
    table = pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], pa.schema(types)
    )
    pq.write_table(table, f"{path}.parquet")


class _RandomRowGenerator(random.Random):
    def pick(self, *options):
        return self.choice(options)

    def skewed(self, hot_key, other_keys):
        return hot_key if self.random() < 1 / 3 else self.choice(other_keys)

    def with_copies(self, rows: list) -> list:
        return rows + self.sample(rows, len(rows) // 10)

    def time(self, start: int) -> int:
        day = self.pick(0, 0, 1, 1, 2, 3, 4, 6, 7, 7, 8)
        return (
            start
            + day * DAY
            + self.randrange(6) * HOUR // 2
            + self.pick(-1, 0, 0, 0, 1, 59, 60)
        )

    def who(self) -> tuple:
        return (
            self.skewed("hot", _DEVICES),
            self.skewed(1, _USERS),
            self.skewed(1, _POSTS),
        )

    def spoiled(self, payload: str) -> str:
        return (
            payload[: self.randrange(len(payload))] if self.random() < 0.04 else payload
        )

    def payload(self, received: int) -> str | None:
        event_time = received + self.pick(
            0, 0, 0, 0, -HOUR, -DAY, -DAY - 1, 600, 601, 500 * WEEK
        )
        device, user, post = self.who()
        if device in ("d1", "d2"):
            event_time += 300
        random_value = self.random()
        if random_value < 0.05:
            return self.choice(_EDGE_CASE_PAYLOADS)
        if random_value < 0.7:
            atype = self.pick("show", "click", "click", "view")
            page = self.pick(HOME_PAGE, "/a")
            log = app_log(
                device, user, post, event_time, atype, page, self.choice(_EXTRA_PARAMS)
            )
            return self.spoiled(log)
        record = make_change_record(
            self.pick(
                "insert",
                "insert",
                "INSERT",
                "update",
                "Update",
                "delete",
                "insert ",
                None,
            ),
            id=self.skewed(1, [*range(60), "3", "x", None]),
            user_id=user,
            post_id=self.pick(post, post, post, None),
            status=self.choice(_STATUSES),
            create_at=self.pick(
                event_time, event_time, event_time, str(moment(event_time)), 0, ""
            ),
            modify_at=self.pick(received, received - HOUR, None, "soon"),
            note=self.pick(None, None, None, 'say "hi"\n', "reinserted", True),
        )
        return self.spoiled(record)

    def raw_messages(self, count: int) -> list[tuple]:
        rows, offsets = [], {}
        for received in sorted(self.time(MONDAY) for _ in range(count)):
            partition = self.partition()
            offsets[partition] = offsets.get(partition, 4000) + self.pick(
                *[1] * 60, 2, 9, 70_000
            )
            is_duplicate = rows and self.random() < 0.1
            payload = self.choice(rows)[-1] if is_duplicate else self.payload(received)
            received_at = moment(received + self.pick(0, 0, 0.999999))
            key = self.skewed("hot", ["a", "B", None])
            rows.append((*partition, offsets[partition], received_at, key, payload))
        return rows

    def partition(self) -> tuple[str, int]:
        return self.skewed(
            ("app_log", 0), [("app_log", 0), ("app_log", 1), ("db_change", 0)]
        )

    def commit(self, offset_span: int) -> tuple:
        partition = self.pick(self.partition(), self.partition(), ("retired", 0))
        group_id = self.pick("feed_main", "feed_main", "other")
        if partition != ("app_log", 1):
            group_id = self.pick(group_id, group_id, "feed_shadow")
        offset = self.pick(
            0, 4096, 4000 + self.randrange(offset_span), self.randrange(10**6)
        )
        return group_id, *partition, offset, moment(MONDAY + self.randrange(9))

    def archive(self, count: int) -> list[tuple]:
        rows = []
        while len(rows) < count:
            time = self.time(
                epoch_second(datetime(2024, 2, self.pick(1, 19, 19, 19, 19)))
            )
            device, user, post = self.who()
            if self.random() < 0.08:
                device = "hot"
                time = MONDAY - HOUR + self.randrange(-40, 40)
            reported_time = self.pick(
                *[time] * 12, moment(time), 0, 1, 9_999_999_999, "-", MONDAY
            )
            label = self.pick(*["click"] * 6, "apply", "apply", "Click")
            payloads = [
                self.spoiled(
                    make_feed_message(device, user, post, label, reported_time)
                )
            ]
            if len(rows) > 10 and self.random() < 0.03:
                start = self.randrange(len(rows) - 10)
                payloads = self.pick(
                    [None], [row[-1] for row in rows[start : start + 8]]
                )
            for payload in payloads:
                rows.append(
                    (len(rows) % 2, len(rows) // 2, moment(time + 0.5), payload)
                )
        return rows

    def line(self) -> str:
        num_fields = self.pick(6, 6, 6, 6, 0, 3, 7)
        fields = [
            self.pick(*"abcdefghij", "-", "", '"', "深\\") for _ in range(num_fields)
        ]
        return "\t".join(fields) + self.pick("\t", "\t", "", "\t\t")

    def application(self, application_id: int) -> tuple:
        created = self.time(epoch_second(datetime(2024, self.pick(1, 2, 2), 19)))
        user = self.pick(1, 1, 2, None)
        post = self.pick(1, 1, 2, 3, 99, None)
        status = self.choice(_STATUSES)
        modified = self.pick(created, MONDAY + WEEK, None)
        return (
            application_id,
            user,
            post,
            status,
            self.pick(created, created, None),
            modified,
            None,
        )

    def post(self, post_id: int) -> tuple:
        return (
            post_id,
            self.pick(1, 1, 2, None),
            self.pick("avm", "avm", "AVM", "dov", None),
            self.pick("events", "retail", "survey", "Survey", None),
            self.pick("helper 晚班", None),
            self.pick(Decimal("12.50"), Decimal(30), Decimal(0), None),
            self.pick(["weekend"], ["remote", "remote", None], [], None),
            self.pick(moment(MONDAY - WEEK), moment(MONDAY + DAY), None),
            self.pick(moment(MONDAY), moment(MONDAY + WEEK), None, None),
        )
