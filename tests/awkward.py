"""A small shop dataset covering the edge cases that the table schemas allow.

All data is synthetic, including the corrupt payloads and metrics pages. It is deliberately skewed:
one visitor, session, exporter and product each account for a third of their table, as do the
duplicates of one message.
"""

import random
from datetime import UTC, datetime, timedelta

from cartwake.model import ACTIONS, TOPICS
from cartwake.operators.sessions import FUNNEL_STAGES, SHOPPING_SCRIPT
from tests.rows import make_action, item, make_message, make_payload

_START_TIMES = [
    datetime(2025, 11, 1, 11, 50, tzinfo=UTC),
    datetime(2025, 11, 1, 23, 30, tzinfo=UTC),
    datetime(2025, 11, 2, 18, 0, tzinfo=UTC),
    datetime(2025, 11, 3, 9, 0, tzinfo=UTC),
]
_TOPICS = [
    *TOPICS,
    "added_to_cart",
    "product_searched",
    "product_clicked",
    "Page_Loaded",
    "a/b =c",
]
_ACTIONS = [*ACTIONS, *ACTIONS, None, "", "Click", " click"]
_TEXTS = [
    None,
    "",
    " search",
    "Tent  Peg search",
    "tent\tpeg",
    "ÉCRU search search",
    'a"\\\n😀',
]
_URLS = [
    None,
    "",
    "?src=x",
    "#top",
    "https://shop.example/",
    item(""),
    item("é/photos?x=/item/z"),
]
_CORRUPT_PAYLOADS = [
    None,
    b"",
    b"{}",
    b"[{}]",
    b'"{}"',
    b'{"url": "cut',
    b"{} {}",
    b'{"value": "\xff"}',
]
_PAYLOAD_VARIANTS = [
    b'{"shopping_timestamp": 1762106700, "action_type": 7, "value": {"b": [1, null], "a": true}}',
    b'{"action_type": "search", "action_type": null, "shopping_timestamp": "2025-11-02T18:05:00"}',
    b'{"shopping_timestamp": "2025-11-02T20:05:00.5+02:00", "Url": [], "url": "/item/p1", "n":1.5}',
    b'{"shopping_timestamp": "soon", "action_type": "click"}',
]
_PAGE_LINES = [
    "# TYPE events_total counter",
    "",
    "stray words here",
    "memory_bytes 3.2e+07",
    'events_total{topic="gone"} NaN',
    'events_total{topic="gone"} +Inf',
    'events_total{subtopic="x"} 4',
    'info{note="topic=\\"no\\"",topic="yes"} -Inf',
]


def generate_tables(seed: int = 0) -> dict[str, list[dict]]:
    generator = _ShopDataGenerator(seed)
    messages = generator.messages()
    return {
        "topic_messages": messages
        + generator.sample(messages, 40)
        + [messages[0]] * 600,
        "shopper_actions": generator.with_repeats(generator.actions()),
        "send_receipts": generator.with_repeats(generator.receipts(messages)),
        "offset_commits": generator.with_repeats(generator.commits(messages)),
        "exporter_requests": generator.with_repeats(generator.requests()),
        "metric_scrapes": generator.with_repeats(generator.scrapes()),
        "count_documents": generator.documents(),
    }


class _ShopDataGenerator(random.Random):
    def time(self) -> datetime:
        """Return a random timestamp, biased towards ties and values at or near minute boundaries."""
        minutes = self.choice(
            [0, 0, 0, 1, 5, 5, 10, 24, 25, 30, 35, 60, self.randrange(70)]
        )
        micros = self.choice([0, 0, 0, 1, -1, 30_000_000, self.randrange(60_000_000)])
        return self.choice(_START_TIMES) + timedelta(
            minutes=minutes, microseconds=micros
        )

    def skewed(self, prefix: str, cardinality: int) -> str:
        return f"{prefix}{0 if self.random() < 1 / 3 else self.randrange(cardinality)}"

    def url(self) -> str | None:
        return self.choice(_URLS) if self.random() < 0.2 else item(self.skewed("p", 30))

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 10)
        return self.sample(rows, len(rows))

    def messages(self) -> list[dict]:
        records = []
        for _ in range(1100):
            event_time = self.time()
            fields = (
                self.choice(_ACTIONS),
                self.choice(_TEXTS[:3]),
                self.choice(_TEXTS),
                self.url(),
            )
            is_edge_case = records and self.random() < 0.06
            value = (
                self.choice(_CORRUPT_PAYLOADS + _PAYLOAD_VARIANTS)
                if is_edge_case
                else make_payload(event_time, *fields)
            )
            visitor = self.skewed("visitor", 40) if self.random() < 0.9 else None
            delay = timedelta(seconds=self.choice([0, 0, 0, 1, 15, 300, -90, 90_000]))
            record = self.choice(_TOPICS), value, visitor, event_time + delay
            records += [record] * self.choice([1] * 20 + [2])

        rows, offsets = [], {}
        for topic, value, visitor, arrival_time in records:
            partition = self.randrange(2)
            last_offset = offsets.get(
                (topic, partition), self.choice([-1, 2**20 - 9, 2**40])
            )
            offset = offsets[topic, partition] = last_offset + self.choice(
                [1] * 30 + [2, 64, 2**21]
            )
            rows.append(
                make_message(value, topic, visitor, offset, partition, arrival_time)
            )
        return rows

    def actions(self) -> list[dict]:
        sessions = [self.choices(_TOPICS, k=self.randrange(1, 16)) for _ in range(90)]
        sessions += [
            SHOPPING_SCRIPT,
            SHOPPING_SCRIPT[:7],
            (*SHOPPING_SCRIPT, "page_loaded"),
        ]
        # The crawler session has many events between funnel stages and only checks out at the end.
        filler_topics = [
            "product_clicked",
            "added_to_cart",
            "product_availability",
            "Page_Loaded",
        ]
        crawler_segments = [
            [*self.choices(filler_topics, k=60), stage] for stage in FUNNEL_STAGES
        ]
        sessions.append(sum(crawler_segments, []))
        return [
            make_action(
                session_id,
                position // 2 * 3,
                topic,
                visitor_id=self.choice([None, 0, session_id, session_id]),
                acted_at=(
                    self.time() if session_id % 9 and self.random() < 0.9 else None
                ),
                action_type=self.choice(_ACTIONS),
                value=self.choice(_TEXTS),
                url=self.url(),
                page_title=self.choice(_TEXTS),
            )
            for session_id, session_topics in enumerate(sessions)
            for position, topic in enumerate(session_topics)
        ]

    def receipts(self, messages: list[dict]) -> list[dict]:
        return [
            {
                "send_id": send_id,
                "publisher": self.choice([None, "web", "app"]),
                "topic": message["topic"],
                "sent_at": self.time(),
                "elapsed_ms": self.choice([None, None, 3, 900]),
                "retries": self.choice([0, 0, 5]),
                "error_text": self.choice([None, None, None, "", "timed out"]),
                "msg_partition": self.choice([None, *[message["msg_partition"]] * 6]),
                "msg_offset": self.choice(
                    [None, message["msg_offset"], message["msg_offset"] + 1]
                ),
            }
            for send_id, message in enumerate(self.choices(messages, k=300))
        ]

    def commits(self, messages: list[dict]) -> list[dict]:
        return [
            {
                "commit_id": commit_id,
                "group_name": self.choice(
                    ["event_log", "event_log", "archiver", "audit"]
                ),
                "topic": message["topic"],
                "msg_partition": message["msg_partition"],
                "next_offset": self.choice(
                    [None, 0, 2**50, *[message["msg_offset"] + 1] * 5]
                ),
                "committed_at": self.choice(_START_TIMES),
            }
            for commit_id, message in enumerate(
                self.choices(messages, k=90) + [messages[0]] * 60
            )
        ]

    def requests(self) -> list[dict]:
        topics = ["page_loaded", "page_loaded", "", "a/b", 'q"\\\n', "É "]
        paths = [None, "/", "/metrics", "/metrics/", "/metricsx", "/Process_Event/x"]
        return [
            {
                "request_id": request_id,
                "exporter": self.skewed("exporter:800", 30),
                "started_at": self.choice(_START_TIMES[:2]),
                "received_at": self.time(),
                "http_method": self.choice(
                    ["GET", "GET", "GET", "HEAD", "get", "POST", None]
                ),
                "url_path": self.choice(
                    paths + [f"/process_event/{topic}" for topic in topics]
                ),
            }
            for request_id in range(400)
        ]

    def scrapes(self) -> list[dict]:
        def generate_body() -> str:
            labels = self.choices(
                ['topic="a"', 'topic="b\\\\n\\n\\"},"', 'at="x",topic=""'], k=3
            )
            counters = [
                f"events_total{{{text}}} {self.randrange(20)}.5" for text in labels
            ]
            return "\n".join(self.sample(_PAGE_LINES, 3) + counters) + self.choice(
                ["\n", "\n", ""]
            )

        return [
            {
                "scrape_id": scrape_id,
                "exporter": self.skewed("exporter:800", 12),
                "scraped_at": self.time(),
                "http_status": self.choice([200, 200, 200, 503, None]),
                "body": generate_body() if self.random() < 0.9 else None,
            }
            for scrape_id in range(300)
        ]

    def documents(self) -> list[dict]:
        def generate_window() -> dict:
            start = self.time().replace(second=0, microsecond=0)
            end = start + timedelta(minutes=1)
            start, end = self.choice([(start, end)] * 8 + [(None, end), (start, None)])
            return {"start_time": start, "end_time": end}

        return [
            {
                "doc_id": self.randbytes(12).hex(),
                "time_window": generate_window(),
                "action_type": self.choice(_ACTIONS),
                "event_count": self.randrange(1, 4),
            }
            for _ in range(200)
        ]
