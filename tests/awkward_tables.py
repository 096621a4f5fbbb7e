"""Generate small random test tables with frequent nulls, ties, duplicates and malformed payloads."""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from siltworks.plans.warehouse.scans import PRODUCT_HEADER

ARRIVAL_DATES = [
    date(2024, 1, 24),
    date(2024, 1, 31),
    date(2024, 2, 1),
    date(2024, 2, 8),
    date(2024, 2, 16),
]
NAMES = ["a", "a ", " a", "A", "", "é", "🎁", "�", 'x,"y"', "1", "null", "hp", "hp "]
CATEGORIES = [
    "Toys",
    "Toys ",
    "toys",
    "Toys\t",
    "Clothng",
    " Clothng",
    "Books",
    "Electonics",
    "Bóoks",
    "",
    " ",
]
MALFORMED_JSON = [None, "", "[]", "null", "7", '{"id": 1', "{} {}", "{}", "<html>"]
INVALID_VALUES = [None, "", "7", 7, 7.5, True, [], {}, [None], 2**31, "x" * 101]


class EdgeCaseTableGenerator:
    """Generates rows with one method per input table. Output is deterministic for a given seed."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, *choices):
        return self.random.choice(choices)

    def some(self, factory, max_size=3) -> list:
        return [factory() for _ in range(self.random.randint(0, max_size))]

    def instant(self) -> str:
        timestamp = self.pick(
            datetime(2024, 1, 24, 22),
            datetime(2024, 1, 31, 22),
            datetime(2024, 2, 4, 23),
        )
        timestamp += timedelta(
            minutes=15 * self.random.randrange(16), microseconds=self.pick(0, 0, 0, 1)
        )
        return timestamp.isoformat() + self.pick("Z", "Z", "-03:00")

    def spoil(self, value, rate: float):
        """Recursively corrupt a payload, dropping keys and injecting invalid values with probability `rate`."""
        if self.random.random() < rate:
            return self.pick(*INVALID_VALUES)
        if isinstance(value, dict):
            return {
                key: self.spoil(item, rate)
                for key, item in value.items()
                if self.random.random() >= rate
            }
        return (
            [self.spoil(item, rate) for item in value]
            if isinstance(value, list)
            else value
        )

    def payload(self, value: dict, error_rate: float = 0.03) -> str | None:
        if self.random.random() < 0.05:
            return self.pick(*MALFORMED_JSON)
        return json.dumps(
            self.spoil(value, error_rate),
            indent=self.pick(None, 1),
            ensure_ascii=self.pick(True, False),
        )

    def status(self) -> int | None:
        return self.pick(200, 200, 200, 200, 404, None)

    def shop_transactions(self):
        dates = [
            None,
            "2024-1-5",
            "2024-01-31",
            "2024-01-31 23:00-03:00",
            "2024-02-01T00:00Z",
            "2024-02-20",
            "1400-01-01",
        ]
        prices = [
            None,
            *map(Decimal, ["0", "-1.50", "0.50", "5.00", "5.00", "5.00", "50.00"]),
        ]
        for n in range(900):
            ids = self.pick(None, -1, *range(12)), self.pick(None, *range(4))
            quantity = self.pick(None, -1, 0, 1, 1, 1, 2)
            yield n - 5, *ids, self.pick(*dates), quantity, self.pick(
                *prices
            ), self.pick(*ARRIVAL_DATES)

    def shop_products(self):
        rows = [
            (
                self.pick(None, *range(10)),
                self.pick(None, "l\r\nb", *NAMES),
                self.pick(None, *CATEGORIES),
            )
            for _ in range(25)
        ]
        return rows + rows[:4]

    def api_pages(self):
        def make_entry():
            return {"name": self.pick(*NAMES), "url": f"u{self.random.randrange(70)}"}

        for n in range(70):
            next_page = self.pick(None, "", 0.0, "0", "false", "[]", *["more"] * 9)
            body = {"next": next_page, "results": self.some(make_entry, 12)}
            yield -n, self.pick(*NAMES[:8]), self.pick(
                0, 0, 50, 100, 200
            ), self.status(), self.payload(body)

    def api_entities(self):
        def make_ref(key, **fields):
            return {
                key: {"name": self.pick(*NAMES)},
                **{name: self.pick(*values) for name, values in fields.items()},
            }

        def make_move_detail():
            refs = {
                key: {"name": self.pick(None, "", "egg", "egg ")}
                for key in ("move_learn_method", "version_group")
            }
            return {**refs, "level_learned_at": self.pick(None, 1)}

        for n in range(220):
            body = {
                "id": self.pick(-1, 0, 2**63 - 1, *range(1, 50)),
                "name": self.pick(*NAMES),
                "height": self.pick(None, 1),
                "species": {"url": self.pick(None, *NAMES)},
                "types": self.some(lambda: make_ref("type", slot=[None, 1, 2])),
                "abilities": self.some(
                    lambda: make_ref("ability", slot=[None, 1], is_hidden=[True, False])
                ),
                "stats": self.some(
                    lambda: make_ref("stat", base_stat=[5, 2**31 - 1], effort=[0]), 8
                ),
                "moves": self.some(
                    lambda: {
                        **make_ref("move"),
                        "version_group_details": self.some(make_move_detail),
                    }
                ),
            }
            yield n, f"u{self.random.randrange(60)}", self.pick(
                *ARRIVAL_DATES
            ), self.status(), self.payload(body, 0.004)

    def api_species(self):
        for n in range(30):
            body = {"generation": {"name": self.pick(None, "", "i", "i ", "unknown")}}
            yield n, self.pick(*NAMES), self.status(), self.payload(body, 0.1)

    def delete_requests(self):
        targets = ["entity", "types", "abilities", "moves", "stats", "Entity"]
        return [(n, self.pick(*targets), self.pick(None, *NAMES)) for n in range(20)]

    def transaction_exports(self):
        for n in range(400):
            record = {
                "_id": {"$oid": f"t{self.random.randrange(150)}"},
                "user_id": self.pick(*NAMES[:7]),
                "sku": self.pick(*NAMES),
                "transaction_date": {
                    "$date": self.pick(
                        self.instant(), self.instant(), {"$numberLong": "1706745600000"}
                    )
                },
                "quantity": self.pick(0, -1, 1, "2", {"$numberInt": "3"}, 2.0),
                "price": self.pick(
                    None, 0, -1, 2.5, "2.50", "2.505", {"$numberDecimal": "7"}
                ),
                "channel": "web",
            }
            yield n, self.pick(*ARRIVAL_DATES), self.payload(record)

    def product_files(self):
        def format_csv_field(text):
            return (
                '"' + text.replace('"', '""') + '"'
                if "," in text or self.random.random() < 0.2
                else text
            )

        for n in range(120):
            fields = [
                self.pick(*NAMES[:11]),
                self.pick("", "n"),
                self.pick(*CATEGORIES),
                f"c{self.random.randrange(20)}",
            ]
            line = ",".join(
                map(format_csv_field, [*fields, self.pick("", "0", "5", "5.0", "1,5")])
            )
            line = self.pick(*[line] * 20, None, "", " ", PRODUCT_HEADER, f"{line},")
            yield n, self.pick("f", "f "), self.pick(*ARRIVAL_DATES), line

    def category_tree(self):
        return [
            (
                f"c{n}",
                self.pick(
                    None,
                    *(
                        f"c{parent_id}"
                        for parent_id in (n, n - 1, n - 1, n - 2, n + 3, 99)
                    ),
                ),
            )
            for n in range(18)
        ]

    def nav_logs(self):
        event_types = ["view", "cart", "checkout", "purchase", "PURCHASE"]
        rows = []
        for n in range(600):
            record = {
                "event_id": f"{self.pick(*NAMES)}{self.random.randrange(50)}",
                "ts": self.instant(),
                "user_id": self.pick(None, *NAMES[:8]),
                "device_id": self.pick(
                    *[None] * 40, "a", *(f"d:{device}" for device in range(4))
                ),
                "event": self.pick(*event_types),
                "page": self.pick(None, "/", "/a", "/b"),
                "props": {
                    "sku": self.pick("a", "a ", None),
                    "source": self.pick(None, None, "ad", "Ad"),
                    "value": self.pick(1, -2.345, "3"),
                },
            }
            received_at = datetime.combine(
                self.pick(*ARRIVAL_DATES), datetime.min.time()
            ) - timedelta(microseconds=n % 2)
            rows.append((n, received_at, self.payload(record)))
        return rows + rows[::10]

    def partner_feeds(self):
        for n in range(200):
            sku = self.pick(*NAMES)
            price = self.pick(None, 0, 2.5, "2.50", "ask")
            stock = self.pick(None, 0, 1, "2", -1)
            schema_variants = [
                {"sku": sku, "price": price, "stock": stock, "lead_days": 1},
                {
                    "item": {"code": sku, "price": price},
                    "available": stock,
                    "item.code": "dotted",
                },
                {
                    "productCode": sku,
                    "priceCents": self.pick(250, "1"),
                    "qty": stock,
                    "leadDays": "2",
                },
            ]
            body = {**self.pick(*schema_variants), **self.pick(*schema_variants)}
            yield n, self.pick("p", "P", "🎁", "�"), self.pick(
                *ARRIVAL_DATES
            ), self.payload(body, 0.05)
