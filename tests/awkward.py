"""Generate small landing tables with many edge cases. All data, including the corrupted text, is synthetic.

Values are drawn from small pools, so ties, duplicates and offsetting amounts are common. The first value
of a pool is chosen at least a third of the time, which makes it a hot key.
"""

from __future__ import annotations

import json
import random
from datetime import timedelta

from tallyflow.functions.utc import to_datetime
from tallyflow.schemas import (
    CATEGORY,
    CUSTOMER,
    GROUP,
    ITEM,
    ITEM_CATEGORY,
    LEDGER,
    LOCATION,
    PRODUCT_GROUP,
    SALESPERSON,
    TIME,
    VENDOR,
    SourceTable,
)
from tests.builders import change, millis, make_source_row

_EDGE_CASE_CODES = [None, "", "OTHER", "UNKNOWN"]
ITEMS = [
    "I1",
    *[f"I{n}" for n in range(2, 14)],
    "i1",
    " I2",
    "～",
    "\U0001f527",
    *_EDGE_CASE_CODES,
]
PARTNERS = ["001", *[f"{n:03d}" for n in range(2, 14)], "1", "002 ", *_EDGE_CASE_CODES]
CATEGORIES = ["K1", "K2", "K3", "K4", "K5", "k1", "N/A", *_EDGE_CASE_CODES]
GROUPS = ["G1", "G2", " G1", *_EDGE_CASE_CODES]
LOCATIONS = ["L01", "L02", "l01", *_EDGE_CASE_CODES]
SALESPEOPLE = ["S1", "S2", "S3", *_EDGE_CASE_CODES]
COUNTRIES = ["XA", "XB", "xa", "UNKNOWN", *_EDGE_CASE_CODES]
LABELS = [
    *["UNKNOWN", "Anvil", " Anvil ", None, "", "  ", "\t", " n/a ", "NON AFFECTÉ"],
    *["non affecte\N{COMBINING ACUTE ACCENT}", "\N{NO-BREAK SPACE}NA"],
    *[
        'say "hi", \\ back\\',
        "two\nlines",
        "cr\r\nlf\r",
        "～",
        "\U0001f527",
        "Quai%",
        "Quai Est",
        "x' OR '1'='1",
    ],
]
AMOUNTS = [
    100.0,
    0.1,
    0.2,
    -0.3,
    0.005,
    -0.005,
    1.005,
    0.0,
    -0.0,
    -100.0,
    99.995,
    1900.0,
    33.33,
    None,
]
QUANTITIES = [-1.0, -2.5, 1.0, 3.0, 0.0, None]
TYPES = [
    "SALE",
    "SALE",
    "SALE_RETURN",
    "PURCHASE",
    "PURCHASE",
    "PURCHASE_RETURN",
    "OTHER",
    "sale",
    None,
]
POSTING_DATES = [
    *[
        "2024-03-01",
        "2023-01-01",
        "2023-03-01",
        "2023-03-31T23:59:59.999",
        "2023-12-31T23:00",
        "2024-01-01",
    ],
    *[
        "2024-02-23",
        "2024-02-29T12:00",
        "2024-03-31T23:59:59.999",
        "2024-04-01",
        "2024-05-01",
        "2024-08-05",
    ],
    *[
        "2024-10-01",
        "2024-11-30T23:59:59.999",
        "2024-12-01",
        "2024-12-31T23:59:59.999",
        "2025-01-01",
    ],
]
ARRIVAL_TIMES = [
    "2024-10-15",
    "2024-08-01",
    "2024-09-01",
    "2024-10-01",
    "2024-11-01",
    "2024-12-31T23:45",
]
ARRIVAL_GAPS = [
    timedelta(0),
    -timedelta.resolution,
    timedelta(minutes=30),
    timedelta(minutes=60, milliseconds=1),
]
EVENT_TIMES = [
    *[
        "2024-03-01T00:00:00.000Z",
        "2024-03-01",
        "2024-03-01T00:00:00",
        "2024-02-29T19:00:00.0009-05:00",
    ],
    *[
        "2024-12-31T23:59:59.9999999999Z",
        "2025-01-01T05:30:00.5+05:30",
        "1753-01-01T00:00:00.001Z",
    ],
    *[
        "2024/03/01",
        "2023-02-29",
        "2024-03-01 00:00:00",
        "2024-03-01T24:00:00",
        "2024-03-01Z",
        "",
        1709251200,
        None,
    ],
]
BUDGET_LINES = [
    *[
        "period,customer_no,amount,note",
        "",
        " ",
        ",,,",
        "2024-03-01,001",
        "2024-03-01,001,5,a,b",
    ],
    *[
        "2024-03-01,001,100,",
        '2024-03-15,001,-7.50," a, ""b"" "',
        '"2024-04-01","002","0",""',
        "2023-03-01,001,5,x",
    ],
    *[
        '1709251199999,003,12.5,5" nail',
        "170925120000,003,1,",
        "2024-02-30,001,1,",
        "2024/03/01,001,1,",
    ],
    *[
        " 2024-03-01,001,1,",
        "2024-03-01,,1,",
        '2024-03-01,"",1,',
        "2024-03-01, ,1,",
        "2024-03-01,004,1.,",
    ],
    *[
        "2024-03-01,004,.5,",
        "2024-03-01,004,1e3,",
        "2024-03-01,004,+1,",
        "2024-03-01,004,٣,",
        '2024-03-01,4,1,"open',
    ],
    '2024-06-01,005,1,"' + 'long, "" ' * 20_000 + '"',
]


class _RandomDataGenerator(random.Random):
    def pick(self, values: list):
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def log(self, topic: str, count: int, make_payload) -> list[dict]:
        """Generate messages across three partitions, with duplicates, malformed payloads and offset gaps."""
        offsets = [0, 1_048_570, 7]
        payloads = [make_payload()]
        messages = []
        for _ in range(count):
            payload = self.pick(payloads) if self.random() < 0.15 else make_payload()
            payloads.append(payload)
            malformed = [
                None,
                "",
                "{}",
                "null",
                "oops",
                payload[:-1],
                payload[:40],
                payload + "x",
                payload + payload,
                f"[{payload}]",
            ]
            partition = self.pick([0, 1, 2])
            offsets[partition] += self.choice([1] * 12 + [2, 5_000_000])
            messages.append(
                {
                    "topic": topic,
                    "msg_partition": partition,
                    "msg_offset": offsets[partition],
                    "msg_time": to_datetime(self.pick(ARRIVAL_TIMES))
                    + self.pick(ARRIVAL_GAPS),
                    "msg_value": (
                        self.choice(malformed) if self.random() < 0.1 else payload
                    ),
                }
            )
        return self.sample(messages, len(messages))

    def changes(
        self, table: SourceTable, count: int, *pools: list, topic: str | None = None
    ) -> list[dict]:
        def make_row():
            if self.random() < 0.05:
                return self.choice([{}, "row", 5, [{"No_": "I1"}]])
            fields = make_source_row(table, *map(self.pick, pools))
            fields['Extra "field"'] = self.choice(
                [1.5, True, None, {"a": "b"}, [1], '{"No_": 1}', "1"]
            )
            return {
                name: value for name, value in fields.items() if self.random() > 0.03
            }

        def make_change_payload() -> str:
            op = self.pick(["c", "u", "u", "d", "r", "x", None])
            return change(
                None if op == "d" else make_row(),
                make_row() if op in ("u", "d") else None,
                op,
                f"{self.random()}",
            )

        return self.log(topic or table.topic, count, make_change_payload)

    def dimensions(self) -> dict:
        pools = {
            **dict.fromkeys(
                ["item_name", "item_category_name", "item_group_name", "vendor_name"],
                LABELS,
            ),
            **dict.fromkeys(
                ["customer_name", "customer_city", "salesperson_name", "location_name"],
                LABELS,
            ),
            **{
                "item_no": ITEMS,
                CATEGORY: CATEGORIES,
                GROUP: GROUPS,
                "customer_no": PARTNERS,
                "vendor_no": PARTNERS,
            },
            **{
                "customer_country": COUNTRIES,
                "salesperson_code": SALESPEOPLE,
                "location_code": LOCATIONS,
            },
            **{
                "document_no": [*[f"D{n}" for n in range(25)], "", None],
                "transaction_type": TYPES,
            },
        }
        return {name: self.pick(values) for name, values in pools.items()}


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    rng = _RandomDataGenerator(seed)
    amounts = [*AMOUNTS, 7, "12.5", "NaN", True]
    dates = [
        *map(millis, POSTING_DATES),
        millis("1753-01-01T00:00:00.001"),
        "2024-03-01",
        1.5,
        None,
    ]
    ledger_pools = [
        [*range(1, 90), -5, 10**15, "7", None],
        dates,
        [2, 4, 6, 8, 1, "2", 2.5, 2**32 + 2, None],
        *[
            [*ITEMS, 17, False],
            PARTNERS,
            amounts,
            amounts,
            amounts,
            QUANTITIES,
            SALESPEOPLE,
            LOCATIONS,
        ],
        ["D1", "D2", ' "D3"\n', "", None],
    ]
    store_rows = [
        rng.dimensions()
        | {
            TIME: to_datetime(rng.pick(POSTING_DATES)),
            "total_sales_turnover": rng.pick(AMOUNTS),
            "total_purchase_turnover": rng.pick(AMOUNTS),
            "total_quantity": rng.pick(QUANTITIES),
            "transaction_count": rng.pick([1, 2, 40]),
        }
        for _ in range(1500)
    ]

    def make_event_payload() -> str:
        store_row = rng.choice(store_rows)
        dimensions = {
            name: store_row[name]
            for name in rng.dimensions()
            if store_row[name] is not None
        }
        measures = {
            name: rng.pick(amounts)
            for name in ("sales_turnover", "purchase_turnover", "quantity")
        }
        return json.dumps(
            {TIME: rng.pick(EVENT_TIMES), **dimensions, **measures, "extra": [1]}
        )

    rules = [
        *[
            ("plain", "location_code", "L01"),
            ("plain", "location_code", "L01"),
            ("plain", "location_code", ""),
        ],
        *[
            ("narrow", "location_code", "L01"),
            ("narrow", "customer_country", "XA"),
            ("narrow", "item_no", "I1"),
        ],
        *[
            ("narrow", "item_no", "I2"),
            ("nulls", "location_code", None),
            ("quotes", "location_name", "x' OR '1'='1"),
        ],
        *[("half null", "customer_country", "XA"), ("half null", "vendor_no", None)],
        *[
            ("mistaken", "location_code", "L01"),
            ("mistaken", "region", "North"),
            ("sums", "transaction_count", "1"),
        ],
    ]
    return {
        "value_entry_changes": rng.changes(LEDGER, 600, *ledger_pools),
        "item_changes": rng.changes(
            ITEM, 80, ITEMS[:9] + _EDGE_CASE_CODES, LABELS, CATEGORIES, GROUPS
        ),
        "customer_changes": rng.changes(
            CUSTOMER, 150, PARTNERS, LABELS[:4], ["NAV", "Ash"], COUNTRIES[:4], PARTNERS
        ),
        "vendor_changes": rng.changes(VENDOR, 30, PARTNERS, LABELS),
        "setup_changes": [
            *rng.changes(SALESPERSON, 20, SALESPEOPLE, LABELS),
            *rng.changes(LOCATION, 8, LOCATIONS, LABELS),
            *rng.changes(ITEM_CATEGORY, 40, CATEGORIES, LABELS, CATEGORIES),
            *rng.changes(PRODUCT_GROUP, 20, GROUPS, LABELS),
            *rng.changes(LOCATION, 20, LOCATIONS, LABELS, topic="erp.location_bin"),
        ],
        "turnover_feed": rng.log("", 600, make_event_payload),
        "turnover_store": store_rows + rng.sample(store_rows, 100),
        "budget_upload": [
            (file_name, line_no, text)
            for file_name in ("b.csv", "a.csv")
            for line_no, text in enumerate(rng.sample(BUDGET_LINES, len(BUDGET_LINES)))
        ],
        "lookup_entries": [
            *[
                ("country_zone", "XA", "North"),
                ("country_zone", "xa", None),
                ("country_zone", "", " n/a"),
            ],
            *[
                ("location_region", "L01", ""),
                ("location_region", "XB", "Wrong"),
                ("salesperson_team", "S1", "One"),
            ],
        ],
        "access_rules": [(rule_id, *rule) for rule_id, rule in enumerate(rules)],
    }
