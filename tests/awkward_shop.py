"""A small shop dataset with frequent edge cases, skewed so that one value of each key has a third of the rows.

All people, addresses and deliberately corrupted files here are synthetic test data.
"""

import json
import math
import random
from datetime import date, datetime, timedelta

PRODUCTS = [
    *(
        None,
        "",
        " ",
        "desk",
        " Desk",
        "Lamp, tall",
        'Monitor 27"',
        '""',
        "back\\slash\\",
        "two\nlines",
        "a\r\nb",
        "#1",
    ),
    *(
        "Caf\N{LATIN SMALL LETTER E WITH ACUTE}",
        "Cafe\N{COMBINING ACUTE ACCENT}",
        "product",
        "N/A",
        "null",
        "x" * 2100,
    ),
    *("\N{GRINNING FACE}", "\N{FULLWIDTH TILDE}", "Chair", "Shelf"),
]
CITIES = [
    *(
        None,
        "",
        " ",
        "\N{NO-BREAK SPACE}",
        "LILLE",
        " Lille\t",
        "Mexico City",
        "mexico \N{EM SPACE}city",
        "Arles, Sud",
    ),
    *(
        "N\N{LATIN SMALL LETTER I WITH CIRCUMFLEX}mes",
        "Ni\N{COMBINING CIRCUMFLEX ACCENT}mes",
        "Nimes",
        "city",
    ),
]
PRICES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -5.0,
    0.1,
    0.12,
    0.13,
    0.125,
    2.675,
    0.0001,
    1 / 3,
    49.95,
    1e7,
]
QUANTITIES = [None, 0, -2, 1, 1, 2, 2, 3, 3, 500]
AGES = [None, -1, 0, 1, 9, 10, 31, 119, 120, 1984]
EDGE_CASE_DATES = [
    None,
    "",
    "15/01/2024",
    "2024-1-5",
    "2024-02-30",
    "2024-02-29",
    "0000-00-00",
    "2024-01-15T08:00:00",
]
EDGE_CASE_DATES += ["2024-01-15\n", " 2024-01-15", "2019-12-31"]
NUMERIC_STRINGS = [
    "",
    " ",
    "3.7",
    " 2 ",
    "+2",
    "-0.9",
    "two",
    "1.2E+02",
    "9,5",
    "NaN",
    "Infinity",
]
NUMERIC_STRINGS += ["1e999", "1e-999", "1d"]
NUMERIC_STRINGS += [
    "0x10",
    "119.9",
    "2147483648",
    "\t2",
    "\N{ARABIC-INDIC DIGIT THREE}",
    ".5",
    "5.",
    "1_0",
    "19.99",
]
JSON_VALUES = [
    None,
    True,
    2,
    2.0,
    2.5,
    -7,
    "2",
    "",
    "~",
    'q"\\',
    "\N{GRINNING FACE}",
    [1],
    {"id": "x"},
    2**31,
]
EDGE_CASE_PAYLOADS = [
    *(
        None,
        "",
        " \n",
        "[]",
        " [ ] ",
        "null",
        "{}",
        '{"id": "a"}',
        '[{"id": "a"},]',
        '[{"id": "a",}]',
        '[{"id": "a"',
    ),
    *(
        '[{"id": "a"}] x',
        '[{"id": "a"}]]',
        "[{}],[{}]",
        "[{}, null]",
        "[{}, 1]",
        '[{}, "{}"]',
        "[[{}]]",
        "[{'id': 1}]",
    ),
    *(
        '[{"price": NaN}]',
        '[{"age": 01}]',
        '[{"id": "a\tb"}]',
        '[{"id": "\\q"}]',
        "\N{NO-BREAK SPACE}",
        "[{}]",
    ),
    '[{"id": "first", "id": "last", "ID": "other", "origin": {"a": 1, "a": 2}}, {"id": "a", "id": null}]',
    '[{"\\u0069d": "\\ud83d\\ude00\\n", "quantity": 1e2, "age": 1E1, "note": 9223372036854775808, "": 0}]',
]


def tables(seed: int = 0) -> dict[str, list]:
    """Generate the rows of every table, keyed by table name."""
    generator = _ShopDataGenerator(random.Random(seed))
    return {
        "sale_docs": [generator.sale(oid) for oid in range(900)]
        + generator.special_sales(),
        "customer_docs": [generator.customer(oid) for oid in range(120)],
        "sale_inbox": generator.with_retries(
            [generator.sale(oid) for oid in range(880, 1000)]
        ),
        "customer_inbox": generator.with_retries(
            [generator.customer(oid) for oid in range(110, 170)]
        ),
        "sales_csv": generator.csv_lines(
            "id,product,quantity,price,date,customer_id", generator.sale, 400
        ),
        "customers_csv": generator.csv_lines(
            "id,name,email,city,age", generator.customer, 100
        ),
        "json_files": generator.json_files(),
        "default_files": [
            ("sales", '[{"id": "demo-1"}, {"id": 2}]'),
            ("customers", "[{},]"),
        ],
        "result_lines": [
            generator.result_line(line_number) for line_number in range(500)
        ],
        "erasure_requests": [
            (n, generator.sale(n)["customer_id"], datetime(2025, 1, 1))
            for n in range(12)
        ],
    }


class _ShopDataGenerator:
    def __init__(self, rng: random.Random):
        self.rng = rng

    def pick(self, hot_value, other_values):
        return hot_value if self.rng.random() < 1 / 3 else self.rng.choice(other_values)

    def customer_id(self):
        return self.pick(
            "c0",
            [None, None, "", "C1", " c1", "c1x", "c", *(f"c{n}" for n in range(1, 70))],
        )

    def moment(self) -> datetime:
        return datetime(2023, 11, 1) + timedelta(
            days=9 * self.rng.randrange(47), hours=self.rng.choice([0, 23])
        )

    def sale(self, oid: int) -> dict:
        created_at = self.moment()
        sale_date = str(
            date.fromordinal(
                created_at.toordinal() - self.rng.choice([0, 0, 1, 7, 8, 29, 30])
            )
        )
        return {
            "oid": oid,
            "id": self.pick(
                "s0", [None, "", "id", f"s{oid}", f"s{oid}", f"s{oid}", f"s{oid % 200}"]
            ),
            "product": self.pick("Desk", PRODUCTS),
            "quantity": self.pick(1, QUANTITIES),
            "price": self.pick(9.99, PRICES),
            "date": self.pick("2024-03-03", [sale_date] * 40 + EDGE_CASE_DATES),
            "customer_id": self.customer_id(),
            "created_at": created_at,
        }

    def special_sales(self) -> list[dict]:
        return [
            {
                **self.sale(-1),
                "product": "Never priced",
                "price": None,
                "created_at": datetime(2023, 1, 1),
            },
            {
                **self.sale(-2),
                "product": "Never counted",
                "quantity": None,
                "customer_id": "no amounts",
            },
            {
                **self.sale(2**62),
                "product": "New in December",
                "created_at": datetime(2024, 12, 1),
            },
        ]

    def customer(self, oid: int) -> dict:
        email = f"m{self.rng.randrange(60)}@shop.example"
        return {
            "oid": oid,
            "id": self.customer_id(),
            "name": self.pick(
                "Ana Example",
                [None, "", "Example, Ana", 'Bo "B" Sample', "Bo\nSample", "Cy \\ Test"],
            ),
            "email": self.pick(
                "none@shop.example",
                [None, "", " ", email.upper(), f" {email}", *[email] * 6],
            ),
            "city": self.pick("Lille", CITIES),
            "age": self.pick(30, AGES),
            "created_at": self.moment(),
        }

    def with_retries(self, documents: list[dict]) -> list[dict]:
        deliveries = (
            documents
            + self.rng.choices(documents, k=10)
            + documents[-1:] * (len(documents) // 2)
        )
        return self.rng.sample(deliveries, len(deliveries))

    def csv_lines(self, header: str, make_document, count: int) -> list[tuple]:
        lines = [header, "", " ", ",,,,,", "a;b;1;2", "short,line", header]
        for oid in range(count):
            fields = {
                name: "" if value is None else str(value)
                for name, value in make_document(oid).items()
            }
            if oid % 3 == 0:
                fields[self.rng.choice(["quantity", "price"])] = fields["age"] = (
                    self.rng.choice(NUMERIC_STRINGS)
                )
            line = ",".join(fields[name] for name in header.split(",")).replace(
                "\n", ""
            )
            lines += [line + self.rng.choice(["", "", ",extra"])] * self.rng.choice(
                [1, 1, 1, 2]
            )
        return [
            (self.pick(0, range(1, 5)), line_number, line)
            for line_number, line in enumerate(lines, start=1)
        ]

    def json_files(self) -> list[tuple]:
        files = [
            (collection, body)
            for body in EDGE_CASE_PAYLOADS
            for collection in ("sales", "customers", "Sales")
        ]
        for collection, make_document in [
            ("sales", self.sale),
            ("customers", self.customer),
        ] * 8:
            objects = [
                self.json_object(make_document(oid))
                for oid in range(self.rng.randrange(1, 25))
            ]
            dump_options = {
                "indent": self.rng.choice([None, 2]),
                "ensure_ascii": self.rng.random() < 0.5,
            }
            files.append((collection, json.dumps(objects, **dump_options)))
        return [
            (file_id, *file)
            for file_id, file in enumerate(self.rng.sample(files, len(files)), start=-3)
        ]

    def json_object(self, document: dict) -> dict:
        del document["created_at"]
        fields = {
            key: value
            for key, value in document.items()
            if not isinstance(value, float) or math.isfinite(value)
        }
        return fields | {
            self.rng.choice([*document, "note"]): self.rng.choice(JSON_VALUES)
        }

    def result_line(self, line_number: int) -> tuple:
        name = self.rng.choice(
            [
                name
                for name in PRODUCTS + CITIES
                if name is not None and "\n" not in name
            ]
        )
        metrics = [
            self.pick(self.rng.choice(NUMERIC_STRINGS), ["4", "10.5"])
            for _ in range(self.rng.randrange(7))
        ]
        headers = ["PRODUCT , Total_Sales,a,b", "city,total_transactions"]
        edge_case_lines = ["", "\N{IDEOGRAPHIC SPACE}", "ERROR", *headers, "a,1e19,1,1"]
        return (
            self.pick(0, range(1, 40)),
            self.rng.choice(
                ["raw-output", "clean-output", "clean-output", "Raw-output"]
            ),
            self.rng.choice(
                [
                    "product-analysis",
                    "product-analysis",
                    "city-analysis",
                    "city-revenue",
                    "top-customers",
                ]
            ),
            self.rng.choice(
                [
                    "part-0-c0.csv",
                    "x.csv",
                    "part-0",
                    "part-r-0",
                    "part-r-1",
                    "part-m-0",
                    "attempt.log",
                ]
            ),
            line_number,
            self.pick(self.rng.choice(edge_case_lines), [",".join([name, *metrics])]),
        )
