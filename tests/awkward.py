"""Small random tables with many ties, nulls, duplicates, boundary values and malformed strings.

All data, including the corrupted JSON, is synthetic.
"""

from __future__ import annotations

import json
from datetime import timedelta
from decimal import Decimal
from random import Random

from tests.inputs import at

CLINICS = [
    "North Imaging",
    "North Imaging II",
    "Imaging North",
    "Clínica Río Sur",
    'The "Bay" Women\'s Clinic, Inc.',
    "Lakes Maternal & Fetal Wellness and Imaging Center",
    "Lanes Maternal & Fetal Wellness and Imaging Center",
    "Summit | Ridge",
    "Marketplace Direct",
    "AB",
    "???",
]
PRODUCTS = ["standard", "panel_basic", "panel_plus"]
# Lookback boundaries, midnight, and a time that falls in the DST gap in some time zones.
EDGE_CASE_TIMESTAMPS = [
    "03-12 02:30:00",
    "04-26 00:00:00",
    "04-30 23:59:59.999999",
    "05-01 00:00:00",
    "05-31 16:30:00",
    "05-31 16:30:00.000001",
    "06-10 23:59:00",
    "06-11 00:01:00.5",
    "06-27 16:30:00",
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2023-02-30 10:00:00",
    "2023-06-20",
    "2023-06-20T10:00:00",
    " 2023-06-20 10:00:00",
    "2023-06-20 24:00:00",
    "2023-06-20 10:00:00\n",
    "2023-06-20 10:00:00.1234567",
]


class RandomDataGenerator(Random):
    """Generates random values for fields shared across the test tables."""

    def mostly(self, default: object, *edge_cases: object) -> object:
        return self.choice(edge_cases) if self.random() < 0.12 else default

    def sloppy(self, text: str) -> str | None:
        cased = self.choice([text, text, text.upper(), text.lower()])
        return self.mostly(
            cased, f" {cased}\t", f"\xa0{cased}\n", f"{cased} ", "", " ", None
        )

    def mistyped(self, text: str) -> str:
        while self.random() < 0.2 and len(text) > 2:
            i = self.randrange(len(text) - 1)
            pair = text[i : i + 2]
            text = (
                text[:i]
                + self.choice([pair[::-1], pair[0], f"{pair}x", f"1{pair[1]}"])
                + text[i + 2 :]
            )
        return text

    def time(self):
        timestamp = at("05-20") + timedelta(
            days=self.randrange(0, 44, 2), minutes=15 * self.randrange(6)
        )
        return (
            at(self.choice(EDGE_CASE_TIMESTAMPS)) if self.random() < 0.2 else timestamp
        )

    def time_text(self) -> str | None:
        return self.mostly(str(self.time()), *INVALID_TIMESTAMPS)

    def email(self) -> str | None:
        username = "desk" if self.random() < 0.33 else f"patient.{self.randrange(150)}"
        return self.sloppy(
            self.mostly(
                f"{username}@mail.example",
                self.mistyped(f"{username}@mail.example"),
                "a",
                "b@",
            )
        )

    def kit(self) -> str | None:
        return self.sloppy(
            self.mostly(self.mistyped(f"KT{self.randrange(900):04}"), "N/A")
        )

    def name(self) -> str | None:
        return self.sloppy(
            self.mostly(
                self.choice(["Mary Ann", "Éva"]), "Test", "Testa", 'O"Neil', "Li", "Bo"
            )
        )

    def amount(self) -> Decimal | None:
        return self.mostly(
            Decimal(self.choice(["49.99", "50.00", "75.50"])),
            None,
            Decimal(0),
            Decimal(-5),
        )

    def account(self) -> tuple[str, str]:
        number = self.randrange(14)
        return f"A{number}", self.mostly(
            CLINICS[number % len(CLINICS)], *CLINICS, " North Imaging ", ""
        )

    def title(self) -> str | None:
        account, name = self.account()
        return self.mostly(
            f"{account}|{name}", account, f" {account} | {name} |x", f"|{name}", None
        )

    def damaged(self, value: object) -> str | None:
        text = json.dumps(
            value, ensure_ascii=self.random() < 0.5, indent=self.mostly(None, 1)
        )
        prefix = text[: self.randrange(len(text))]
        return self.mostly(
            text,
            prefix,
            text[:-1],
            f"{text} junk",
            text * 2,
            f"[{text}]",
            "",
            None,
            "null",
            "{}",
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + self.choices(rows, k=len(rows) // 8)


def tables(seed: int) -> dict[str, list[dict]]:
    rng = RandomDataGenerator(seed)
    return {
        "form_submissions": _generate_polls(rng),
        **_generate_portal_tables(rng),
        **_generate_catalog_tables(rng),
        **_generate_sheet_tables(rng),
        "store_responses": _generate_responses(rng),
    }


def _generate_answers(rng: RandomDataGenerator) -> str | None:
    fields = [
        ("patientsEmail", rng.mostly(None, rng.email())),
        (
            "patientsName",
            rng.mostly(
                {"first": rng.name(), "last": rng.name()}, "Ada Lane", {"first": 7}
            ),
        ),
        ("patientsEmail", rng.email()),
        (
            "patientsDob",
            rng.mostly(
                {"datetime": f"199{rng.randrange(4)}-02-03 00:00:00"}, "1990", [1]
            ),
        ),
        ("patientsLmp", rng.mostly({"datetime": ""}, {}, None)),
        (
            "imagingCenters",
            rng.sloppy(rng.mistyped(rng.mostly(rng.account()[1], "test", "walk-in"))),
        ),
        (rng.choice(["kitCode25", "kitCode43"]), rng.mostly(rng.kit(), 1234, True)),
        (rng.mostly("notes", "kitCode25", None), rng.kit()),
    ]
    entries = [{"name": name, "answer": answer} for name, answer in fields]
    entries.insert(
        rng.randrange(8), rng.mostly({"name": "heading"}, "text", None, [1], 5)
    )
    return rng.damaged({str(12 - i): entry for i, entry in enumerate(entries)})


def _generate_polls(rng: RandomDataGenerator) -> list[dict]:
    rows = []
    for submission_id in range(700):
        form = {
            "id": str(submission_id),
            "form_id": rng.mostly(rng.choice(["700100", "700200"]), "700300"),
        }
        created_at = rng.time_text()
        for fetched_at in sorted({rng.time() for _ in range(rng.choice([1, 1, 3]))}):
            rows.append(
                {
                    **form,
                    "fetched_at": fetched_at,
                    "status": rng.mostly(
                        "ACTIVE", "ARCHIVED", "CUSTOM", "DELETED", "active", "", None
                    ),
                    "created_at": rng.mostly(created_at, rng.time_text()),
                    "answers": _generate_answers(rng),
                }
            )
    return rng.with_copies(rows)


def _generate_portal_tables(rng: RandomDataGenerator) -> dict[str, list[dict]]:
    def generate_foreign_key() -> int | None:
        return rng.mostly(rng.randrange(150), None, 999)

    ids = range(150)
    users = [
        {
            "id": n,
            "email": rng.email(),
            "first_name": rng.name(),
            "last_name": rng.name(),
            "internal_test": rng.mostly(False, True, None),
        }
        for n in ids
    ]
    orders = [
        {
            "id": n,
            "customer_id": generate_foreign_key(),
            "order_number": rng.mostly(f"LP{rng.randrange(99)}", None, "", ' lp,"é"\n'),
            "ordered_at": rng.mostly(
                rng.time() + timedelta(rng.choice([0, 0, 1])), None
            ),
            "cancelled": rng.choice([False, False, True, None]),
        }
        for n in ids
    ]
    sources = [
        {
            "order_id": generate_foreign_key(),
            "order_number": rng.mostly(f"#{rng.randrange(200)}", None),
        }
        for _ in range(200)
    ]
    return {
        "portal_users": users,
        "portal_orders": orders,
        "portal_order_sources": rng.with_copies(sources),
        "portal_line_items": [
            {
                "id": n,
                "order_id": generate_foreign_key(),
                "product": rng.sloppy("SKU-x"),
            }
            for n in ids
        ],
        "portal_fulfillments": rng.with_copies(
            [
                {"line_item": generate_foreign_key(), "kit_id": generate_foreign_key()}
                for _ in ids
            ]
        ),
        "portal_kits": [{"id": n, "code": rng.kit()} for n in ids],
    }


def _generate_catalog_tables(rng: RandomDataGenerator) -> dict[str, list[dict]]:
    prices = [
        {
            "account_id": rng.mostly(account, None, " ", f"{account} ", f"{account}|x"),
            "account_name": rng.mostly(name, None, rng.mistyped(name)),
            "product_short_name": rng.mostly(
                rng.choice(PRODUCTS), None, "Standard", "all"
            ),
            "price": rng.amount(),
            "update_ts": rng.time_text(),
        }
        for account, name in (rng.account() for _ in range(500))
    ]
    publish_timestamps = [
        "2023-05-02 16:00:00",
        "2023-06-02 16:00:00",
        "2023-06-02 16:00:00.000",
        "2023-06-21 00:15:00",
    ]
    variants = [
        {
            "id": variant_id,
            "product_id": rng.randrange(9),
            "title": rng.title(),
            "sku": rng.mostly(f"SKU-{product}", None, "OLD"),
            "price": rng.amount(),
            "update_ts": rng.mostly(rng.choice(publish_timestamps), "soon"),
            "env": rng.mostly("prd", "dev", "PRD"),
            "product_short_name": product,
        }
        for variant_id, product in enumerate(
            rng.choices([*PRODUCTS * 4, "legacy"], k=260)
        )
    ]
    return {
        "price_history": rng.with_copies(prices),
        "variant_history": rng.with_copies(variants),
    }


def _generate_sheet_tables(rng: RandomDataGenerator) -> dict[str, list[dict]]:
    cells = [
        "007",
        " 007 ",
        'a,"b"\nc',
        "line\r\nbreak",
        "back\\slash\\",
        '"',
        "#1",
        "null",
        "",
        " ",
        None,
    ]
    dates = [
        "2023-06-11",
        " 6/1/2023\t",
        "06/11/2023",
        "2/30/2023",
        "2023-6-11",
        "6/11/23",
        "",
        None,
    ]
    inventory = [
        {
            "sheet_row": row,
            "kit_code": rng.kit(),
            "device_id": rng.choice(cells),
            "return_shipping": rng.choice(cells),
            "exp_date": rng.choice(dates),
        }
        for row in range(2, 500)
    ]
    registrations = [
        {
            "sheet_row": row,
            "user_number": rng.choice(
                [str(n)] * 9
                + [f"00{n}", f"\xa0{n} ", f"+{n}", f"{n}.0", "9" * 19, "٣", None]
            ),
            "status": rng.choice(
                ["REGISTERED"] * 5 + ["PENDING", "Registered", "REGISTERED ", None]
            ),
            "first_name": rng.name(),
            "last_name": rng.name(),
            "email": rng.email(),
        }
        for row, n in enumerate(rng.choices(range(40), k=110), start=2)
    ]
    return {"kit_inventory": inventory, "market_registrations": registrations}


def _generate_responses(rng: RandomDataGenerator) -> list[dict]:
    def generate_order_body() -> dict:
        item = {
            "variant_id": rng.randrange(260),
            "variant_title": rng.title(),
            "sku": rng.mostly(f"SKU-{rng.choice(PRODUCTS)}", "OLD", None),
            "price": rng.mostly(str(rng.amount()), 50, "", None),
        }
        order = {
            "id": rng.mostly(rng.randrange(300), "12", 1.5, None),
            "name": rng.mostly(f"#{rng.randrange(200)}", None, 12),
            "created_at": "2023-06-30T16:31:00-07:00",
            "email": rng.email(),
            "financial_status": rng.choice(["paid", "refunded"]),
            "line_items": rng.mostly(
                [item],
                [],
                None,
                [item, "text"],
                [item, {"sku": "x"}],
                ["text", item],
                "none",
            ),
        }
        return {"order": rng.mostly(order, None, [order], *[order] * 6)}

    def generate_product_body() -> dict:
        variants = [
            {
                "id": rng.mostly(rng.randrange(240, 290), None),
                "product_id": 3,
                "title": rng.title(),
                "sku": "SKU-standard",
                "price": str(rng.amount()),
            }
            for _ in range(9)
        ]
        return {
            "product": {
                "product_type": rng.choice(PRODUCTS),
                "variants": [*variants, rng.mostly({}, 5)],
            }
        }

    def generate_listing_body() -> dict:
        tags = [
            "x, b2b ,,x",
            ["b2b", " a", "", None],
            "non-b2b",
            "B2B",
            None,
            [],
            ["a,b2b"],
        ]
        product_types = [*PRODUCTS, None]
        return {
            "products": [
                {
                    "id": rng.mostly(rng.randrange(6), None),
                    "title": "Kit",
                    "product_type": rng.choice(product_types),
                    "tags": rng.choice(tags),
                }
                for _ in range(4)
            ]
        }

    def generate_request_key() -> str | None:
        valid_key = rng.choice(
            [f"form:{rng.randrange(700)}"] * 3 + [f"market:{rng.randrange(40)}"]
        )
        return rng.mostly(valid_key, None, "form", "market:07")

    body_factories = [("create_order", generate_order_body)] * 1100 + [
        ("create_product", generate_product_body)
    ] * 20
    body_factories += [("list_products", generate_listing_body)] * 24
    rows = [
        {
            "response_id": response_id,
            "env": (
                rng.mostly("prd", "dev")
                if kind == "create_order"
                else rng.choice(["dev", "prd"])
            ),
            "kind": kind,
            "request_key": generate_request_key(),
            "received_at": rng.time(),
            "status_code": rng.choice([200] * 6 + [201] * 4 + [422, 429, 500, None]),
            "body": rng.damaged(generate_body()),
        }
        for response_id, (kind, generate_body) in enumerate(body_factories)
    ]
    return rng.with_copies(rows)
