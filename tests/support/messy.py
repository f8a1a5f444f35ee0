"""Generate a small source dataset with frequent edge cases and data quality issues.

All names, numbers and malformed documents are synthetic. Values are sampled from short lists to
produce duplicate keys, tied timestamps and rows exactly on the boundaries of the jobs' time
windows. The data is skewed: one company and one organization account for about a third of the rows.
"""

import json
import random
from datetime import timedelta
from pathlib import Path

from lodgemart.entities.usage import COUNTERS, counter
from tests.support.sources import at, write_source

KNOWN_COMPANY_IDS = [
    "big",
    "007",
    "7",
    "chalé",
    "Zeta",
    "😀",
    "～",
    "",
    "big.annex",
    *"abcdefghijklmnopqrst",
]
COMPANY_IDS = [*KNOWN_COMPANY_IDS, *["big"] * 15, None, None, "BIG", " big", "ghost"]
ENGINES = [
    "Alpha",
    "Alpha",
    "Alpha",
    "Beta",
    "beta",
    "Ômega",
    "",
    None,
    "Não identificado",
]
# Multiples of 1/8 sum exactly in floating point, so half-cent totals round deterministically.
PRICES = [
    "350",
    "350",
    "350.00",
    " 350 ",
    "3.5e2",
    "120.5",
    "80.125",
    "0.375",
    "990",
    "4200",
]
EDGE_CASE_PRICES = [
    "0",
    "-45.25",
    "99999.875",
    "100000",
    "2.5E5",
    "+.5",
    "7.",
    None,
    None,
]
BAD_PRICES = [
    "",
    "N/A",
    "1.234,56",
    "NaN",
    "Infinity",
    "1e999",
    "12f",
    "0x10",
    "\t5",
    "1_0",
]
FLAGS = ["true", "false", "TRUE", "t", "", None]
EDGE_DAYS = [
    "1969-12-31",
    "1970-01-01",
    "2024-01-01",
    "2024-02-29",
    "2024-07-01",
    "2024-09-01",
    "2024-09-08",
    "2024-12-01",
    "2025-01-01",
    "2025-01-31",
    "2025-02-01",
    "2025-02-24",
    "2025-02-28",
    "2025-03-01",
    "2025-03-02",
    "2025-04-06",
    "2025-04-28",
    "2025-05-01",
    "2025-05-02",
    "2025-05-25",
    "2025-05-30",
    "2025-05-31",
    "2025-06-01",
    "2025-08-15",
]
OFFSETS = [
    timedelta(0),
    timedelta(0),
    timedelta(microseconds=-1),
    timedelta(minutes=10),
    timedelta(minutes=10, microseconds=1),
    timedelta(minutes=30),
    timedelta(minutes=60, microseconds=1),
    timedelta(hours=13, minutes=7),
]
CODE_LISTS = [
    (1, "country", "Norte", "NA"),
    (2, "country", "Sul, Ilhas", None),
    (3, "country", None, "XX"),
    (11, "plan", "Seed", None),
    (12, "plan", "Seed", None),
    (13, "plan", None, None),
    (21, "channel", "chat_web", None),
    (22, "channel", "chat_web", None),
    (23, "channel", "whatsapp", None),
    (24, "channel", "WhatsApp", None),
    (25, "channel", "email", None),
    (26, "channel", None, None),
]
SETTINGS = [
    '{"disabled": false, "whatsAppNumberGupshup": "0099", "code7PhoneNumber": 9912}',
    '{"widget": {"disabled": true}, "whatsAppNumberGupshup": "{x}"}',
    '{"disabled": "false", "whatsAppNumberGupshup": {"n": "1"}, "code7PhoneNumber": ""}',
    '{"disabled": {"since": 1}, "code7PhoneNumber": "a\\"b\\u00e9"}',
    '{"disabled": null, "whatsAppNumberGupshup": ["1"]}',
    '{"disabled": true, "disabled": false}',
    '{"disabled": "False"}',
    '{"disabled": 0}',
    '{"disabled": true} trailing',
    '{"disabled": true, "name": "cut',
    '[{"disabled": true}]',
    "",
    None,
]
ORGANIZATION_NAMES = [
    '{"en-us": "Flows", "pt-br": "Automação"}',
    '{"pt-br": "", "en-us": "Flows"}',
    '{"pt-br": {"text": "?"}, "text": 5}',
    '{"pt-br": null, "es-es": "Campañas"}',
    '{"pt-BR": "x"}',
    "no json",
    None,
]
LEGAL_NAMES = [
    "Hotel Sol Ltda",
    " hotel  SOL\tltda\r\n",
    "Hotel Sal Ltda",
    "Hotel Sool Ltda",
    "otel Sol Ltda",
    "Hotel Sol Ltda.",
    "Hotel Slo Ltda",
    "Hotel Sól Ltda",
    "Hotel SÓl Ltda",
    "Hotel Sól Ltda",
    "Hotel S😀l Ltda",
    'A "quoted", name\\',
    "line\nbreak",
    "a",
    "b",
    "ab",
    "NA",
    "null",
    "\\N",
    " ",
    "",
    None,
]


def write_messy_source(source_dir: Path, seed: int) -> str:
    return write_source(source_dir, **generate_messy_tables(seed))


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    generator = _MessyDataGenerator(seed)
    return {
        "companies": generator.with_copies(
            [
                generator.company(company_id)
                for company_id in [*KNOWN_COMPANY_IDS, *KNOWN_COMPANY_IDS[:6]]
            ]
        ),
        "reservations": generator.with_copies(
            [generator.reservation() for _ in range(2500)]
        ),
        "daily_indicators": generator.with_copies(
            [generator.daily_row() for _ in range(900)]
        ),
        "contracts": [generator.contract(i) for i in range(90)],
        "flow_contracts": [generator.flow_contract(i) for i in range(60)],
        "code_lists": [
            dict(zip(("code_id", "kind", "name", "initials"), row))
            for row in CODE_LISTS
        ],
        "organizations": [generator.organization(i) for i in range(24)],
        "flow_events": generator.with_copies(
            [generator.flow_event() for _ in range(900)]
        ),
        "attendances": generator.with_copies(
            [{"attendance_id": i, "created_at": generator.time()} for i in range(300)]
        ),
        "attendance_conversations": generator.with_copies(
            [generator.conversation() for _ in range(600)]
        ),
        "credit_accounts": [generator.credit_account(i) for i in range(30)],
        "wallets": generator.with_copies([generator.wallet() for _ in range(120)]),
    }


class _MessyDataGenerator(random.Random):
    def with_copies(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 10)
        self.shuffle(rows)
        return rows

    def mostly(self, default, alternatives, probability=0.7):
        return default if self.random() < probability else self.choice(alternatives)

    def time(self):
        random_day = at("2024-01-01") + timedelta(days=self.randrange(517))
        midnight = self.choice([random_day, at(self.choice(EDGE_DAYS))])
        return self.mostly(midnight + self.choice(OFFSETS), [None], 0.95)

    def price(self):
        typical_price = self.choice(
            [self.choice(PRICES), str(self.randrange(1, 4000) / 8)]
        )
        return self.mostly(typical_price, EDGE_CASE_PRICES + BAD_PRICES, 0.8)

    def json_list(self, items):
        as_array = json.dumps(items, ensure_ascii=self.random() < 0.5)
        as_object = json.dumps(
            {str(i): item for i, item in reversed(list(enumerate(items)))}
        )
        return self.mostly(
            as_array, [as_object, as_object, as_array[:-1], "[]", '"7"', "", None]
        )

    def listed_id(self):
        company_id = self.choice(KNOWN_COMPANY_IDS)
        return self.mostly(
            company_id,
            [
                f'"{company_id}"',
                "big",
                7,
                True,
                None,
                "ghost",
                {"id": company_id},
                [company_id],
            ],
        )

    def company(self, company_id):
        edge_case_ids = ["+5", "007", " 5", "pending", 2**63, 9999, None, [1]]
        contract_ids = [
            self.mostly(self.randrange(90), edge_case_ids)
            for _ in range(self.randrange(1, 4))
        ]
        entries = [
            self.mostly({"contractId": contract_id}, [contract_id, {}], 0.9)
            for contract_id in contract_ids
        ]
        return {
            "company_id": company_id,
            "json": self.choice(SETTINGS),
            "company_contracts": self.json_list(entries),
        }

    def reservation(self):
        booked_at = self.time()
        return {
            "reservation_id": self.randrange(-5, 1500),
            "company_id": self.choice(COMPANY_IDS),
            "user_id": self.choice([None, None, "agent", ""]),
            "booking_engine": self.choice(ENGINES),
            "id_pixel_event": self.mostly(None, ["", f"px{self.randrange(200)}"], 0.75),
            "reservation_date": booked_at,
            "created_at": self.mostly(booked_at, [self.time()]),
            "total_price": self.price(),
            "total_price_brl": self.price(),
        }

    def daily_row(self):
        timestamp = self.time()
        counters = {
            counter(name): self.mostly(
                0, [1, 1, 2, 3, 7, 40, -1, -5, None], 0.3 + 0.07 * sparsity_rank
            )
            for sparsity_rank, name in enumerate(COUNTERS)
        }
        return {
            "company_id": self.choice(COMPANY_IDS),
            "grouped_date": timestamp and timestamp.date(),
            **counters,
        }

    def contract(self, contract_id):
        cnpj = f"{self.randrange(60):014d}"
        return {
            "id": contract_id,
            "company_id": self.choice(COMPANY_IDS),
            "flow_contract_id": self.mostly(self.randrange(64), [0, 0, None]),
            "approved": self.mostly("true", FLAGS),
            "churn": self.mostly("false", FLAGS),
            "has_flow": self.mostly("true", FLAGS),
            "churned_at": self.mostly(None, [self.time()], 0.65),
            "business_name": self.choice(LEGAL_NAMES),
            "company_name": self.choice(LEGAL_NAMES),
            "cnpj": self.choice(
                [cnpj, f"{cnpj[:8]}/{cnpj[8:]}", cnpj[1:], "exempt", "", None]
            ),
            "country_id": self.choice([1, 1, 2, 3, 11, 99, None]),
        }

    def flow_contract(self, flow_contract_id):
        approved_at = self.time()
        return {
            "flow_contract_id": flow_contract_id,
            "pricing_plan_id": self.choice([11, 11, 12, 13, 1, None]),
            "approved_at": approved_at,
            "churned": self.mostly(None, FLAGS, 0.4),
            "churned_at": self.choice([None, approved_at, self.time(), self.time()]),
        }

    def organization(self, organization_id):
        external_ids = [self.listed_id() for _ in range(self.randrange(1, 4))]
        return {
            "id_organization": organization_id,
            "id_partner": self.mostly(1, [2, None], 0.9),
            "status": self.mostly("active", ["Active", "inactive", None]),
            "name_i18n": self.choice(ORGANIZATION_NAMES),
            "ids_external_partner": self.json_list(
                external_ids + external_ids[: self.randrange(2)]
            ),
            "configuration": self.mostly(
                "", ["a,ignore-alerts,b", "IGNORE-ALERTS", None], 0.8
            ),
        }

    def flow_event(self):
        return {
            "id_organization": self.mostly(
                self.randrange(26), [0, 0, 0, 0, 0, None], 0.6
            ),
            "kind": self.choice(["schedule", "schedule", "app_event", "other"]),
            "created_at": self.time(),
            "status": self.mostly("finished", ["FINISHED", "failed", None], 0.5),
            "id_app_event": self.choice([5, 5, 4, None]),
        }

    def conversation(self):
        return {
            "attendance_id": self.mostly(self.randrange(320), [0, 0, 0, None], 0.8),
            "company_id": self.choice(COMPANY_IDS),
            "contact_channel_id": self.choice(
                [21, 22, 23, 23, 24, 25, 26, 1, 99, None]
            ),
        }

    def credit_account(self, account_id):
        return {
            "id_account": account_id,
            "external_ids": self.json_list([self.listed_id(), "other"]),
        }

    def wallet(self):
        return {
            "id_account": self.mostly(self.randrange(33), [0, None]),
            "id_wallet_type": self.choice([2, 2, 1, None]),
            "status": self.mostly("active", ["ACTIVE", "closed", None]),
            "created_at": self.time(),
        }
