"""Generators for small input tables of edge cases. All data, including invalid values, is synthetic.

Tables are skewed, with one hot key accounting for a third of the rows. They include boundary
values, data type limits, slightly malformed values, and duplicates wherever a table allows them.
"""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal
from random import Random

from earnwatch import columns as c
from earnwatch.sources import inputs
from earnwatch.sources.inputs import InputTable
from tests.support import make_delivery, utc_timestamp, money, make_statement

FLEET_EARNER_ID = "fleet"
MAX_AMOUNT = Decimal("9999999999999999.99")

# The last two IDs sort in opposite orders by code point and by UTF-16 code unit.
_EDGE_CASE_IDS = [
    None,
    "",
    " e1",
    "e1 ",
    "E1",
    "NA",
    'a,"b"',
    "año\\",
    "x" * 1100,
    "Ａ",
    "\U0001d400",
]
_MONTHS = [f"2025-{month:02d}" for month in range(7, 13)] + ["2026-01", "2026-02"]
_EDGE_CASE_PERIODS = [
    *(None, "", "2026-3", "2026-13", "2026-00", " 2026-03", "2026-03\n", "２026-03"),
    *("undated", "__HIVE_DEFAULT_PARTITION__", "a/b", "2024-01", "2026-04", "2027-02"),
]
_EDGE_CASE_CATEGORIES = [None, "", "a", "B ", "OTHER", "ALL", "D"]
_EDGE_CASE_GROSS_AMOUNTS = [
    None,
    0,
    -40,
    "9582.47",
    "18427.81",
    "18427.82",
    "1000.50",
    5000,
    15000,
]
_EDGE_CASE_CSV_FIELDS = [
    *(
        "",
        "NA",
        '"N/A"',
        "NaN",
        "NULL",
        "null",
        "Null",
        '""',
        '""""',
        " 5",
        "5 ",
        "+5",
        ".5",
        "5.",
    ),
    *(
        "1e3",
        "-0.005",
        "0.004999999999999999999999999999999999999999999",
        "007.125",
        '"86,40"',
    ),
    *("9999999999999999.994", "9999999999999999.995", "9" * 45, "５", "5\r", "\ufeff5"),
    *(
        "2026-02-29",
        "2024-02-29",
        "2026-3-1",
        "2026-03-01T00:00",
        "0000-01-01",
        "1582-10-10",
    ),
    *('a"b', '"a"b', '"a', ' "a"', '"a""b"', '"a,""b"",c"', '","'),
]


def generate_rows(table: InputTable, seed: int = 0) -> list[dict]:
    """Generate the rows for an input table in random order."""
    random = Random(f"{table.name}/{seed}")
    rows = _GENERATORS[table.name](random)
    random.shuffle(rows)
    return rows


def _random_earner(random: Random, num_regular_ids: int = 50) -> str | None:
    regular = f"e{random.randrange(num_regular_ids)}"
    edge_case = random.choice(_EDGE_CASE_IDS)
    return random.choices([FLEET_EARNER_ID, regular, edge_case], [33, 55, 12])[0]


def _random_period(random: Random) -> str | None:
    regular = random.choice(_MONTHS)
    edge_case = random.choice(_EDGE_CASE_PERIODS)
    return random.choices(["2026-03", regular, edge_case], [30, 62, 8])[0]


def _random_category(random: Random) -> str | None:
    return (
        random.choice("ABC")
        if random.random() < 0.8
        else random.choice(_EDGE_CASE_CATEGORIES)
    )


def _random_amount(random: Random, low: int, high: int) -> Decimal:
    return Decimal(random.randint(low * 100, high * 100)).scaleb(-2)


def _random_statement(random: Random) -> dict:
    def random_optional_amount(high: int) -> Decimal | None:
        return random.choice(
            [None, Decimal(0), Decimal(0), _random_amount(random, -high // 4, high)]
        )

    components = {
        "service": _random_amount(random, 2000, 24000),
        "tips": random_optional_amount(900),
        "referrals": random_optional_amount(9000),
        "promotions": random_optional_amount(2000),
        "cash": random_optional_amount(500),
    }
    gross = sum(filter(None, components.values()))
    if random.random() < 0.15:
        gross = money(random.choice(_EDGE_CASE_GROSS_AMOUNTS))
        components = {}
    elif random.random() < 0.02:
        sign = random.choice([1, -1])
        gross = sign * MAX_AMOUNT
        components = dict.fromkeys(["tips", "cash", "referrals"], -sign * MAX_AMOUNT)
    category = _random_category(random)
    taxable_amount = components.get("service", gross or 0) + (
        components.get("promotions") or 0
    )
    multipliers = {"A": "0.52", "B": "0.68", "C": "0.97"}
    multiplier = multipliers.get(
        category if random.random() < 0.85 else random.choice("ABCD"), "1"
    )
    iva = (
        random.choice([taxable_amount] * 5 + [gross or 0])
        * Decimal(multiplier)
        * Decimal("0.08")
    )
    iva *= Decimal(
        random.choice(["1"] * 7 + ["0", "0.95", "1.05", "1.13", "1.25", "-1"])
    )
    start = random.choice(
        [None, date(2026, 3, 1), date(2026, 3, 16), date(2025, 12, 20)]
    )
    end = random.choice([None, date(2026, 3, 15), date(2026, 3, 16), date(2026, 3, 31)])
    return make_statement(
        _random_earner(random),
        _random_period(random),
        category,
        gross=gross,
        iva=iva if random.random() < 0.93 else None,
        isr=random.choice([None, iva * Decimal("0.75")]),
        payout_date=random.choice([None, date(2026, 3, 31), date(2026, 4, 2)]),
        service_period_start=start,
        service_period_end=end,
        **components,
    )


def _with_duplicates(random: Random, rows: list[dict]) -> list[dict]:
    return rows + random.choices(rows, k=len(rows) // 10) + rows[:1] * (len(rows) // 10)


def _generate_ledger(random: Random) -> list[dict]:
    return _with_duplicates(random, [_random_statement(random) for _ in range(1200)])


def _generate_csv_lines(random: Random) -> list[dict]:
    def make_line(columns: list[str], quoted: bool) -> str:
        row = _random_statement(random)
        values = [
            "" if row.get(col) is None else str(row[col]).replace("\n", " ")
            for col in columns
        ]
        fields = [
            _quote_csv_field(text) if quoted or '"' in text else text for text in values
        ]
        if random.random() < 0.4:
            fields[random.randrange(len(fields))] = random.choice(_EDGE_CASE_CSV_FIELDS)
        line = ",".join(fields)
        edge_cases = [
            "",
            "\r",
            " ",
            line + ",",
            line + "\r",
            line[:20],
            ",".join(columns),
        ]
        return line if random.random() < 0.9 else random.choice(edge_cases)

    def make_file(
        name: str,
        columns: list[str],
        num_rows: int,
        header: str = "{}",
        quoted: bool = False,
    ):
        header_text = ",".join(map(_quote_csv_field, columns) if quoted else columns)
        return make_delivery(
            name,
            header.format(header_text),
            *(make_line(columns, quoted) for _ in range(num_rows)),
        )

    ledger_columns = list(c.LEDGER_COLUMNS)
    return [
        *make_file("large.csv", ledger_columns, 300),
        *make_file(
            "shuffled.csv", random.sample(ledger_columns, len(ledger_columns)), 150
        ),
        *make_file("marked.csv", ledger_columns, 60, header="\ufeff{}\r"),
        *make_file("quoted.csv", ledger_columns, 150, header="\ufeff{}", quoted=True),
        *make_file("narrow.csv", [c.GROSS, c.PERIOD, c.PAYOUT_DATE], 150),
        *make_file("single.csv", [c.EARNER], 40),
        *make_file("only header.csv", ledger_columns, 0),
        *make_file("unknown.csv", [*ledger_columns, "branch"], 5),
        *make_file("twice.csv", [*ledger_columns, c.TIPS], 5),
        *make_file("upper.csv", [name.upper() for name in ledger_columns], 5),
        *make_file("unclosed.csv", ledger_columns, 5, header='"{}'),
        *make_file("marked twice.csv", ledger_columns, 5, header="\ufeff\ufeff{}"),
        *make_file("trailing comma.csv", ledger_columns, 5, header="{},"),
        *make_file("blank header.csv", ledger_columns, 5, header="\ufeff\r"),
        *make_file("", ledger_columns, 5)[1:],
    ]


def _quote_csv_field(text: str) -> str:
    return '"' + text.replace('"', '""') + '"'


def _generate_corrections(random: Random) -> list[dict]:
    rows = [
        {
            "correction_id": correction_id,
            "change_type": random.choice(
                ["UPSERT"] * 9 + ["DELETE"] * 4 + [None, "upsert"]
            ),
            "issued_at": utc_timestamp("2026-04-01")
            + timedelta(days=random.randrange(4)),
            "received_at": utc_timestamp("2026-04-05")
            + timedelta(days=random.randrange(20)),
            "note": random.choice([None, "restated"]),
            **_random_statement(random),
        }
        for correction_id in range(-5, 300)
    ]
    return _with_duplicates(random, rows)


def _generate_entries(random: Random) -> list[dict]:
    def make_entry(entry_id: int) -> dict:
        boundary = utc_timestamp(
            random.choice(["2026-03-01", "2026-04-01", "2026-03-08T10:00"])
        )
        near_boundary = boundary + timedelta(microseconds=random.choice([-1, 0, 0]))
        earned_at = random.choice(
            [near_boundary, boundary + timedelta(hours=random.randrange(-90, 500))]
        )
        delay = timedelta(
            hours=random.choice([0, 72, 300]), microseconds=random.randrange(2)
        )
        entry_types = ["SERVICE"] * 9 + [
            "TIP",
            "REFERRAL",
            "PROMOTION",
            "CASH",
            "service",
            None,
        ]
        return {
            "entry_id": entry_id,
            c.EARNER: _random_earner(random, 30),
            c.CATEGORY: _random_category(random),
            "entry_type": random.choice(entry_types),
            "amount": (
                _random_amount(random, -5000, 9000) if random.random() < 0.95 else None
            ),
            c.IVA: random.choice([None, _random_amount(random, -10, 300)]),
            c.ISR: random.choice([None, _random_amount(random, -10, 300)]),
            "earned_at": earned_at if random.random() < 0.95 else None,
            "posted_at": earned_at + delay,
        }

    return _with_duplicates(
        random, [make_entry(entry_id) for entry_id in range(-5, 700)]
    )


def _generate_edges(random: Random, count: int) -> list[tuple[str | None, str | None]]:
    random_edges = [
        (_random_earner(random, 90), _random_earner(random, 90)) for _ in range(count)
    ]
    chain = [(f"chain{n}", f"chain{n + 1}") for n in range(9)]
    cycle = [(f"ring{n}", f"ring{(n + 1) % 5}") for n in range(5)]
    return _with_duplicates(
        random, [*random_edges, *chain, *cycle, ("ring2", "tail"), ("tail", "e3")]
    )


def _generate_referrals(random: Random) -> list[dict]:
    return [
        {
            "referral_id": referral_id,
            "referrer_uuid": referrer,
            "referred_uuid": referred,
            "referred_at": utc_timestamp("2025-01-01")
            + timedelta(days=random.randrange(3)),
            "bonus_period": _random_period(random),
            "bonus_amount": random.choice([None, _random_amount(random, -500, 4000)]),
        }
        for referral_id, (referrer, referred) in enumerate(_generate_edges(random, 170))
    ]


def _generate_links(random: Random) -> list[dict]:
    return [
        {
            c.EARNER: src,
            "linked_uuid": dst,
            "link_reason": random.choice([None, "TAX_ID"]),
        }
        for src, dst in _generate_edges(random, 70)
    ]


def _generate_identifiers(random: Random) -> list[dict]:
    rows = [
        {
            "record_id": record_id,
            c.EARNER: _random_earner(random),
            "identifier_type": random.choice(
                ["PHONE", "PHONE", "NATIONAL_ID", "phone", "", None]
            ),
            "identifier_value": random.choice(
                [f"v{random.randrange(40)}"] * 4 + [" ", "", None]
            ),
        }
        for record_id in range(150)
    ]
    return rows + rows[:10]


def _generate_policies(random: Random) -> list[dict]:
    def random_decimal(max_millionths: int) -> Decimal:
        return Decimal(random.randint(1, max_millionths)).scaleb(-6)

    effective_periods = [
        "2025-08",
        "2025-10",
        "2025-10",
        "2025-12",
        "2026-02",
        "2030-01",
        "2025-9",
        "",
        None,
    ]
    iva_rates = ["0.07", "0.08", "0.123457", "0", "0.08", "0.16", "-0.08", "0.08", "0"]
    return [
        {
            "policy_id": policy_id,
            "policy_name": f"version {policy_id // 2}",
            "effective_period": effective_period,
            c.THRESHOLD: _random_amount(random, 5000, 12000),
            "category_a_multiplier": random_decimal(999_999),
            "category_b_multiplier": Decimal("0.68"),
            "category_c_multiplier": random_decimal(9_999_999),
            "default_multiplier": random.choice([Decimal(0), Decimal(1)]),
            c.TOLERANCE: random.choice([Decimal(0), random_decimal(200_000)]),
            c.IVA_RATE: Decimal(iva_rate),
            "presumptive_multiple": random_decimal(3_000_000),
        }
        for policy_id, (effective_period, iva_rate) in enumerate(
            zip(effective_periods, iva_rates)
        )
    ]


_GENERATORS = {
    inputs.LEDGER.name: _generate_ledger,
    inputs.CSV_LINES.name: _generate_csv_lines,
    inputs.CORRECTIONS.name: _generate_corrections,
    inputs.PAYOUT_ENTRIES.name: _generate_entries,
    inputs.REFERRALS.name: _generate_referrals,
    inputs.ACCOUNT_LINKS.name: _generate_links,
    inputs.ACCOUNT_IDENTIFIERS.name: _generate_identifiers,
    inputs.POLICIES.name: _generate_policies,
}
