"""Generate a small test dataset in which nearly every row is an edge case.

All data is synthetic, including the deliberately malformed lines and documents. Values are sampled from
small pools so that nulls, ties, duplicates, orphan records and hot keys occur in combination.
"""

import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TEXT = pa.string()
TIME = pa.timestamp("us", "UTC")
MONEY_TYPE = pa.struct([("amount", pa.decimal128(18, 2)), ("currency", TEXT)])

IDS = ["HOT"] * 6 + ["", "007", "7", "a", "A", "a ", "B&<5>", "ｚ0", "𝔘"]
NAMES = [
    "Oak",
    "oak ",
    " OAK",
    "Oak  &\tAsh",
    "oak & ash",
    "",
    " ",
    'Elm, "Fir"',
    "<b>&amp;]]>",
]
NAMES += ["Ölm", "ölm", "ｚ", "𝔘"]
TYPES = ["Bank", "bank", "Farm & Craft", "none", ""]
AGENCIES = ["North"] * 3 + ["north", "Öst", ""]
GRADES = ["P1", "P2", "S1", "S1", "W3", "DF", "DF", "df", "P1 ", ""]
DAYS = [date(2024, 6, 20) + timedelta(days) for days in range(20)]
DAYS += [
    date(1, 1, 1),
    date(1582, 10, 10),
    date(2014, 12, 31),
    date(2020, 2, 29),
    date(2022, 3, 1),
]
DAYS += [
    date(2024, 12, 30),
    date(2024, 12, 31),
    date(2025, 12, 31),
    date(2026, 1, 1),
    date(9999, 12, 31),
]
BAD_DAYS = [
    "2021-02-30",
    "2021-2-3",
    "03.02.2021",
    " 2024-06-30",
    "2024-06-30T00",
    "0000-01-01",
    "2024-6-30 ",
    "",
]
BAD_DAYS += ["+2024-06-3", "20240-6-30", "２０２４-06-30", "2024-06-3T", "-024-06-30"]
DAY_TEXTS = [day.isoformat() for day in DAYS] * 3 + BAD_DAYS
TIMES = [
    datetime(2025, *parts, tzinfo=UTC)
    for parts in [
        (1, 10),
        (1, 31, 23, 59, 59),
        (2, 1),
        (6, 15),
        (9, 30, 22),
        (11, 30, 23),
        (12, 1),
    ]
]
RATING_TIMES = [
    datetime(*parts, tzinfo=UTC)
    for parts in [(1969, 12, 31, 23), (2024, 7, 4, 23), (2024, 12, 31, 20)]
]
PERSON_IDS = (
    ["1"] * 12
    + [str(i) for i in range(2, 30)]
    + ["007", "+7", "-7", "-0", "0" * 30 + "5"]
)
PERSON_IDS += [
    "2147483647",
    "-2147483648",
    "2147483648",
    "9" * 50,
    " 7",
    "7 ",
    "7.0",
    "７",
    "",
    "+",
    "id",
]
TOPICS = ["Ledgerix"] * 3 + [
    "Quorvel",
    "Tabulorn",
    "ledgerix",
    "",
    " Go",
    "a]; [b",
    "<&>",
    "ｚ",
    "𝔘",
]
LEVELS = ["Novice", "Working", "Advanced", "Master", "Master", "master", ""]
AMOUNTS = [
    Decimal(text) for text in ["0.00", "0.50", "-3.00", "100.00", "9999999999999999.99"]
]
CURRENCIES = ["EUR"] * 4 + ["eur", "USD", "", "<\r\n>"]
CODE_LISTS = [
    '<enums domain="counterparty_type"><enum key="Bank"/><enum key="Bank"/><enum/><!-- <enum key="bank"/> --></enums>',
    '<enums domain="counterparty_type"><enum key="Farm &amp; Craft"/><enum key="none"></enum></enums>',
    '<enums domain="counterparty_type"><enum key=""/>',
    '<codes domain="grade"><enum key="df"/></codes>',
    '<enums domain="grade"><enum key="P1"/><group><enum key="P2"/></group></enums>',
    '<enums domain="currency"><enum key="EUR"/><enum key=""/></enums>',
    '<enums><enum key="North"/></enums>',
    '<!DOCTYPE enums SYSTEM "made-up.dtd" [<!ENTITY best "S1">]><enums domain="grade"><enum key="&best;"/></enums>',
    '<enums xmlns="urn:made-up" domain="rating_type"><enum key="Oak"/><x:enum key="north"/><enum key="Öst"/></enums>',
]
XML_TEXTS = [
    "Oak",
    "oak ",
    "",
    " ",
    "a;b",
    "a&#10;b",
    "a&#13;",
    "O<!-- <id>0</id> -->ak",
    "<![CDATA[<!DOCTYPE &]]>",
]
XML_TEXTS += ["Farm &amp; Craft", "Ba<i>ignored</i>nk", "&#x1D518;", "Bank", "Oak"]
XML_IDS = ["HOT", "HOT", "", "007", "a", "a ", "B&amp;&lt;5>", "NEW"]
XML_NUMBERS = [
    "1",
    "1",
    "+2",
    "003",
    "4",
    "77",
    "-5",
    " 6",
    "7.0",
    "",
    "9223372036854775807",
    "9223372036854775808",
]
XML_AMOUNTS = [
    "1",
    "+1.5",
    "-0.25",
    "1.234",
    "1,5",
    ".5",
    "5.",
    "1e3",
    " 1",
    "",
    "9" * 16 + ".99",
    "9" * 17,
]


class _RandomDataGenerator(random.Random):
    def table(self, num_rows: int, **columns: tuple[pa.DataType, list]) -> pa.Table:
        sampled = pa.table(
            {
                name: pa.array(self.choices(pool, k=num_rows), dtype)
                for name, (dtype, pool) in columns.items()
            }
        )
        return pa.concat_tables([sampled, sampled.take([0] * 25 + list(range(10)))])

    def lines(self, num_rows: int, separator: str, *pools: list[str]) -> pa.Table:
        def generate_line() -> str:
            fields = [self.choice(pool) for pool in pools]
            variants = [fields] * 12 + [
                fields[:-1],
                [*fields, "extra"],
                [*fields, "", ""],
                [*fields, "", "\x02"],
            ]
            return separator.join(self.choice(variants))

        raw_lines = [generate_line() for _ in range(num_rows)] + [
            "",
            separator * 2,
            "a|b|c",
        ] * 3
        file_names = [f"{i}.csv" for i in range(40)]
        return self.table(
            num_rows,
            file_name=(TEXT, file_names),
            received_at=(TIME, TIMES),
            raw_line=(TEXT, raw_lines),
        )

    def element(self, tag: str, pool: list[str]) -> str:
        """Generate an XML element that may be missing, empty, repeated or also nested in an unknown element."""
        first, second = (f"<{tag}>{self.choice(pool)}</{tag}>" for _ in range(2))
        return self.choice(
            [first] * 9
            + ["", f"<{tag}/>", first + second, f"<desk>{second}</desk>\n {first}"]
        )

    def listed(self, wrapper: str, tag: str, generate_content) -> str:
        items = "".join(
            f"<{tag}>{generate_content()}</{tag}>" for _ in range(self.randrange(4))
        )
        return self.choice([f"<{wrapper}>{items}</{wrapper}>"] * 5 + [""])

    def counterparty_content(self) -> str:
        def generate_rating() -> str:
            pools = {
                "grade": GRADES,
                "type": XML_TEXTS,
                "validFrom": DAY_TEXTS,
                "validTo": DAY_TEXTS,
            }
            return "".join(self.element(tag, pool) for tag, pool in pools.items())

        def generate_counterparty() -> str:
            fields = (
                self.element("id", XML_IDS)
                + self.element("name", XML_TEXTS)
                + self.element("type", XML_TEXTS)
            )
            return f'<counterparty kind="x">{fields}{self.listed("ratings", "rating", generate_rating)}</counterparty>'

        return "".join(generate_counterparty() for _ in range(self.randrange(4)))

    def loan_content(self) -> str:
        def generate_money(tag: str) -> str:
            return self.element(
                tag,
                [
                    self.element("amount", XML_AMOUNTS)
                    + self.element("currency", XML_TEXTS)
                ],
            )

        def generate_id_and_dates() -> str:
            pools = {"id": XML_NUMBERS, "startDate": DAY_TEXTS, "endDate": DAY_TEXTS}
            return "".join(self.element(tag, pool) for tag, pool in pools.items())

        drawings = self.listed(
            "drawings",
            "drawing",
            lambda: generate_id_and_dates() + generate_money("outstanding"),
        )
        return (
            drawings
            + generate_id_and_dates()
            + self.element("countpartyId", XML_IDS)
            + generate_money("committment")
            + generate_money("undrawn")
        )

    def documents(self, num_rows: int, root: str, generate_content) -> pa.Table:
        def generate_document() -> str:
            xml = f"<{root}>{generate_content()}</{root}>"
            valid = [
                xml,
                f'<?xml version="1.0" encoding="UTF-8"?>\n<!-- <!DOCTYPE x> -->{xml}\n',
            ]
            for namespace_attr in [
                'xmlns="http://made.up/a"',
                'xmlns:x="http://made.up/b"',
                "",
            ]:
                valid.append(
                    xml.replace(
                        f"<{root}>",
                        f"<{root} {namespace_attr}><x:note/><x:id>0</x:id>",
                        1,
                    )
                )
            invalid = [
                "",
                xml[:-3],
                xml + "junk",
                xml * 2,
                f"<{root}>&</{root}>",
                f"<notice>{xml}</notice>",
            ]
            return self.choice(
                valid * 3
                + invalid
                + [f'<!-- c --><!DOCTYPE {root} [<!ENTITY e "x">]>{xml}']
            )

        return pa.table(
            {
                "file_name": [f"{i}.xml" for i in range(num_rows)],
                "received_at": pa.array(self.choices(TIMES, k=num_rows), TIME),
                "xml_text": [generate_document() for _ in range(num_rows)],
            }
        )


def generate_edge_case_tables(seed: int = 0) -> dict[str, pa.Table]:
    generator = _RandomDataGenerator(seed)
    money_values = [
        {"amount": amount, "currency": code}
        for amount in [*AMOUNTS, None]
        for code in [*CURRENCIES, None]
    ]
    xml_invalid_money = {"amount": AMOUNTS[0], "currency": "\x01"}
    money_spec = (MONEY_TYPE, [*money_values, xml_invalid_money] + [None] * 5)
    date_spec = (pa.date32(), [*DAYS, None, None])
    foreign_key_spec = (TEXT, [*IDS, *["ORPHAN"] * 3, None])
    date_text_spec = (TEXT, [*DAY_TEXTS, "2024-06-30\n", None])
    rare_ids = [f"R{i}" for i in range(12)]
    return {
        "counterparty_lines": generator.lines(
            150, ";", IDS * 2 + rare_ids + ["NEW"], [*NAMES, "\x01"], TYPES
        ),
        "rating_lines": generator.lines(
            300,
            ";",
            IDS * 6 + rare_ids[:6] + ["ORPHAN"] * 18,
            AGENCIES * 20 + ["\x01"],
            GRADES,
            DAY_TEXTS,
            DAY_TEXTS,
        ),
        "person_lines": generator.lines(120, ",", PERSON_IDS, NAMES, NAMES),
        "knowledge_lines": generator.lines(700, ",", PERSON_IDS, TOPICS, LEVELS),
        "interest_lines": generator.lines(
            400, ",", PERSON_IDS, [*TOPICS, *["Chess"] * 6]
        ),
        "counterparties": generator.table(
            100,
            counterparty_id=(TEXT, IDS * 2 + rare_ids + ["LONE"]),
            counterparty_name=(TEXT, [*NAMES, "Oak\r\n&\nAsh", None]),
            counterparty_type=(TEXT, [*TYPES, None]),
        ),
        "ratings": generator.table(
            1200,
            counterparty_id=foreign_key_spec,
            rating_type=(TEXT, [*AGENCIES, None]),
            grade=(TEXT, [*GRADES, None]),
            valid_from=date_text_spec,
            valid_till=date_text_spec,
            received_at=(TIME, RATING_TIMES),
        ),
        "loans": generator.table(
            200,
            loan_id=(pa.int64(), list(range(-5, 70))),
            start_date=date_spec,
            end_date=date_spec,
            counterparty_id=foreign_key_spec,
            commitment=money_spec,
            undrawn=money_spec,
            received_at=(TIME, TIMES[1:4]),
        ),
        "drawings": generator.table(
            600,
            drawing_id=(pa.int64(), list(range(-5, 300))),
            loan_id=(pa.int64(), [1] * 30 + list(range(30, 80)) + [None] * 4),
            outstanding=money_spec,
            start_date=date_spec,
            end_date=date_spec,
            received_at=(TIME, TIMES[:3]),
        ),
        "counterparty_documents": generator.documents(
            90, "counterparties", generator.counterparty_content
        ),
        "loan_documents": generator.documents(90, "loan", generator.loan_content),
        "code_lists": pa.table(
            {
                "file_name": [f"{n}.xml" for n in range(len(CODE_LISTS))],
                "xml_text": CODE_LISTS,
            }
        ),
        "customer": pa.table(
            {"c_custkey": [1, 2, 3, 10], "c_name": ["Ana", None, "", "a, b)"]}
        ),
        "orders": pa.table(
            {
                "o_orderkey": list(range(80)),
                "o_custkey": generator.choices([1, 1, 1, 2, 10, 99, None], k=80),
                "o_orderstatus": generator.choices(["O", "", None], k=80),
            }
        ),
        "lineitem": generator.table(
            200,
            l_orderkey=(pa.int64(), [9] * 30 + list(range(40, 90))),
            l_linenumber=(pa.int32(), [2, 10, -1, None]),
            l_partkey=(pa.int64(), [9, 100, None]),
            l_returnflag=(TEXT, ["A", "a", None]),
        ),
    }


def write_data_folder(data_dir: Path, tables: dict[str, pa.Table]) -> str:
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)
