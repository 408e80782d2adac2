"""Definitions of the feeds, document formats and tables used by the jobs."""

from recordnest.sources.delimited import Feed
from recordnest.sources.documents import DocumentFormat
from recordnest.sources.tables import Table

MONEY = "struct<amount: decimal(18,2), currency: string>"

COUNTERPARTY_LINES = Feed(
    "counterparty_lines",
    ";",
    ("counterparty_id", "counterparty_name", "counterparty_type"),
)
RATING_LINES = Feed(
    "rating_lines",
    ";",
    ("counterparty_id", "rating_type", "grade", "valid_from", "valid_till"),
)
PERSON_LINES = Feed(
    "person_lines", ",", ("person_id", "forename", "surname"), integers=("person_id",)
)
KNOWLEDGE_LINES = Feed(
    "knowledge_lines",
    ",",
    ("person_id", "topic", "skill_level"),
    integers=("person_id",),
)
INTEREST_LINES = Feed(
    "interest_lines", ",", ("person_id", "topic"), integers=("person_id",)
)

COUNTERPARTY_FEEDS = (COUNTERPARTY_LINES, RATING_LINES)
STAFF_FEEDS = (PERSON_LINES, KNOWLEDGE_LINES, INTEREST_LINES)
FEEDS = COUNTERPARTY_FEEDS + STAFF_FEEDS

COUNTERPARTIES = Table(
    "counterparties",
    "counterparty_id string, counterparty_name string, counterparty_type string",
)
RATINGS = Table(
    "ratings",
    """counterparty_id string, rating_type string, grade string, valid_from string, valid_till string,
    received_at timestamp""",
)
LOANS = Table(
    "loans",
    f"""loan_id bigint, start_date date, end_date date, counterparty_id string,
    commitment {MONEY}, undrawn {MONEY}, received_at timestamp""",
)
DRAWINGS = Table(
    "drawings",
    f"""drawing_id bigint, loan_id bigint, outstanding {MONEY}, start_date date, end_date date,
    received_at timestamp""",
)

# Validity dates stay as strings because some jobs pass them through unchanged.
COUNTERPARTY_DOCUMENTS = DocumentFormat(
    "counterparty_documents",
    root="counterparties",
    schema="""counterparty array<struct<
        id: string, name: string, type: string,
        ratings: struct<rating: array<struct<grade: string, type: string, validFrom: string, validTo: string>>>>>""",
)
# "countpartyId" and "committment" are misspelled in the source format.
LOAN_DOCUMENTS = DocumentFormat(
    "loan_documents",
    root="loan",
    schema=f"""id bigint, startDate date, endDate date, countpartyId string,
        committment {MONEY}, undrawn {MONEY},
        drawings struct<drawing: array<struct<
            id: bigint, outstanding: {MONEY}, startDate: date, endDate: date>>>""",
)
CODE_LISTS = DocumentFormat(
    "code_lists",
    root="enums",
    schema="_domain string, enum array<struct<_key: string>>",
    allow_doctype=True,
)


def feed_named(name: str) -> Feed:
    """Look up a standard feed by name."""
    feeds = {feed.name: feed for feed in FEEDS}
    if name not in feeds:
        raise ValueError(f"Unknown feed {name!r}; expected one of {', '.join(feeds)}")
    return feeds[name]
