"""Compare the XML document queries with a DOM-based reference implementation."""

import re
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from xml.dom import expatbuilder, minidom
from xml.parsers.expat import ExpatError

from recordnest.equivalent_sql import get_equivalent_sql, load_named_sql
from recordnest.plans.counterparties.documents import (
    counterparty_documents_load,
    documents_to_delimited,
    received_counterparties,
    refreshed_rating_lists,
)
from recordnest.plans.counterparties.register import documents_register_diff
from recordnest.plans.feeds.loading import load_ratings
from recordnest.plans.loans.documents import loan_documents_load, loan_documents_merge
from recordnest.plans.quality.codes import code_list_check, unknown_code_summary
from recordnest.plans.quality.delivery import xml_delivery_import
from recordnest.plans.quality.documents import (
    xml_document_validation,
    xml_path_inventory,
)
from tests.support import assert_same_rows, sql_rows


def parse_root(xml_text, allow_doctype=False):
    try:
        document = expatbuilder.parseString(xml_text, namespaces=False)
    except ExpatError:
        return None
    return document.documentElement if allow_doctype or not document.doctype else None


def iter_roots(data_dir, table, tag):
    for file_name, *rest, xml_text in sql_rows(data_dir, f"FROM {table}"):
        if (
            root := parse_root(xml_text, allow_doctype=table == "code_lists")
        ) and root.tagName == tag:
            yield file_name, *rest, root


def children(parent, *path):
    """Return all elements matching the last tag in the path, following the first match for each earlier tag."""
    matches = [node for node in parent.childNodes if node.nodeName == path[0]]
    return children(matches[0], *path[1:]) if matches and path[1:] else matches


def text(parent, *path):
    for element in children(parent, *path):
        return "".join(
            node.data for node in element.childNodes if isinstance(node, minidom.Text)
        )
    return None


def as_date(value):
    try:
        return (
            date.fromisoformat(value)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", value or "", re.ASCII)
            else None
        )
    except ValueError:
        return None


def parse_id(value):
    return (
        int(value)
        if re.fullmatch("[+-]?[0-9]+", value or "") and -(2**63) <= int(value) < 2**63
        else None
    )


def parse_money(parent, tag):
    amount = text(parent, tag, "amount") or ""
    is_valid_amount = re.fullmatch("[+-]?[0-9]{1,16}([.][0-9]{1,2})?", amount)
    return Decimal(amount) if is_valid_amount else None, text(parent, tag, "currency")


def parse_term(parent):
    return as_date(text(parent, "startDate")), as_date(text(parent, "endDate"))


def counterparties(data_dir):
    """Yield ((received_at, file_name, position), [id, name, type], ratings) for each counterparty element."""
    for file_name, received_at, root in iter_roots(
        data_dir, "counterparty_documents", "counterparties"
    ):
        for position, element in enumerate(children(root, "counterparty"), 1):
            ratings = [
                [text(rating, tag) for tag in ("grade", "type", "validFrom", "validTo")]
                for rating in children(element, "ratings", "rating")
            ]
            yield (received_at, file_name, position), [
                text(element, tag) for tag in ("id", "name", "type")
            ], ratings


def parse_rating_dates(ratings):
    return [
        (grade, agency, as_date(valid_from), as_date(valid_to))
        for grade, agency, valid_from, valid_to in ratings
    ]


def codes(data_dir, domain):
    return {
        enum.getAttribute("key")
        for _, root in iter_roots(data_dir, "code_lists", "enums")
        for enum in children(root, "enum")
        if root.getAttribute("domain") == domain and enum.hasAttribute("key")
    }


def test_received_counterparties(spark, any_data):
    expected = [
        (*metadata[1:], *fields, parse_rating_dates(ratings))
        for metadata, fields, ratings in counterparties(any_data)
    ]
    assert_same_rows(received_counterparties(spark, any_data), expected)


def test_counterparty_documents_load(spark, any_data):
    expected = [
        (*metadata[1:], position, *fields, *rating)
        for metadata, fields, ratings in counterparties(any_data)
        for position, rating in list(enumerate(parse_rating_dates(ratings), 1))
        or [(0, [None] * 4)]
    ]
    assert_same_rows(counterparty_documents_load(spark, any_data), expected)


def test_refreshed_rating_lists(spark, any_data):
    feed_ratings = defaultdict(list)
    for key, *rating_fields in sorted(
        sql_rows(any_data, get_equivalent_sql(load_ratings))
    ):
        feed_ratings[key].append(";".join(rating_fields))
    expected = [
        (
            *metadata[1:],
            *fields,
            len(ratings),
            len(feed_ratings[fields[0]]),
            f"[{', '.join(feed_ratings[fields[0]])}]",
        )
        for metadata, fields, ratings in counterparties(any_data)
    ]
    assert_same_rows(refreshed_rating_lists(spark, any_data), expected)


def test_documents_to_delimited(spark, any_data):
    def format_line(values):
        tokens = [value or "" for value in values]
        can_round_trip = (
            values[0] is not None
            and tokens[-1]
            and not re.search("[;\r\n]", "".join(tokens))
        )
        return ";".join(tokens) if can_round_trip else None

    expected = []
    for _, fields, ratings in counterparties(any_data):
        if format_line(fields):
            expected.append(("counterparty", format_line(fields)))
            expected += [
                ("rating", format_line([fields[0], agency, grade, *dates]))
                for grade, agency, *dates in ratings
            ]
    assert_same_rows(
        documents_to_delimited(spark, any_data), [row for row in expected if row[1]]
    )


def test_documents_register_diff(spark, any_data):
    latest = {
        fields[0]: tuple(fields[1:])
        for _, fields, _ in sorted(counterparties(any_data))
        if fields[0] is not None
    }
    stored = defaultdict(list)
    for key, *attributes in sql_rows(any_data, "FROM counterparties"):
        stored[key].append(tuple(attributes))

    def get_diff_status(key):
        if key not in latest or not stored[key]:
            return "only_documents" if key in latest else "only_stored"
        if latest[key] in stored[key]:
            return "same"
        return "type_differs" if latest[key][0] in dict(stored[key]) else "name_differs"

    expected = [
        (key, get_diff_status(key), *latest.get(key, (None, None)), len(stored[key]))
        for key in {*latest, *stored}
    ]
    assert_same_rows(documents_register_diff(spark, any_data), expected)


def test_loan_documents_load(spark, any_data):
    expected = []
    for file_name, _, root in iter_roots(any_data, "loan_documents", "loan"):
        loan = (
            parse_id(text(root, "id")),
            *parse_term(root),
            text(root, "countpartyId"),
        )
        amounts = (*parse_money(root, "committment"), *parse_money(root, "undrawn"))
        drawings = [
            (
                parse_id(text(drawing, "id")),
                *parse_money(drawing, "outstanding"),
                *parse_term(drawing),
            )
            for drawing in children(root, "drawings", "drawing")
        ]
        for position, drawing in list(enumerate(drawings, 1)) or [(0, [None] * 5)]:
            expected.append((file_name, position, *loan, *amounts, *drawing))
    assert_same_rows(loan_documents_load(spark, any_data), expected)


def test_loan_documents_merge(spark, any_data):
    stored = dict(
        sql_rows(
            any_data,
            f"SELECT loan_id, commitment.amount FROM ({load_named_sql('current_loans')})",
        )
    )
    merged = {loan_id: ("stored", amount, []) for loan_id, amount in stored.items()}
    drawings_sql = f"SELECT loan_id, drawing_id, outstanding.amount FROM ({load_named_sql('current_drawings')})"
    for loan_id, *drawing in sql_rows(any_data, drawings_sql):
        if loan_id in merged:
            merged[loan_id][2].append(drawing)
    for _, _, root in sorted(
        iter_roots(any_data, "loan_documents", "loan"), key=lambda row: (row[1], row[0])
    ):
        if (loan_id := parse_id(text(root, "id"))) is not None:
            elements = children(root, "drawings", "drawing")
            drawings = [
                (parse_id(text(drawing, "id")), parse_money(drawing, "outstanding")[0])
                for drawing in elements
            ]
            merged[loan_id] = (
                "replaced" if loan_id in stored else "inserted",
                parse_money(root, "committment")[0],
                drawings,
            )
    expected = [
        (loan_id, origin, amount, *drawing)
        for loan_id, (origin, amount, drawings) in merged.items()
        for drawing in drawings or [(None, None)]
    ]
    assert_same_rows(loan_documents_merge(spark, any_data), expected)


def test_xml_delivery_import(spark, any_data):
    valid_codes = {
        domain: {None, *codes(any_data, domain)}
        for domain in ("counterparty_type", "rating_type", "grade")
    }
    results = {}
    for (_, file_name, _), (key, _, party_type), ratings in sorted(
        counterparties(any_data)
    ):
        used_codes = [
            ("counterparty_type", party_type),
            *[pair for r in ratings for pair in zip(("grade", "rating_type"), r)],
        ]
        status = (
            "accepted"
            if all(value in valid_codes[domain] for domain, value in used_codes)
            else "unknown_code"
        )
        results["counterparty", key] = (file_name, len(ratings), status)
    borrower_statuses = {
        key: "accepted" for key, *_ in sql_rows(any_data, "FROM counterparties")
    }
    borrower_statuses |= {
        key: row[-1].replace("unknown_code", "borrower_refused")
        for (_, key), row in results.items()
    }
    borrower_statuses.pop(None, None)
    currencies = {None, *codes(any_data, "currency")}
    for file_name, _, root in sorted(
        iter_roots(any_data, "loan_documents", "loan"), key=lambda row: (row[1], row[0])
    ):
        drawings, loan_id = children(root, "drawings", "drawing"), parse_id(
            text(root, "id")
        )
        amounts = [
            parse_money(root, "committment"),
            parse_money(root, "undrawn"),
            *[parse_money(d, "outstanding") for d in drawings],
        ]
        has_valid_currencies = all(currency in currencies for _, currency in amounts)
        status = (
            borrower_statuses.get(text(root, "countpartyId"), "borrower_unknown")
            if has_valid_currencies
            else "unknown_code"
        )
        results["loan", loan_id] = (file_name, len(drawings), status)
    expected = [
        (record_type, str(key), *rest)
        for (record_type, key), rest in results.items()
        if key is not None
    ]
    assert_same_rows(xml_delivery_import(spark, any_data), expected)


def test_xml_document_validation(spark, any_data):
    def validate_document(root, tag):
        if root is None or root.tagName != tag:
            return "wrong_root" if root else "malformed", None
        records = [root] if tag == "loan" else children(root, "counterparty")
        date_strings = [
            "".join(
                node.data
                for node in element.childNodes
                if isinstance(node, minidom.Text)
            )
            for name in ("validFrom", "validTo", "startDate", "endDate")
            for element in root.getElementsByTagName(name)
        ]
        if not all(text(record, "id") for record in records):
            return "missing_id", len(records)
        return "ok" if all(map(as_date, date_strings)) else "bad_date", len(records)

    expected = [
        (table, file_name, *validate_document(parse_root(document), tag))
        for table, tag in [
            ("counterparty_documents", "counterparties"),
            ("loan_documents", "loan"),
        ]
        for file_name, _, document in sql_rows(any_data, f"FROM {table}")
    ]
    assert_same_rows(xml_document_validation(spark, any_data), expected)


def test_xml_path_inventory(spark, any_data):
    def get_element_path(node):
        return (
            f"{get_element_path(node.parentNode)}/{node.tagName}"
            if node.parentNode
            else ""
        )

    elements_by_path = defaultdict(list)
    for table in ("counterparty_documents", "loan_documents"):
        for (document,) in sql_rows(any_data, f"SELECT xml_text FROM {table}"):
            for element in (
                root.ownerDocument.getElementsByTagName("*")
                if (root := parse_root(document))
                else []
            ):
                elements_by_path[table, get_element_path(element)].append(element)
    expected = [
        (
            *key,
            len({element.ownerDocument for element in elements}),
            len(elements),
            max(Counter(element.parentNode for element in elements).values()),
        )
        for key, elements in elements_by_path.items()
    ]
    assert_same_rows(xml_path_inventory(spark, any_data), expected)


def test_code_list_check(spark, any_data):
    valid_types = codes(any_data, "counterparty_type")
    expected = [
        (key, party_type, party_type in valid_types)
        for key, _, party_type in sql_rows(any_data, "FROM counterparties")
    ]
    assert_same_rows(code_list_check(spark, any_data), expected)


def test_unknown_code_summary(spark, any_data):
    domains = {
        "counterparties.counterparty_type": "counterparty_type",
        "ratings.rating_type": "rating_type",
        "ratings.grade": "grade",
        "loans.commitment.currency": "currency",
        "drawings.outstanding.currency": "currency",
    }
    expected = []
    for field, domain in domains.items():
        valid_codes = {None, *codes(any_data, domain)}
        counts = sql_rows(
            any_data,
            f"SELECT {field}, count(*) FROM {field.partition('.')[0]} GROUP BY ALL",
        )
        expected += [
            (field, code, count) for code, count in counts if code not in valid_codes
        ]
    assert_same_rows(unknown_code_summary(spark, any_data), expected)
