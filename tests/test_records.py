"""Test import row parsing and type casting against a character-by-character reference parser.

The malformed records are synthetic test data.
"""

from __future__ import annotations

import itertools
import random
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

from shelfline import Database
from shelfline.shop import EDITIONS, STORED_TABLES
from shelfline.sources.feeds import parse_records
from tests.awkward import EDGE_CASE_FIELDS, generate_edge_case_records
from tests.support import make_import_row

SPECS = {spec.name: spec for spec in STORED_TABLES}


def reference_split_csv(text):
    fields, state = [[]], "start"
    for character in text:
        if character == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif state == "quoted" or (state == "closed" and character == '"'):
            fields[-1].append(character)
            state = "quoted"
        elif character == ",":
            fields.append([])
            state = "start"
        elif character == '"' or state == "closed":
            return None
        else:
            fields[-1].append(character)
            state = "bare"
    return None if state == "quoted" else ["".join(field) for field in fields]


def reference_parse_value(text, sql_type):
    if sql_type == "string":
        return text
    text = text.strip(" ")
    if sql_type in ("int", "bigint") and re.fullmatch(r"[+-]?[0-9]+", text):
        limit = 2**31 if sql_type == "int" else 2**63
        return int(text) if -limit <= int(text) < limit else None
    if sql_type.startswith("decimal") and re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text):
        precision, scale = map(int, re.findall("[0-9]+", sql_type))
        with localcontext() as context:
            context.prec = 100
            value = Decimal(text).quantize(Decimal(10) ** -scale, ROUND_HALF_UP)
        return value if abs(value) < 10 ** (precision - scale) else None
    time_patterns = {
        "date": "",
        "timestamp_ntz": "(?: ([0-9]{2}):([0-9]{2}):([0-9]{2}))?",
    }
    date_pattern = "([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})"
    if sql_type in time_patterns and (
        match := re.fullmatch(date_pattern + time_patterns[sql_type], text)
    ):
        try:
            value = datetime(*map(int, match.groups("0")))
        except ValueError:
            return None
        return value.date() if sql_type == "date" else value
    return None


def reference_parse_record(row):
    """Return ``(error, invalid column, non-null values)``, reporting only parse and cast errors."""
    spec = SPECS.get(row["table_name"])
    fields = (
        None
        if spec is None or row["csv_text"] is None
        else reference_split_csv(row["csv_text"])
    )
    if fields is None:
        return "malformed", None, {}
    column_names = (
        spec.column_names
        if row["column_list"] is None
        else row["column_list"].split(",")
    )
    if (
        not len(fields)
        == len(column_names)
        == len(set(column_names) & set(spec.column_names))
    ):
        return "malformed", None, {}
    raw_values = dict(zip(column_names, fields))
    values = {}
    for column in spec.columns:
        if raw_values.get(column.name):
            values[column.name] = reference_parse_value(
                raw_values[column.name], column.type
            )
            if values[column.name] is None:
                return "mistyped", column.name, {}
        elif column.name not in raw_values and column.default is not None:
            values[column.name] = column.default
    return None, None, values


def assert_parsing_matches_reference(spark, folder, specs=STORED_TABLES):
    column_names = {name for spec in specs for name in spec.column_names}
    for row in (
        parse_records(Database(spark, folder)["import_rows"], specs)
        .toArrow()
        .to_pylist()
    ):
        parse_error = (
            row["fault"] if row["fault"] in ("malformed", "mistyped") else None
        )
        values = {name: row[name] for name in column_names if row[name] is not None}
        assert (parse_error, row["bad_column"], values) == reference_parse_record(
            row
        ), row["csv_text"]


def test_malformed_records_for_all_tables(spark, shop):
    assert_parsing_matches_reference(
        spark, shop(import_rows=generate_edge_case_records(random.Random(3), 5000, 100))
    )


def test_edge_case_values_in_every_column(spark, shop):
    columns = [
        (spec.name, name) for spec in STORED_TABLES for name in spec.column_names
    ]
    rows = [
        make_import_row(table, name, field)
        for table, name in columns
        for field in EDGE_CASE_FIELDS
    ]
    assert_parsing_matches_reference(spark, shop(import_rows=rows))


def test_all_short_combinations_of_quotes_commas_and_newlines(spark, shop):
    csv_texts = [
        "".join(characters)
        for length in range(8)
        for characters in itertools.product('",\n', repeat=length)
    ]
    column_lists = ["name", "name,email", "name,email,phone"]
    rows = [
        make_import_row("publishers", column_list, text)
        for text in csv_texts
        for column_list in column_lists
    ]
    assert_parsing_matches_reference(spark, shop(import_rows=rows))


def test_very_long_fields_are_not_truncated(spark, shop):
    csv_texts = [
        '1,1,1,"' + 'a"",' * 300_000 + '"',
        '"",' * 300_000,
        '"' + "a" * 1_000_000,
    ]
    rows = [make_import_row("book_editions", None, text) for text in csv_texts]
    assert_parsing_matches_reference(spark, shop(import_rows=rows), [EDITIONS])
