"""SQL expressions that split a CSV record and parse its fields into typed values.

``from_csv`` and plain casts are too lenient for input validation: they accept stray quotes, ``1e3``
and a bare year as a date. These expressions accept only the documented formats. They are built
as SQL strings because a feed for ten tables needs hundreds of them.
"""

from __future__ import annotations

from shelfline.functions.text import sql_string

# A field is either fully quoted, with inner quotes doubled, or contains no quotes or commas. Possessive
# quantifiers prevent a JVM stack overflow on long fields.
_QUOTED, _BARE = r'(?:[^"]++|"")*+', r'[^",]*+'
_RECORD_PATTERN = rf'\A(?:(?:"{_QUOTED}"|{_BARE}),)++\z'
_FIELD_PATTERN = rf'"?+((?<="){_QUOTED}|{_BARE})"?+,'

# Accepted format for each type. The subsequent cast validates ranges, calendar dates and any unlisted type.
_INTEGER_PATTERN = r"[+-]?[0-9]+"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
_TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "decimal": _INTEGER_PATTERN + r"(?:\.[0-9]+)?",
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN
    + r"(?: (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?",
}


def split_record(record: str) -> str:
    """Return SQL that splits a record into fields and strips their outer quotes. Malformed records yield null."""
    terminated = f"concat({record}, ',')"
    return f"""CASE WHEN NOT contains({record}, '"') THEN split({record}, ',', -1)
                    WHEN {terminated} RLIKE {sql_string(_RECORD_PATTERN)}
                    THEN regexp_extract_all({terminated}, {sql_string(_FIELD_PATTERN)}, 1) END"""


def parse_field(field: str, sql_type: str) -> str:
    """Return SQL that parses a field from ``split_record`` as ``sql_type``. Empty or invalid fields yield null."""
    if sql_type == "string":
        return f"""IF({field} = '', NULL, replace({field}, '""', '"'))"""
    return parse_as_type(field, sql_type)


def parse_as_type(text: str, sql_type: str) -> str:
    """Return SQL that casts ``text`` to ``sql_type``, or null if invalid. Decimals round half away from zero."""
    if sql_type == "string":
        return text
    pattern = sql_string(
        rf"\A *{_TYPE_PATTERNS.get(sql_type.partition('(')[0], '.+')} *\z"
    )
    return f"CASE WHEN {text} RLIKE {pattern} THEN try_cast(trim({text}) AS {sql_type}) END"
