"""Merge the import and change request feeds into one ordered sequence of statements."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from shelfline.operators.numbering import add_sorted_row_numbers
from shelfline.schema import TableSpec
from shelfline.sources.feeds import parse_records
from shelfline.sources.scratch import ScratchSpace


@dataclass(frozen=True)
class ChangeScript:
    """Statements numbered by ``seq``, with their parsed import ``records`` and change ``requests``."""

    statements: DataFrame
    records: DataFrame
    requests: DataFrame

    def between(self, first: int, last: int) -> ChangeScript:
        in_range = col("seq").between(first, last)
        return ChangeScript(
            self.statements.filter(in_range),
            self.records.filter(in_range),
            self.requests.filter(in_range),
        )

    def without(self, statements: DataFrame) -> ChangeScript:
        dfs = (self.statements, self.records, self.requests)
        return ChangeScript(*(df.join(statements, "seq", "left_anti") for df in dfs))


def read_script(
    import_rows: DataFrame,
    requests: DataFrame,
    specs: Sequence[TableSpec],
    scratch: ScratchSpace,
    first: int = 1,
) -> ChangeScript:
    """Build a change script from deduplicated feed rows, with sequence numbers starting at ``first``.

    Statements are ordered by time, then inserts before requests, then by id. Each import batch is one insert
    statement, issued when its last row was received. Each change request is its own statement.
    """
    inserts = import_rows.groupBy(col("batch_id").alias("statement_id")).agg(
        F.max("received_at").alias("issued_at"), count("*").alias("n_rows")
    )
    unordered_statements = inserts.selectExpr(
        "'import_rows' AS feed", "'insert' AS op", "*"
    ).union(
        requests.selectExpr("'change_requests'", "op", "change_id", "changed_at", "1")
    )
    statements = add_sorted_row_numbers(
        unordered_statements,
        ["issued_at", desc("feed"), "statement_id"],
        "seq",
        scratch,
        first,
    )

    def add_seq(rows: DataFrame, feed: str, id_column: str) -> DataFrame:
        seq_lookup = statements.filter(col("feed") == feed).selectExpr(
            f"statement_id AS {id_column}", "seq"
        )
        return rows.join(seq_lookup, id_column)

    records = parse_records(add_seq(import_rows, "import_rows", "batch_id"), specs)
    requests = add_seq(requests, "change_requests", "change_id")
    return ChangeScript(
        statements,
        *scratch.tables([records.sortWithinPartitions("table_name", "seq"), requests]),
    )
