"""Classes for declaring table schemas and constraints.

Parquet enforces no constraints, so rules are plain metadata. ``operators.constraints`` turns them
into Spark plans, and ``shop`` declares the shop's own tables. A migration saves the updated spec
with the table, so jobs read specs from the database.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class ColumnSpec:
    """A column with its Spark SQL type. ``width`` is the maximum length in code points, excluding trailing spaces.

    An insert without a column list supplies only the ``positional`` columns. A ``generated`` key
    auto-increments when an insert omits it, but not when it is explicitly null.
    """

    name: str
    type: str
    required: bool = False
    width: int | None = None
    default: int | None = None
    positional: bool = True
    generated: bool = False


@dataclass(frozen=True)
class RowRule:
    """A row-level check constraint. A row violates it when the SQL condition is false; null passes."""

    name: str
    column: str
    condition: str

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.column,)

    @property
    def broken(self) -> str:
        """A SQL predicate that is true for a violating row and false (never null) otherwise."""
        return f"(({self.condition}) IS FALSE)"


@dataclass(frozen=True)
class KeyRule:
    """A uniqueness constraint on ``columns``. Nulls compare as equal."""

    name: str
    columns: tuple[str, ...]


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key constraint: a non-null ``column`` must match the key of a row in ``parent``.

    With ``restricts``, deleting a referenced row or updating its key is blocked. Otherwise the
    constraint behaves as ON DELETE SET DEFAULT and ON UPDATE CASCADE.
    """

    column: str
    parent: str
    parent_column: str = "id"
    restricts: bool = True

    name = "foreign_key"

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.column,)


Rule = RowRule | KeyRule | ForeignKey


@dataclass(frozen=True)
class TableSpec:
    """A table's columns and rules. Rows of an ``immutable`` table can't be updated."""

    name: str
    columns: tuple[ColumnSpec, ...]
    primary_key: tuple[str, ...] = ()
    unique: tuple[KeyRule, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    checks: tuple[RowRule, ...] = ()
    immutable: bool = False

    @classmethod
    def from_dict(cls, data: Mapping) -> TableSpec:
        """Deserialize the output of ``dataclasses.asdict``, including after a JSON round trip."""
        return cls(
            data["name"],
            tuple(ColumnSpec(**column) for column in data["columns"]),
            tuple(data["primary_key"]),
            tuple(
                KeyRule(rule["name"], tuple(rule["columns"])) for rule in data["unique"]
            ),
            tuple(ForeignKey(**key) for key in data["foreign_keys"]),
            tuple(RowRule(**rule) for rule in data["checks"]),
            data["immutable"],
        )

    @property
    def column_names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def positional_names(self) -> list[str]:
        return [column.name for column in self.columns if column.positional]

    @property
    def generated_key(self) -> str | None:
        return next((column.name for column in self.columns if column.generated), None)

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for ``spark.read.schema``."""
        return ", ".join(f"{column.name} {column.type}" for column in self.columns)

    @property
    def row_rules(self) -> list[RowRule]:
        """The row-level rules, in the order in which violations are reported."""
        not_null_rules = [
            RowRule("not_null", c.name, f"{c.name} IS NOT NULL")
            for c in self.columns
            if c.required
        ]
        length_rules = [
            RowRule("length", c.name, f"length(rtrim({c.name})) <= {c.width}")
            for c in self.columns
            if c.width
        ]
        return [*not_null_rules, *length_rules, *self.checks]

    @property
    def key_rules(self) -> list[KeyRule]:
        primary_key_rules = (
            [KeyRule("primary_key", self.primary_key)] if self.primary_key else []
        )
        return [*primary_key_rules, *self.unique]

    @property
    def rules(self) -> list[Rule]:
        return [*self.row_rules, *self.key_rules, *self.foreign_keys]

    def column(self, name: str) -> ColumnSpec:
        return self.columns[self.column_names.index(name)]

    def add_column(self, column: ColumnSpec) -> TableSpec:
        """Return a copy of this spec with ``column`` appended."""
        if column.name in self.column_names:
            raise ValueError(f"{self.name} already has a column {column.name}")
        return replace(self, columns=(*self.columns, column))

    def stored_as(self, types: Mapping[str, str]) -> TableSpec:
        """Return a copy with exactly these columns and types. Undeclared columns added by a job are non-positional."""
        declared = {column.name: column for column in self.columns}
        columns = [
            declared.get(name) or ColumnSpec(name, types[name], positional=False)
            for name in types
        ]
        return replace(
            self,
            columns=tuple(
                replace(column, type=types[column.name]) for column in columns
            ),
        )

    def alter_column(self, name: str, **attributes: object) -> TableSpec:
        """Return a copy with one column's attributes, such as ``width`` or ``type``, updated."""
        altered = replace(self.column(name), **attributes)
        return replace(
            self, columns=tuple(altered if c.name == name else c for c in self.columns)
        )
