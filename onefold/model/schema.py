"""Dataclasses for declaring table schemas and constraints."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A column definition. `max_length` is measured in code points."""

    name: str
    type: str = "string"
    required: bool = False
    max_length: int | None = None


@dataclass(frozen=True)
class CheckConstraint:
    """A SQL predicate that every row must satisfy. `name` identifies the check and `breach` labels a violation."""

    name: str
    sql: str
    breach: str


@dataclass(frozen=True)
class Table:
    """The schema and constraints of a stored table.

    Parquet enforces no constraints. The jobs maintain them, and `onefold.quality.constraints` turns
    them into data quality checks for externally produced rows.
    """

    name: str
    layer: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    id_column: str | None = None
    conditions: tuple[CheckConstraint, ...] = ()
    foreign_keys: tuple[tuple[str, "Table"], ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def pick(self, *names: str) -> tuple[Field, ...]:
        """Return the named fields, for reuse in another table definition."""
        fields_by_name = {field.name: field for field in self.fields}
        return tuple(fields_by_name[name] for name in names)


def required_integer_fields(*names: str) -> tuple[Field, ...]:
    """Return required bigint fields, for ids and counts."""
    return tuple(Field(name, "bigint", required=True) for name in names)
