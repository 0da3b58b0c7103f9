"""Semantic model definitions: tables, relationships, facts, dimensions and metrics."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from dataclasses import asdict, dataclass, fields
from typing import ClassVar, TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

AGGREGATIONS = ("avg", "sum", "max", "min")


class ModelError(ValueError):
    """Raised when a definition or request is invalid for the model."""


class UnknownName(ModelError):
    """Raised when a name or synonym matches no definition."""


class AmbiguousName(ModelError):
    """Raised when a name or synonym matches multiple definitions."""

    def __init__(self, name: str, candidates: Sequence[str]):
        super().__init__(f"{name!r} may mean any of {', '.join(candidates)}")
        self.candidates = list(candidates)


@dataclass(frozen=True, kw_only=True)
class Definition:
    """Base class for model definitions. ``table`` is the table the definition belongs to."""

    kind: ClassVar[str]

    table: str
    name: str
    comment: str
    synonyms: tuple[str, ...] = ()

    @property
    def full_name(self) -> str:
        """The table-qualified name, unique among definitions of the same kind."""
        return f"{self.table}.{self.name}"


@dataclass(frozen=True, kw_only=True)
class Table(Definition):
    """A table and its key. The key must be unique if the table is the parent in a relationship."""

    kind = "table"

    key: tuple[str, ...]


@dataclass(frozen=True, kw_only=True)
class Relationship(Definition):
    """A many-to-one relationship from ``table`` to ``parent``, with ``key`` as the foreign key."""

    kind = "relationship"

    key: tuple[str, ...]
    parent: str


@dataclass(frozen=True, kw_only=True)
class Field(Definition):
    """A row-level Spark SQL expression over the table's columns."""

    expression: str


class Fact(Field):
    """A numeric field to aggregate."""

    kind = "fact"


class Dimension(Field):
    """An attribute to group by."""

    kind = "dimension"


@dataclass(frozen=True, kw_only=True)
class Metric(Definition):
    """An aggregation over a single fact from the same table."""

    kind = "metric"

    aggregation: str
    fact: str


D = TypeVar("D", bound=Definition)

_DEFINITION_TYPES = {
    kind.kind: kind for kind in (Table, Relationship, Fact, Dimension, Metric)
}
_LIST_FIELDS = ("synonyms", "key")
_MODEL_SCHEMA = pa.schema(
    [
        ("position", pa.int32()),
        *[(name, pa.string()) for name in ("kind", "table", "name", "comment")],
        *[(name, pa.list_(pa.string())) for name in _LIST_FIELDS],
        *[
            (name, pa.string())
            for name in ("parent", "expression", "aggregation", "fact")
        ],
    ]
)


class SemanticModel:
    """A validated set of definitions that can be looked up by name or synonym."""

    def __init__(self, definitions: Iterable[Definition]):
        self.definitions = tuple(definitions)
        self._check()

    def all(self, kind: type[D], table: str | None = None) -> list[D]:
        """Return all definitions of the given kind, optionally filtered by table."""
        return [
            d
            for d in self.definitions
            if isinstance(d, kind) and table in (None, d.table)
        ]

    def find(self, kind: type[D], name: str, prefer: Collection[str] = ()) -> D:
        """Resolve a name or synonym to its definition, ignoring case.

        A qualified ``table.name`` restricts the lookup to that table. Otherwise, matches from the
        tables in ``prefer`` take precedence. Raises ``AmbiguousName`` if several remain.
        """
        qualifier, _, unqualified_name = name.rpartition(".")
        table = self.find(Table, qualifier).name if qualifier else None
        matches = [
            definition
            for definition in self.all(kind, table)
            if unqualified_name.casefold()
            in map(str.casefold, (definition.name, *definition.synonyms))
        ]
        matches = [match for match in matches if match.table in prefer] or matches
        if not matches:
            raise UnknownName(
                f"The model has no {kind.__name__.lower()} called {name!r}"
            )
        if len(matches) > 1:
            raise AmbiguousName(name, [match.full_name for match in matches])
        return matches[0]

    def centre(self, tables: Collection[str]) -> tuple[str, list[Relationship]]:
        """Return the base table and the relationships needed to join all the given tables."""
        for table in sorted(
            self.all(Table), key=lambda table: table.name not in tables
        ):
            relationships = [
                rel
                for rel in self.all(Relationship, table.name)
                if rel.parent in tables
            ]
            if set(tables) <= {table.name, *(rel.parent for rel in relationships)}:
                return table.name, relationships
        raise ModelError(f"No table relates {', '.join(sorted(tables))}")

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a DataFrame with one row per definition, for display or storage."""
        rows = [
            {"position": position, "kind": definition.kind, **asdict(definition)}
            for position, definition in enumerate(self.definitions)
        ]
        return spark.createDataFrame(pa.Table.from_pylist(rows, _MODEL_SCHEMA))

    @classmethod
    def from_frame(cls, df: DataFrame) -> SemanticModel:
        """Deserialize a model from a DataFrame produced by ``to_frame``."""
        definitions = []
        for row in df.orderBy("position").collect():
            kind = _DEFINITION_TYPES[row["kind"]]
            values = row.asDict() | {
                name: tuple(row[name] or ()) for name in _LIST_FIELDS
            }
            definitions.append(
                kind(**{field.name: values[field.name] for field in fields(kind)})
            )
        return cls(definitions)

    def _check(self) -> None:
        for kind in (Table, Relationship, Field, Metric):
            for definition in self.all(kind):
                self.find(kind, definition.full_name)
        for rel in self.all(Relationship):
            if len(rel.key) != len(self.find(Table, rel.parent).key):
                raise ModelError(f"{rel.name} does not match the key of {rel.parent}")
        for metric in self.all(Metric):
            self.find(Fact, f"{metric.table}.{metric.fact}")
            if metric.aggregation not in AGGREGATIONS:
                raise ModelError(
                    f"{metric.name} must be one of {', '.join(AGGREGATIONS)}"
                )
