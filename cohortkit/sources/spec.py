"""Table specifications: name, schema and validation rules."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A column definition. ``dtype`` is a Spark SQL type name, and both bounds are inclusive."""

    name: str
    dtype: str
    required: bool = True
    allowed: tuple | None = None
    minimum: float | None = None
    maximum: float | None = None


@dataclass(frozen=True)
class TableSpec:
    """A table stored as ``<folder>/<name>.parquet``, which may be one file or a folder of files."""

    name: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        """The column names in schema order."""
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(f"`{field.name}` {field.dtype}" for field in self.fields)

    @property
    def text_fields(self) -> tuple[Field, ...]:
        """The fields as nullable, unvalidated strings, matching the raw message feed format."""
        return tuple(Field(name, "string", required=False) for name in self.columns)
