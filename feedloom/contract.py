"""The warehouse column contract.

One declaration drives everything that depends on the table's shape: the raw read
schema of the feed, the cleaning projection, the width and range checks, the target
types and the table definition. It is read from a small table with one row per
column (``column_name, position, raw_type, rule, rule_arg, target_type, max_length,
nullable``), so a change to the contract needs no code change.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T

CORRUPT_COLUMN = "_corrupt_record"
ID_COLUMN = "id"
KEY_COLUMN = "posting_id"
DATE_COLUMN = "date"
SEQUENCE_COLUMN = "sequence_number"

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1

CODE_TYPE = T.StructType([T.StructField("value", T.StringType())])

_RAW_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "boolean": T.BooleanType(),
    "code": CODE_TYPE,
    "array<code>": T.ArrayType(CODE_TYPE),
}

_TARGET_TYPES = {
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "date": T.DateType(),
    "boolean": T.BooleanType(),
    "varchar": T.StringType(),
    "text": T.StringType(),
}


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    position: int
    raw_type: str | None
    rule: str
    rule_arg: int | None
    target_type: str
    max_length: int | None
    nullable: bool

    @property
    def effective_raw_type(self) -> str:
        """The declared raw type, or the one the rule implies when none is declared."""
        if self.raw_type:
            return self.raw_type
        if self.rule in ("code", "integer_code"):
            return "code"
        if self.rule == "join_list":
            return "array<code>"
        if self.rule == "pass":
            return {"int": "bigint", "bigint": "bigint", "boolean": "boolean"}.get(self.target_type, "string")
        return "string"

    @property
    def spark_raw_type(self) -> T.DataType:
        return _RAW_TYPES[self.effective_raw_type]

    @property
    def width(self) -> int | None:
        """Characters kept by a clip rule: its argument, else the declared width."""
        return self.rule_arg if self.rule_arg is not None else self.max_length

    @property
    def spark_target_type(self) -> T.DataType:
        return _TARGET_TYPES[self.target_type]

    @property
    def spark_type_name(self) -> str:
        return self.spark_target_type.simpleString()


@dataclass(frozen=True)
class Contract:
    columns: tuple[ColumnSpec, ...]

    @classmethod
    def from_table(cls, table: DataFrame) -> "Contract":
        """Reads the contract from its table; it has one row per warehouse column."""
        rows = table.orderBy("position").collect()
        return cls(
            tuple(
                ColumnSpec(
                    name=r["column_name"],
                    position=int(r["position"]),
                    raw_type=r["raw_type"],
                    rule=r["rule"],
                    rule_arg=None if r["rule_arg"] is None else int(r["rule_arg"]),
                    target_type=r["target_type"],
                    max_length=None if r["max_length"] is None else int(r["max_length"]),
                    nullable=bool(r["nullable"]),
                )
                for r in rows
            )
        )

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def payload(self) -> tuple[ColumnSpec, ...]:
        """Every column the feed delivers, i.e. all but the generated id."""
        return tuple(c for c in self.columns if c.rule != "generated")

    @property
    def payload_names(self) -> list[str]:
        return [c.name for c in self.payload]

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    def with_rule(self, *rules: str) -> tuple[ColumnSpec, ...]:
        return tuple(c for c in self.columns if c.rule in rules)

    def raw_schema(self, with_corrupt: bool = True) -> T.StructType:
        """The schema to read raw feed records with, in contract order."""
        fields = [T.StructField(c.name, c.spark_raw_type) for c in self.payload]
        if with_corrupt:
            fields.append(T.StructField(CORRUPT_COLUMN, T.StringType()))
        return T.StructType(fields)

    def target_schema(self, with_id: bool = True) -> T.StructType:
        """The warehouse schema: target types in contract order."""
        cols = self.columns if with_id else self.payload
        return T.StructType(
            [T.StructField(c.name, c.spark_target_type, c.nullable) for c in cols]
        )

    def describe_rows(self) -> list[tuple]:
        """One ``(column_name, position, spark_type, max_length, nullable)`` per column."""
        return [
            (
                c.name,
                c.position,
                c.spark_type_name,
                c.max_length if c.target_type == "varchar" else None,
                c.nullable,
            )
            for c in self.columns
        ]

    def jdbc_column_types(self, only: tuple[str, ...] | None = None) -> str:
        """``createTableColumnTypes`` for a JDBC table, keeping declared widths.

        ``only`` restricts the declaration to the named columns.
        """
        parts = []
        for c in self.columns:
            if only is not None and c.name not in only:
                continue
            if c.target_type == "varchar" and c.max_length:
                parts.append(f"{c.name} VARCHAR({c.max_length})")
        return ", ".join(parts)
