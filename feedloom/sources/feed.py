"""Reading raw feed records.

Feed files are JSON lines, usually gzipped. They are read with the contract's raw
schema so that a record that does not fit lands in ``_corrupt_record`` instead of
changing the inferred schema. Lines that arrive as rows (a landing table of
``path, line_number, line``) are parsed with the same schema by ``from_json``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.contract import CORRUPT_COLUMN, Contract

_PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_COLUMN,
    "allowSingleQuotes": "false",
}

# Up to the next number outside strings that has a fraction or exponent or is -0; the number itself.
_DECIMAL_NUMBER = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|(?!-0(?!\d))-?\d++(?![.eE\d]))*+)'
    r"(-?\d++(?:\.\d++)?(?:[eE][+-]?\d++)?)"
)
# Texts that may stand for a boolean, an object or a list.
_OTHER_SHAPE_TEXT = r"^(true|false|[\[{][\s\S]*)$"
_OTHER_SHAPE = r"^(BOOLEAN|OBJECT|ARRAY)"

BLANK_LINE = r"^\s*$"

#: Compressed bytes whose lines one task parses.
TASK_BYTES = 16 << 20


def plain_path(uri: Column) -> Column:
    """A file's path as listings and ledgers hold it; Spark's metadata encodes it as a URI."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def read_feed_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """The lines of JSON-lines files as ``(source_path, line)``, blank lines dropped."""
    lines = spark.read.text(list(paths)).select(
        plain_path(F.col("_metadata.file_path")).alias("source_path"),
        F.col("value").alias("line"),
    )
    return lines.where(~F.col("line").rlike(BLANK_LINE))


def read_feed_files(
    spark: SparkSession,
    paths: Sequence[str],
    schema: T.StructType,
    spread: int | None = None,
) -> DataFrame:
    """Reads JSON-lines files (gzip is decoded by the executors) with a declared schema.

    Adds ``source_path``, the file each record came from. Records that do not fit the
    schema keep their text in ``_corrupt_record``. The files are read as text and each
    line is parsed against the whole schema: the JSON file reader parses only the
    fields a query selects, so a narrow query would let a record with a bad value in an
    unselected field pass as readable. ``spread`` redistributes the lines over that
    many tasks before parsing, for runs that select a few large files (a gzip file is
    decoded by one task).
    """
    if CORRUPT_COLUMN not in schema.fieldNames():
        schema = T.StructType(schema.fields + [T.StructField(CORRUPT_COLUMN, T.StringType())])
    if not paths:
        empty = T.StructType([T.StructField("source_path", T.StringType())] + schema.fields)
        return spark.createDataFrame([], empty)
    lines = read_feed_lines(spark, paths)
    if spread:
        lines = lines.repartition(spread)
    return parse_lines_as(lines, schema)


def read_jsonl(
    spark: SparkSession, paths: Sequence[str], schema: T.StructType | None = None
) -> DataFrame:
    """Reads many JSON-lines files as one table.

    Without a schema the reader infers one merged schema from every record; a line it
    cannot parse adds a ``_corrupt_record`` column.
    """
    reader = spark.read.options(**_PARSE_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("samplingRatio", 1.0)
    return reader.json(list(paths))


def is_one_object(line: Column) -> Column:
    """True when the line is one complete JSON object with nothing after it.

    As the only item of a list, the line has to be read to its end.
    """
    items = F.from_json(F.concat(F.lit("["), line, F.lit("]")), "array<map<string,string>>", _PARSE_OPTIONS)
    return F.json_object_keys(line).isNotNull() & F.coalesce(F.size(items) == 1, F.lit(False))


def _texts(schema: T.StructType) -> list[tuple[str, str]]:
    """Fields that hold text: by themselves, in an object's value, or in a list of objects."""
    kinds = {"string": "text", "struct<value:string>": "code", "array<struct<value:string>>": "codes"}
    found = [(f.name, kinds.get(f.dataType.simpleString())) for f in schema.fields if f.name != CORRUPT_COLUMN]
    return [(name, kind) for name, kind in found if kind]


def _has_wrong_text(line: Column, record: Column, schema: T.StructType) -> Column:
    """True when a text field holds a boolean, an object or a list.

    The parser turns those into text. Only records with a text that looks like one are
    parsed again, with types that keep the difference.
    """
    texts = _texts(schema)
    if not texts:
        return F.lit(False)

    def values(parsed: Column) -> Column:
        single = [parsed[n] if kind == "text" else parsed[n]["value"] for n, kind in texts if kind != "codes"]
        lists = [F.coalesce(parsed[n]["value"], F.array()) for n, kind in texts if kind == "codes"]
        return F.concat(F.array(*single), *lists)

    types = {"text": "variant", "code": "struct<value: variant>", "codes": "array<struct<value: variant>>"}
    exact = F.from_json(line, ", ".join(f"`{n}` {types[kind]}" for n, kind in texts), _PARSE_OPTIONS)
    suspicious = F.exists(values(record), lambda x: F.coalesce(x.rlike(_OTHER_SHAPE_TEXT), F.lit(False)))
    wrong = F.exists(values(exact), lambda x: F.coalesce(F.schema_of_variant(x).rlike(_OTHER_SHAPE), F.lit(False)))
    return F.when(suspicious, wrong).otherwise(False)


def parse_lines_as(lines: DataFrame, schema: T.StructType, line_col: str = "line") -> DataFrame:
    """Parses JSON lines with ``schema``, which must hold ``_corrupt_record``.

    Blank lines are dropped. Every other line yields one row with the schema's fields:
    ``_corrupt_record`` is the line itself when it is not one JSON object or holds a
    value of the wrong shape, else NULL. A number in a text field keeps its literal text.
    The other input columns are kept in front.
    """
    keep = [c for c in lines.columns if c != line_col]
    line, record = F.col(line_col), F.col("_rec")
    integers = "|".join(f.name for f in schema.fields if isinstance(f.dataType, T.LongType))
    # In an integer field -0 is a plain zero; in a text field it keeps its two characters.
    plain = F.regexp_replace(line, rf'("(?:{integers})"\s*+:\s*+)-0(?![\d.eE])', "$10") if integers else line
    quoted = F.regexp_replace(plain, _DECIMAL_NUMBER, '$1"$2"')
    parsed = lines.where(~line.rlike(BLANK_LINE)).select(
        *keep, line.alias("_line"), F.from_json(quoted, schema, _PARSE_OPTIONS).alias("_rec")
    )
    line = F.col("_line")
    corrupt = record[CORRUPT_COLUMN].isNotNull() | ~is_one_object(line) | _has_wrong_text(line, record, schema)
    return parsed.select(
        *keep,
        *[
            F.when(corrupt, line).alias(n) if n == CORRUPT_COLUMN else record[n].alias(n)
            for n in schema.fieldNames()
        ],
    )


def parse_lines(lines: DataFrame, contract: Contract, line_col: str = "line") -> DataFrame:
    """Parses raw JSON lines against the contract's raw schema (see :func:`parse_lines_as`)."""
    return parse_lines_as(lines, contract.raw_schema(with_corrupt=True), line_col)


def line_reject_reasons(lines: DataFrame, contract: Contract, line_col: str = "line") -> DataFrame:
    """Non-blank lines that cannot be loaded, with ``reason``.

    ``malformed`` when the line is not one complete JSON object, else ``wrong_shape``
    (a value whose shape does not fit the contract's raw type).
    """
    original = F.struct(*lines.columns).alias("_input")
    checked = parse_lines(lines.select(original, F.col(line_col).alias("_text")), contract, "_text")
    reason = F.when(is_one_object(F.col(CORRUPT_COLUMN)), "wrong_shape").otherwise("malformed")
    return checked.where(F.col(CORRUPT_COLUMN).isNotNull()).select("_input.*", reason.alias("reason"))


def line_fields(lines: DataFrame, line_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """One row per top-level key of every line that is a JSON object.

    Output the columns to ``keep`` and ``(key, value)`` where ``value`` is a variant, NULL when the key holds
    JSON null. Lines that are not complete JSON objects yield nothing. Of a key that a
    line repeats, the last value counts.
    """
    line = F.col(line_col)
    entries = F.map_entries(F.from_json(line, "map<string,variant>", _PARSE_OPTIONS))
    objects = lines.where(is_one_object(line)).select(*keep, entries.alias("_entries"))
    names = F.transform("_entries", lambda e: e["key"])
    last = F.transform(
        F.array_distinct(names),
        lambda k: F.element_at(F.filter("_entries", lambda e: e["key"] == k), -1),
    )
    once = F.when(F.size(F.array_distinct(names)) == F.size("_entries"), F.col("_entries")).otherwise(last)
    return objects.select(*keep, F.inline(once)).select(
        *keep, "key", F.when(~F.is_variant_null("value"), F.col("value")).alias("value")
    )


def infer_line_schema(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Infers one merged schema over many JSON lines, one row per top-level field.

    Output ``(field, data_type, lines)``: the field name, the type that covers every
    non-null value of it (``VARIANT`` when they conflict) and the number of lines
    where it is not null. The merge runs as a distributed aggregation.
    """
    fields = line_fields(lines, line_col)
    return fields.groupBy(F.col("key").alias("field")).agg(
        F.coalesce(F.schema_of_variant_agg("value"), F.lit("VOID")).alias("data_type"),
        F.count("value").alias("lines"),
    )


def read_listed_files(
    spark: SparkSession,
    selected: DataFrame,
    schema: T.StructType,
    spread: int | None = None,
) -> DataFrame:
    """Reads the files of a selection (a DataFrame with ``path``) with a declared schema.

    The selection is bounded by the run's folder and file limits, so only its path
    list is brought to the driver to hand to the file reader. A gzip file is decoded by one
    task; when the largest one exceeds ``TASK_BYTES``, its lines are spread over as many tasks
    as the files' total length calls for, unless ``spread`` says otherwise.
    """
    files = selected.select("path", "length").collect()
    lengths = [r["length"] or 0 for r in files]
    if spread is None and max(lengths, default=0) > TASK_BYTES:
        spread = -(-sum(lengths) // TASK_BYTES)
    return read_feed_files(spark, [r["path"] for r in files], schema, spread)
