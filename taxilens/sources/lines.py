"""Trip text lines: render trips as comma-joined lines and parse them back.

A line carries fields 0-18 of a trip (``vendor_id`` ... ``airport_fee``) joined by
commas, with ``null`` for a missing value and ``NaN`` for not-a-number.  Parsing
is done with built-in string functions and ``try_cast``, so every line is handled
inside the JVM; each line gets exactly one outcome, and the rejected lines keep
their id, file and reason for a quarantine table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxilens.schema import LINE_FIELDS
from taxilens.sinks.partitions import write_partitions

NULL_TEXT = "null"
FIELD_COUNT = len(LINE_FIELDS)

# Outcomes of a line, in the order they are tested.
OUTCOMES = ("blank", "header", "field_count", "bad_timestamp", "bad_number", "valid")

# \z is the very end; $ would also match before a last line break.
_INTEGER = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


# ---------------------------------------------------------------- rendering


def _timestamp_text(c: Column) -> Column:
    # TIMESTAMP_NTZ as text keeps the wall clock; pad the fraction to six digits.
    s = c.cast("string")
    return F.concat(F.substring(s, 1, 19), F.lit("."), F.rpad(F.substring(s, 21, 6), 6, "0"))


def _plain_from_exponent(s: Column) -> Column:
    """Rewrite Java's ``d.dddE±n`` as plain decimal digits, exactly (no rounding)."""
    parts = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"
    sign = F.regexp_extract(s, parts, 1)
    lead = F.regexp_extract(s, parts, 2)
    frac = F.regexp_extract(s, parts, 3)
    exp = F.regexp_extract(s, parts, 4).cast("int")
    n = F.length(frac)
    whole = F.when(exp >= n, F.concat(lead, frac, F.repeat(F.lit("0"), exp - n))).otherwise(
        F.concat(lead, F.substring(frac, F.lit(1), exp))
    )
    tail = F.when(exp >= n, F.lit("")).otherwise(F.substring(frac, exp + 1, n))
    positive = F.concat(sign, whole, F.lit("."), tail)
    negative = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), lead, frac)
    text = F.when(exp >= 0, positive).otherwise(negative)
    # Drop trailing zeros of the fraction but keep at least one digit after the point.
    return F.regexp_replace(F.regexp_replace(text, r"0+$", ""), r"\.$", ".0")


def _double_text(c: Column) -> Column:
    """Shortest decimal that reads back to the same double, no exponent, at least one decimal."""
    s = c.cast("string")
    plain = F.when(F.instr(s, "E") > 0, _plain_from_exponent(s)).otherwise(s)
    return F.when(F.isnan(c), F.lit("NaN")).otherwise(plain)


def _field_text(name: str, dtype: T.DataType) -> Column:
    c = F.col(name)
    if isinstance(dtype, T.TimestampNTZType):
        text = _timestamp_text(c)
    elif isinstance(dtype, T.DoubleType):
        text = _double_text(c)
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(NULL_TEXT))


def trip_line(fields=LINE_FIELDS) -> Column:
    """The comma-joined text of one trip row (fields 0-18), no quoting."""
    return F.concat_ws(",", *[_field_text(n, t) for n, t in fields])


def export_trip_lines(trips: DataFrame) -> DataFrame:
    """``source_file, line`` for every trip row, repeated rows included."""
    return trips.select("source_file", trip_line().alias("line"))


def write_trip_lines(lines: DataFrame, path: str) -> None:
    """Publish exported lines as a text folder, one folder per monthly file."""
    lines.select("source_file", "line").write.mode("overwrite").partitionBy("source_file").text(path)


# ---------------------------------------------------------------- parsing


def _fields(line: Column) -> Column:
    """Fields with surrounding spaces and tabs removed."""
    stripped = F.regexp_replace(line, r"\r\z", "")
    return F.transform(F.split(stripped, ",", -1), lambda f: F.trim(f, F.lit(" \t")))


def _is_null(f: Column) -> Column:
    return f == F.lit(NULL_TEXT)


def _typed(f: Column, dtype: T.DataType) -> Column:
    """The typed value of one field text; null for 'null' and for text that does not parse."""
    if isinstance(dtype, T.StringType):
        return F.when(_is_null(f), F.lit(None).cast("string")).otherwise(f)
    if isinstance(dtype, T.TimestampNTZType):
        value = F.when(f.rlike(_TIMESTAMP), f.try_cast(T.TimestampNTZType()))
    elif isinstance(dtype, T.LongType):
        value = F.when(f.rlike(_INTEGER), f.try_cast(T.LongType()))
    else:
        value = F.when((f == F.lit("NaN")) | f.rlike(_DECIMAL), f.try_cast(T.DoubleType()))
    return F.when(_is_null(f), F.lit(None).cast(dtype)).otherwise(value)


def _all_of(tests: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, tests)


def classify_trip_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``outcome`` and, for valid lines, the typed trip fields.

    Outcomes, first match wins: ``blank`` (only spaces/tabs), ``header`` (first field
    is ``vendor_id``), ``field_count`` (not exactly 19 fields), ``bad_timestamp``,
    ``bad_number``, else ``valid``.
    """
    names = [n for n, _ in LINE_FIELDS]
    split = lines.select("line_id", "source_file", "line", _fields(F.col("line")).alias("__f"))
    f = F.col("__f")
    typed = split.select(
        "line_id",
        "source_file",
        "line",
        "__f",
        *[_typed(F.get(f, i), dtype).alias(name) for i, (name, dtype) in enumerate(LINE_FIELDS)],
    )

    def ok(i: int) -> Column:
        # A field is good when it is the text null or its typed value exists.
        return _is_null(F.get(f, i)) | F.col(names[i]).isNotNull()

    ts_ok = [ok(i) for i, (_, t) in enumerate(LINE_FIELDS) if isinstance(t, T.TimestampNTZType)]
    num_ok = [ok(i) for i, (_, t) in enumerate(LINE_FIELDS) if isinstance(t, (T.LongType, T.DoubleType))]
    outcome = (
        F.when(F.regexp_replace(F.col("line"), r"\r\z", "").rlike(r"^[ \t]*\z"), F.lit("blank"))
        .when(F.get(f, 0) == F.lit("vendor_id"), F.lit("header"))
        .when(F.size(f) != FIELD_COUNT, F.lit("field_count"))
        .when(~_all_of(ts_ok), F.lit("bad_timestamp"))
        .when(~_all_of(num_ok), F.lit("bad_number"))
        .otherwise(F.lit("valid"))
    )
    # The outcome and values come out of a generator.  A filter on them (``outcome =
    # 'valid'``) therefore stays above it, and each line is split and cast once per
    # row instead of once per reference in a pushed-down condition.
    parsed = F.inline(F.array(F.struct(outcome.alias("outcome"), *[F.col(n) for n in names])))
    return typed.select("line_id", "source_file", "line", parsed)


PARSED_COLUMNS = ["line_id", *[n for n, _ in LINE_FIELDS], "source_file"]


def parsed_rows(classified: DataFrame) -> DataFrame:
    """Typed trips of the valid lines, keyed by ``line_id``."""
    return classified.where(F.col("outcome") == "valid").select(*PARSED_COLUMNS)


def parse_trip_lines(lines: DataFrame) -> DataFrame:
    """Typed trip rows of the lines that parse; other lines are left out."""
    return parsed_rows(classify_trip_lines(lines))


PARSED = "parsed"
REJECTED = "rejected"


def split_for_writing(classified: DataFrame) -> DataFrame:
    """One row per line, ready for a single write partitioned by ``status``.

    Parsed lines keep their typed fields (the text is dropped); rejected lines keep
    their text and reason (typed fields are null).
    """
    valid = F.col("outcome") == "valid"
    typed = [F.when(valid, F.col(n)).alias(n) for n, _ in LINE_FIELDS]
    return classified.select(
        "line_id",
        *typed,
        "source_file",
        F.when(~valid, F.col("outcome")).alias("reason"),
        F.when(~valid, F.col("line")).alias("line"),
        F.when(valid, F.lit(PARSED)).otherwise(F.lit(REJECTED)).alias("status"),
    )


#: The table that an ingest folder holds, with its partition column last.
INGESTED_SCHEMA = T.StructType(
    [T.StructField("line_id", T.LongType())]
    + [T.StructField(name, dtype) for name, dtype in LINE_FIELDS]
    + [T.StructField(name, T.StringType()) for name in ("source_file", "reason", "line", "status")]
)


def read_parsed(spark, path: str) -> DataFrame:
    """The typed trip table of an ingest folder."""
    return spark.read.schema(INGESTED_SCHEMA).parquet(path).where(F.col("status") == PARSED).select(*PARSED_COLUMNS)


def read_rejected(spark, path: str) -> DataFrame:
    """The quarantine table of an ingest folder: ``line_id, source_file, reason, line``."""
    return spark.read.schema(INGESTED_SCHEMA).parquet(path).where(F.col("status") == REJECTED).select("line_id", "source_file", "reason", "line")


def ingest_trip_lines(lines: DataFrame, path: str) -> DataFrame:
    """Parse lines and write typed rows and rejected lines in one pass; return the typed rows.

    Both tables are partitions of ``path`` (``status=parsed`` and ``status=rejected``),
    written by one job, so every input line lands in exactly one of them.
    """
    write_partitions(split_for_writing(classify_trip_lines(lines)), path, ["status"])
    return read_parsed(lines.sparkSession, path)


def trip_lines_quality_summary(lines: DataFrame) -> DataFrame:
    """Lines per file and outcome."""
    return (
        classify_trip_lines(lines)
        .groupBy("source_file", "outcome")
        .agg(F.count(F.lit(1)).alias("lines"))
        .orderBy("source_file", "outcome")
    )
