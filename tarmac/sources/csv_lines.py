"""Typed parsing of delivered CSV lines, entirely as Spark expressions.

Delivered files arrive as rows of raw text (one row per line). Each line is
tokenised with a regular expression that follows the CSV grammar (quoted
fields may hold separators and doubled quotes), then every field is converted
with ``try_cast`` so that an unreadable value becomes a reject reason instead
of a failed job. Nothing leaves the JVM, so parsing scales with the cluster.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _field_pattern(sep: str) -> str:
    # Possessive repeats: the matcher never steps back, so a field of any length needs no stack.
    return f'"[^"]*+(?:""[^"]*+)*+"|[^{sep}"]*+'


def split_fields(line: Column, sep: str) -> Column:
    """Array of raw fields of a CSV line, or null when the line breaks the grammar.

    A separator is put in front of the line so that every field match starts
    with one, which keeps an empty first field.
    """
    field = _field_pattern(sep)
    whole = f"^(?:{field})(?:{sep}(?:{field}))*+$"
    return F.when(
        line.rlike(whole),
        F.regexp_extract_all(F.concat(F.lit(sep), line), F.lit(f"{sep}({field})"), 1),
    )


def unquote(raw: Column, quoted_empty_is_null: bool) -> Column:
    """Field text: quotes removed and doubled quotes undone; empty unquoted text is null."""
    is_quoted = raw.startswith('"')
    body = F.regexp_replace(F.substring(raw, F.lit(2), F.length(raw) - 2), '""', '"')
    quoted_value = F.when(body == "", F.lit(None).cast("string")).otherwise(body) if quoted_empty_is_null else body
    return F.when(is_quoted, quoted_value).when(raw == "", F.lit(None).cast("string")).otherwise(raw)


@dataclass(frozen=True)
class ParsedLines:
    """Good rows and rejected lines of one parse."""

    good: DataFrame
    rejects: DataFrame


def parse_lines(
    lines: DataFrame,
    fields: tuple[tuple[str, str, int | None], ...],
    required: tuple[str, ...],
    sep: str,
    quoted_empty_is_null: bool,
) -> DataFrame:
    """Parse ``lines`` (``file_name``, ``line_no``, ``line``) into typed columns.

    Returns every input row with the typed fields and ``reason`` (null when the
    line is good). The first failed rule names the reason: broken quoting,
    wrong field count, bad date, bad number, text too long, then missing
    required value.
    """
    text = F.regexp_replace(F.col("line"), "\r$", "")
    split = lines.withColumn("_fields", split_fields(text, sep))
    # Unquote each field once. ``inline`` of a one-element array is a plan
    # boundary: later filters on the typed columns cannot be pushed into it,
    # so the line is split once per row instead of once per use.
    unquoted = F.struct(
        F.col("_fields").alias("_fields"),
        *[
            unquote(F.try_element_at(F.col("_fields"), F.lit(i + 1)), quoted_empty_is_null).alias(f"_raw{i}")
            for i in range(len(fields))
        ],
    )
    raws = split.select(*lines.columns, F.inline(F.array(unquoted)))
    typed = []
    bad_number = []
    bad_date = []
    too_long = []
    for i, (name, spark_type, max_len) in enumerate(fields):
        raw = F.col(f"_raw{i}")
        if spark_type == "string":
            value = raw
            if max_len is not None:
                too_long.append(F.coalesce(F.length(raw) > max_len, F.lit(False)))
        elif spark_type == "timestamp_ntz":
            value = dotted_datetime(raw)
            bad_date.append(raw.isNotNull() & F.col(name).isNull())
        else:
            value = raw.try_cast(spark_type)
            bad_number.append(raw.isNotNull() & F.col(name).isNull())
        typed.append(value.alias(name))
    parsed = raws.select("*", *typed)
    n = len(fields)
    missing = [F.col(name).isNull() for name in required]
    reason = (
        F.when(F.col("_fields").isNull(), F.lit("malformed_quotes"))
        .when(F.size("_fields") != n, F.lit("wrong_field_count"))
        .when(_any(bad_date), F.lit("bad_date"))
        .when(_any(bad_number), F.lit("bad_number"))
        .when(_any(too_long), F.lit("text_too_long"))
        .when(_any(missing), F.lit("missing_required"))
    )
    return parsed.withColumn("reason", reason).drop("_fields", *[f"_raw{i}" for i in range(n)])


def _any(conditions: list[Column]) -> Column:
    out = F.lit(False)
    for c in conditions:
        out = out | c
    return out


def dotted_datetime(raw: Column) -> Column:
    """``dd.MM.yyyy HH:mm`` to ``timestamp_ntz``; null unless a real calendar moment."""
    pattern = r"^([0-9]{2})\.([0-9]{2})\.([0-9]{4}) ([0-9]{2}):([0-9]{2})$"

    def part(i: int) -> Column:
        return F.regexp_extract(raw, pattern, i).try_cast("int")

    return F.when(
        raw.rlike(pattern),
        F.try_make_timestamp_ntz(part(3), part(2), part(1), part(4), part(5), F.lit(0)),
    )
