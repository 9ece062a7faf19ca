"""The event export file, held as one row per physical line, parsed as CSV.

Parsing runs per line on the executors with JVM regular expressions; only the
header line is brought to the driver, to locate the columns by name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Columns the export needs from the file, matched to the header by name.
EXPORT_FIELDS = ("member_id", "event_date", "feature", "event_name")

# One CSV field per match, each preceded by a comma (the line gets one in
# front, so no match is empty): a quoted part (doubled quotes inside, closing
# quote optional at end of line) with any text up to the next comma, or an
# unquoted run without commas.
_FIELD = r',("(?:[^"]++|"")*+"?[^,]*+|[^,]*+)'
_QUOTED = r'^"((?:[^"]++|"")*+)"?'


def split_fields(line) -> Column:
    """The raw fields of a CSV line, wrapping quotes still on."""
    text = line if isinstance(line, Column) else F.col(line)
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD), 1)


def unquote(field: Column) -> Column:
    """Drop a field's wrapping quotes and read doubled quotes as one."""
    inner = F.regexp_replace(field, _QUOTED, "$1")
    return F.when(field.startswith('"'), F.regexp_replace(inner, '""', '"')).otherwise(field)


def _is_blank(line: Column) -> Column:
    return F.regexp_like(line, F.lit(r"^\s*$"))


def header_fields(lines: DataFrame) -> tuple[int, list[str]]:
    """(line_no, column names) of the header: the line with the smallest
    line_no. A distributed top-1; one line reaches the driver."""
    head = (
        lines.orderBy("line_no")
        .limit(1)
        .select("line_no", F.transform(split_fields("line"), unquote).alias("names"))
        .collect()
    )
    if not head:
        raise ValueError("export file is empty: no header line")
    return head[0]["line_no"], list(head[0]["names"])


def read_events_csv(lines: DataFrame, required=EXPORT_FIELDS) -> DataFrame:
    """Parse the export lines into text fields located by header name.

    Values are kept exactly as written ('007' stays '007', 'NA' stays 'NA').
    Blank lines are skipped; a missing field is NULL, extra fields are
    ignored. Columns: line_no, the required fields, n_fields.
    """
    header_no, names = header_fields(lines)
    missing = [c for c in required if c not in names]
    if missing:
        raise ValueError(f"export header lacks required column(s): {', '.join(missing)}")
    data = lines.where((F.col("line_no") > F.lit(header_no)) & ~_is_blank(F.col("line")))
    parsed = data.select("line_no", "line", F.transform(split_fields("line"), unquote).alias("_f"))
    return parsed.select(
        "line_no",
        *[F.get(F.col("_f"), F.lit(names.index(c))).alias(c) for c in required],
        F.size("_f").alias("n_fields"),
        "line",
        F.lit(len(names)).alias("n_header_fields"),
    )


def events_csv_fields(lines: DataFrame) -> DataFrame:
    """``read_events_csv`` with only its published columns."""
    return read_events_csv(lines).select("line_no", *EXPORT_FIELDS, "n_fields")
