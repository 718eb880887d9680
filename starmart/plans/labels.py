"""Code lists from the code-list program text, and the four code dimensions.

The text arrives as numbered lines.  Extraction follows the program file's own
conventions exactly:

1. Lines are joined in order; a carriage return ending a line belongs to the break.
2. The list starts at the first case-sensitive occurrence of the marker, even inside
   a comment, and stops before the next ``;``, even inside quotes.
3. Lines starting with ``/*`` or with backslash-percent are skipped (an indented
   comment is not).
4. Only lines with exactly one ``=`` are kept; code and label are stripped of
   whitespace and then of single quotes; in the label every non-word character
   followed by commas becomes one space, and the label is stripped again.

The work is line-parallel: the start and end positions are found by two global
minimum aggregates, and positions are numbered from per-block counts
(``operators.keys.number_rows``), so no step needs the whole text in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.casts import whole_number
from starmart.functions.text import normalize_label, strip_quotes, strip_whitespace
from starmart.operators.keys import number_rows

# Lines numbered in blocks of this size are counted together when numbering positions.
_BLOCK = 4096


def _first_hit(lines: DataFrame, pos_col: str, missing: str) -> DataFrame:
    """One row: line number and position of the first hit (``pos > 0``).

    A global aggregate always yields one row; when nothing was hit its values are
    NULL and evaluating them fails the job with ``missing``.
    """
    hits = lines.where(F.col(pos_col) > 0)
    hit = hits.agg(F.min_by(F.struct("line_no", pos_col), "line_no").alias("hit"))
    fail = F.raise_error(F.lit(missing))
    return hit.select(
        F.coalesce(F.col("hit.line_no"), fail.cast("bigint")).alias("hit_line"),
        F.coalesce(F.col(f"hit.{pos_col}"), fail.cast("int")).alias("hit_pos"),
    )


def extract_label_list(label_source: DataFrame, marker: str) -> DataFrame:
    """``(position, code, label)`` of the code list introduced by ``marker``.

    The job fails when the marker or the terminating ``;`` is missing.
    """
    return number_in_order(label_pairs(label_source, marker), "line_no").select("position", "code", "label")


def label_pairs(label_source: DataFrame, marker: str, span_only: bool = False) -> DataFrame:
    """``(line_no, code, label)`` of the code list introduced by ``marker``.

    The start and end are one-row aggregates joined back to the lines, so the whole
    extraction is a single lazy plan; a missing marker or terminator fails the job.
    """
    lines = label_source.select(
        F.col("line_no").cast("bigint").alias("line_no"),
        F.regexp_replace(F.col("line"), "\r$", "").alias("line"),
    )
    start = _first_hit(lines.withColumn("p", F.instr("line", marker)), "p", f"code list marker {marker} not found")
    tail = lines.crossJoin(F.broadcast(start.select(F.col("hit_line").alias("sl"), F.col("hit_pos").alias("sp"))))
    tail = tail.where(F.col("line_no") >= F.col("sl")).select(
        "line_no",
        F.when(F.col("line_no") == F.col("sl"), F.expr("substring(line, sp)")).otherwise(F.col("line")).alias("line"),
    )
    end = _first_hit(tail.withColumn("p", F.instr("line", ";")), "p", f"code list {marker} has no terminating ';'")
    span = tail.crossJoin(F.broadcast(end.select(F.col("hit_line").alias("el"), F.col("hit_pos").alias("ep"))))
    span = span.where(F.col("line_no") <= F.col("el")).select(
        "line_no",
        F.when(F.col("line_no") == F.col("el"), F.expr("substring(line, 1, ep - 1)"))
        .otherwise(F.col("line"))
        .alias("line"),
    )
    return span if span_only else pairs_from_lines(span)


def pairs_from_lines(span: DataFrame) -> DataFrame:
    """Apply the line rules to ``(line_no, line)`` rows of one list: ``(line_no, code, label)``."""
    return split_label_lines(span).select("line_no", "code", normalize_label("raw_label").alias("label"))


def split_label_lines(span: DataFrame) -> DataFrame:
    """``(line_no, code, raw_label)``: the kept lines split on their single ``=`` and
    stripped of whitespace and quotes, before the label's comma rule."""
    line = F.col("line")
    parts = F.split(line, "=", -1)
    return span.where(~(line.startswith("/*") | line.startswith("\\%")) & (F.size(parts) == 2)).select(
        "line_no",
        strip_quotes(strip_whitespace(F.element_at(parts, 1))).alias("code"),
        strip_quotes(strip_whitespace(F.element_at(parts, 2))).alias("raw_label"),
    )


def label_span(label_source: DataFrame, marker: str) -> DataFrame:
    """``(line_no, line)`` of the text from the marker to the next ``;``."""
    return label_pairs(label_source, marker, span_only=True)


def lookup_from_pairs(pairs: DataFrame, key: str, value: str, key_type: str | None = None) -> DataFrame:
    """A two-column lookup from ``(code, label)`` pairs; ``key_type`` parses the code."""
    code = whole_number(strip_whitespace("code"), key_type) if key_type else F.col("code")
    return pairs.select(code.alias(key), F.col("label").alias(value))


def number_in_order(df: DataFrame, order_col: str, block: int = _BLOCK) -> DataFrame:
    """Add ``position``, 1-based, in ``order_col`` order (a whole number column)."""
    return number_rows(df, [order_col], F.floor(F.col(order_col) / block), "position").withColumn(
        "position", F.col("position").cast("int")
    )


# The dimensions keep file order without a shuffle: the lines are never exchanged
# (start and end are broadcast to them), so sorting within the scan's partitions,
# which follow the file, gives file order.


def visa_dim(label_source: DataFrame) -> DataFrame:
    """Visa categories from the I94VISA list: integer id (NULL when not a plain integer) and name."""
    pairs = label_pairs(label_source, "I94VISA")
    return pairs.sortWithinPartitions("line_no").select(
        whole_number(strip_whitespace("code"), "int").alias("visa_category_id"),
        F.col("label").alias("visa_category_name"),
    )


def country_dim(label_source: DataFrame) -> DataFrame:
    """Countries from the I94CIT list: integer id (NULL when not a plain integer) and name."""
    pairs = label_pairs(label_source, "I94CIT")
    return pairs.sortWithinPartitions("line_no").select(
        whole_number(strip_whitespace("code"), "int").alias("country_id"), F.col("label").alias("country_name")
    )


def ports_dim(label_source: DataFrame) -> DataFrame:
    """Ports from the I94PORT list: code as text, unchanged, and name."""
    pairs = label_pairs(label_source, "I94PORT")
    return pairs.sortWithinPartitions("line_no").select(F.col("code").alias("port_id"), F.col("label").alias("port_name"))


def us_states_dim(label_source: DataFrame) -> DataFrame:
    """States from the I94ADDR list: code as text and name."""
    pairs = label_pairs(label_source, "I94ADDR")
    return pairs.sortWithinPartitions("line_no").select(F.col("code").alias("us_state_id"), F.col("label").alias("us_state_name"))


def lookup(dim: DataFrame, key: str, value: str) -> DataFrame:
    """The dimension reduced to one row per non-NULL key, so joins never multiply rows.

    Code lists are expected to hold each code once; if one repeats, the least name wins.
    """
    return dim.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(value).alias(value))


# --- Reference SQL (DuckDB) ------------------------------------------------------------


def label_lines_sql(marker: str) -> str:
    """``(line_no, code, raw_label)`` of one code list's kept lines, as DuckDB SQL."""
    strip_ws = "regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"
    strip_q = "regexp_replace({x}, '^''+|''+$', '', 'g')"

    def clean(x: str) -> str:
        return strip_q.format(x=strip_ws.format(x=x))

    full = label_list_sql(marker)
    head = full[: full.index("SELECT CAST(row_number()")]
    return head + f"SELECT line_no, {clean('parts[1]')} AS code, {clean('parts[2]')} AS raw_label FROM kept"


def label_list_sql(marker: str) -> str:
    """``(position, code, label)`` of one code list, written as DuckDB SQL over label_source."""
    strip_ws = "regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"
    strip_q = "regexp_replace({x}, '^''+|''+$', '', 'g')"

    def clean(x: str) -> str:
        return strip_q.format(x=strip_ws.format(x=x))

    label = strip_ws.format(x=f"regexp_replace({clean('parts[2]')}, '[^\\pL\\pN\\pM_],+', ' ', 'g')")
    return f"""
WITH lines AS (SELECT line_no, regexp_replace(line, '\\r$', '') AS line FROM label_source),
start AS (SELECT line_no AS sl, instr(line, '{marker}') AS sp FROM lines WHERE instr(line, '{marker}') > 0 ORDER BY line_no LIMIT 1),
tail AS (SELECT l.line_no, CASE WHEN l.line_no = s.sl THEN substr(l.line, s.sp) ELSE l.line END AS line
         FROM lines l, start s WHERE l.line_no >= s.sl),
stop AS (SELECT line_no AS el, instr(line, ';') AS ep FROM tail WHERE instr(line, ';') > 0 ORDER BY line_no LIMIT 1),
span AS (SELECT t.line_no, CASE WHEN t.line_no = e.el THEN substr(t.line, 1, e.ep - 1) ELSE t.line END AS line
         FROM tail t, stop e WHERE t.line_no <= e.el),
kept AS (SELECT line_no, string_split(line, '=') AS parts FROM span
         WHERE NOT (starts_with(line, '/*') OR starts_with(line, '\\%')) AND len(string_split(line, '=')) = 2)
SELECT CAST(row_number() OVER (ORDER BY line_no) AS INTEGER) AS position, {clean('parts[1]')} AS code, {label} AS label
FROM kept"""


EXTRACT_LABEL_LIST_SQL = label_list_sql("I94PORT")
VISA_DIM_SQL = f"SELECT TRY_CAST(trim(code) AS INTEGER) AS visa_category_id, label AS visa_category_name FROM ({label_list_sql('I94VISA')})"
COUNTRY_DIM_SQL = f"SELECT TRY_CAST(trim(code) AS INTEGER) AS country_id, label AS country_name FROM ({label_list_sql('I94CIT')})"
PORTS_DIM_SQL = f"SELECT code AS port_id, label AS port_name FROM ({label_list_sql('I94PORT')})"
US_STATES_DIM_SQL = f"SELECT code AS us_state_id, label AS us_state_name FROM ({label_list_sql('I94ADDR')})"
SPLIT_LABEL_LINE_SQL = label_lines_sql("I94PORT")
NORMALIZE_LABEL_SQL = (
    "SELECT line_no, raw_label, regexp_replace(regexp_replace(raw_label, '[^\\pL\\pN\\pM_],+', ' ', 'g'), "
    f"'^\\s+|\\s+$', '', 'g') AS label FROM ({SPLIT_LABEL_LINE_SQL})"
)
