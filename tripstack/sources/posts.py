"""The Q&A post dump: one XML ``<row .../>`` element per line, read as raw text lines.

A line is a post when it holds one complete row element: ``<row``, a run of
``name="value"`` attributes and ``/>``, with only blanks around it.  The envelope,
prologue, blank lines and elements cut off mid-line are not posts.  Attribute values
are decoded by ``from_xml``, so entity and character references come out unescaped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pyspark.sql.types import StringType, StructField, StructType

from tripstack.schemas import POST_ATTRIBUTES

# A complete row element: attribute values hold no raw '"' or '<' (XML forbids '<').
COMPLETE_ROW = r'^\s*<row(\s+[A-Za-z_:][-A-Za-z0-9_.:]*+\s*+=\s*+"[^"<]*+")*+\s*/>\s*$'
ROW_START = r"^\s*<row"

# Characters that XML 1.0 forbids, as they are or as references: control characters other than tab,
# line feed and carriage return, surrogates, U+FFFE, U+FFFF, and numbers past U+10FFFF.
FORBIDDEN = (
    r"[\x00-\x08\x0B\x0C\x0E-\x1F\uFFFE\uFFFF]"
    r"|&#x0*+(?:[0-8bBcCeEfF]?|1[0-9a-fA-F]|[dD][89a-fA-F][0-9a-fA-F]{2}|[fF]{3}[eEfF]|1[1-9a-fA-F][0-9a-fA-F]{4}|[2-9a-fA-F][0-9a-fA-F]{5}|[0-9a-fA-F]{7,});"
    r"|&#0*+(?:[0-8]?|1[124-9]|2[0-9]|3[01]|5529[6-9]|55[3-9][0-9]{2}|56[0-9]{3}|57[0-2][0-9]{2}|573[0-3][0-9]|5734[0-3]|6553[45]"
    r"|11141(?:1[2-9]|[2-9][0-9])|1114[2-9][0-9]{2}|111[5-9][0-9]{3}|11[2-9][0-9]{4}|1[2-9][0-9]{5}|[2-9][0-9]{6}|[0-9]{8,});"
)

# Columns of a typed post, with the attribute each comes from and its type.
POST_COLUMNS = {
    "post_id": ("Id", "bigint"),
    "post_type_id": ("PostTypeId", "int"),
    "parent_id": ("ParentId", "bigint"),
    "creation_date": ("CreationDate", "timestamp_ntz"),
    "score": ("Score", "int"),
    "owner_user_id": ("OwnerUserId", "bigint"),
    "title": ("Title", "string"),
    "tags": ("Tags", "string"),
    "body": ("Body", "string"),
}


def is_complete_row(line: str = "line"):
    return F.col(line).rlike(COMPLETE_ROW)


def is_broken_row(line: str = "line"):
    """A non-empty line that starts a row element but is not a complete one."""
    return F.col(line).rlike(ROW_START) & ~F.col(line).rlike(COMPLETE_ROW)


def element_schema(attributes: list[str] | None = None) -> StructType:
    """The ``from_xml`` schema reading ``attributes`` (all when None) as text."""
    names = attributes or POST_ATTRIBUTES
    return StructType([StructField(f"_{name}", StringType()) for name in names])


def _parsed(attributes: list[str] | None = None) -> Column:
    """The line's ``attributes``.  One forbidden character would cost the post all of them, so each becomes U+FFFD."""
    return F.from_xml(F.regexp_replace("line", FORBIDDEN, "\ufffd"), element_schema(attributes), {"ignoreSurroundingSpaces": "false"})


def post_elements(lines: DataFrame, attributes: list[str] | None = None) -> DataFrame:
    """Complete row lines with the parsed ``attributes`` in struct ``x`` (all text).

    Naming only the attributes a job needs keeps the parsed struct small.
    """
    return lines.where(is_complete_row()).withColumn("x", _parsed(attributes))


def first_by_id(posts: DataFrame, order: str = "line_id") -> DataFrame:
    """Keep, for each ``post_id``, only the row of the earliest line.

    A ranked filter over a window partitioned by the id; Spark limits each partition
    to its first row before the shuffle finishes (WindowGroupLimit), and ids are
    spread evenly by hashing.
    """
    w = Window.partitionBy("post_id").orderBy(order)
    return posts.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n")


def parse_posts(lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One typed row per post id from raw dump lines ``(line_id, file_name, line_no, line)``.

    Output: ``columns`` (default: all of POST_COLUMNS).  creation_date is local time, tags are
    as written, unescaped.  Missing attributes are null.
    """
    columns = columns or list(POST_COLUMNS)
    x = post_elements(lines, [POST_COLUMNS[c][0] for c in columns])
    return first_by_id(x.select("line_id", *[_typed(c) for c in columns])).drop("line_id")


def _typed(column: str) -> Column:
    attribute, kind = POST_COLUMNS[column]
    value = F.col(f"x._{attribute}")
    if kind == "timestamp_ntz":
        return F.to_timestamp_ntz(value, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSS")).alias(column)
    return value.cast(kind).alias(column)


def broken_lines(lines: DataFrame) -> DataFrame:
    """Lines that start a row element but are cut off, kept aside with their location."""
    return lines.where(is_broken_row()).select("file_name", "line_no", "line_id", "line")


def tag_rows(lines: DataFrame) -> DataFrame:
    """Row lines reduced to what tag reports read: file_name, line_id, broken, post_id, creation_date, tags.

    ``broken`` marks lines that are cut off; their other attributes are null.
    """
    element = _parsed(["Id", "CreationDate", "Tags"])
    return (
        lines.where(F.col("line").rlike(ROW_START))
        .select("file_name", "line_id", "line", is_complete_row().alias("complete"))
        .select("file_name", "line_id", (~F.col("complete")).alias("broken"), F.when(F.col("complete"), element).alias("x"))
        .select(
            "file_name", "line_id", "broken", F.col("x._Id").cast("bigint").alias("post_id"),
            F.col("x._CreationDate").alias("creation_date"), F.col("x._Tags").alias("tags"),
        )
    )


def dated_tagged_posts(lines: DataFrame) -> DataFrame:
    """Posts having both a CreationDate and a Tags attribute: post_id, creation_date, tags (text).

    An empty Tags value counts as present.  A repeated Id keeps its earliest line.
    """
    return with_date_and_tags(tag_rows(lines))


def with_date_and_tags(rows: DataFrame) -> DataFrame:
    """``dated_tagged_posts`` from the rows of ``tag_rows``."""
    posts = first_by_id(rows.where(~F.col("broken")).select("line_id", "post_id", "creation_date", "tags"))
    return posts.drop("line_id").where(F.col("creation_date").isNotNull() & F.col("tags").isNotNull())
