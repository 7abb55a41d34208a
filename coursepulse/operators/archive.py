"""Parse text archive lines into records and events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from coursepulse.operators.decode import decode_valid_events
from coursepulse.operators.ordering import BlockedOrdering, to_block_id

FILE_KEYS = ("batch_ms", "file_no")
LINE_KEYS = (*FILE_KEYS, "line_no")
_HEAD_LINE_EXPR = "if(startswith(line_text, '('), line_no, null)"


def with_head_line(lines: DataFrame) -> DataFrame:
    """Add ``head_line``: the number of the file's most recent line starting with ``(``, or null."""
    blocked_lines = lines.select("*", to_block_id("line_no"))
    return BlockedOrdering(FILE_KEYS, ["line_no"]).with_running(
        blocked_lines, "head_line", F.max, expr(_HEAD_LINE_EXPR)
    )


def _concat_fragments(fragments: DataFrame, *keys: str) -> DataFrame:
    """Concatenate text fragments in line order, grouped by ``keys`` and ``head`` line."""
    return fragments.groupBy(*keys, "head").agg(
        F.min("line_no").alias("line_no"),
        F.sum("line_count").alias("line_count"),
        expr(
            "array_join(sort_array(collect_list(struct(line_no, text))).text, '\\n') text"
        ),
    )


def assemble_record_texts(lines: DataFrame) -> DataFrame:
    """Return the ``text`` and ``line_count`` of each archived record, keyed by its first line.

    A record begins at a file's first line or at any line starting with ``(``. Lines are
    concatenated per block, and only fragments at block boundaries are merged at the file level.
    """
    block_window = Window.partitionBy(*FILE_KEYS, "block").orderBy("line_no")
    full_block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    file_window = Window.partitionBy(*FILE_KEYS).orderBy("line_no")
    line_fragments = lines.select("*", to_block_id("line_no")).selectExpr(
        *LINE_KEYS,
        "block",
        "1L AS line_count",
        "line_text AS text",
        f"{_HEAD_LINE_EXPR} AS head",
    )
    latest_head = F.max("head")
    tagged_lines = line_fragments.withColumns(
        {
            "head": latest_head.over(block_window),
            "last_head": latest_head.over(full_block_window),
        }
    )
    # Split into two branches before the expensive concatenation so each line is processed once.
    is_boundary = expr("head IS NULL OR head = last_head")
    complete_records = _concat_fragments(
        tagged_lines.filter(~is_boundary), *FILE_KEYS, "block"
    ).drop("block")
    boundary_fragments = _concat_fragments(
        tagged_lines.filter(is_boundary), *FILE_KEYS, "block"
    ).withColumn("head", latest_head.over(file_window))
    return complete_records.unionByName(
        _concat_fragments(boundary_fragments, *FILE_KEYS)
    ).select(*LINE_KEYS, "line_count", "text")


def with_key_value(record_texts: DataFrame) -> DataFrame:
    """Parse each record's text, adding ``intact``, ``record_key`` and ``record_value``.

    The archive format has no escaping, so the text is split at the first ``,{``, falling back to
    the first comma. A record missing a parenthesis or the comma keeps its full text as the value.
    """
    return (
        record_texts.selectExpr(
            "*", "coalesce(nullif(instr(text, ',{'), 0), instr(text, ',')) AS comma"
        )
        .selectExpr(
            "*", "startswith(text, '(') AND endswith(text, ')') AND comma > 0 AS intact"
        )
        .selectExpr(
            *record_texts.columns,
            "intact",
            "if(intact, nullif(substr(text, 2, comma - 2), 'null'), null) AS record_key",
            "if(intact, nullif(substr(text, comma + 1, length(text) - comma - 1), 'null'), text)"
            " AS record_value",
        )
    )


def restore_records(lines: DataFrame) -> DataFrame:
    """Return one row per archived record, with its key and value parsed if it is ``intact``."""
    return with_key_value(assemble_record_texts(lines)).drop("text")


def decode_archived_events(lines: DataFrame) -> DataFrame:
    """Decode the intact archived records and return the valid events."""
    return decode_valid_events(restore_records(lines).filter("intact"))
