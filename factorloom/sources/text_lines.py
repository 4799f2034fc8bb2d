"""Read text files of any size in parallel by byte range while preserving line order.

Spark reads a multiline CSV file in a single task, because a task starting mid-file cannot tell whether it is inside
a quoted field. A line has only two possible entry states (inside or outside quotes), so it can be evaluated for both.
This yields a state transition, and composing the transitions of all preceding byte ranges gives a range's entry state.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    expr,
    lag,
    last,
    lead,
    lit,
    struct,
    when,
)

from factorloom.partitioning import lookup_table, repartition_by_keys
from factorloom.sources.scratch import materialize

# Sort key that restores the row order of a file scan: file, byte range and position within the range.
POSITION_EXPR = """struct(
    _metadata.file_path AS file, _metadata.file_block_start AS range, monotonically_increasing_id() AS place)"""

# Match a line that ends inside a quoted field. A quote only opens a quoted field at the start of the field.
_QUOTED_FIELD_PATTERN = '"(?:[^"]++|"")*+'
_UNCLOSED_QUOTE_PATTERN = rf'\A(?:(?:{_QUOTED_FIELD_PATTERN}"[^,]*+|[^",][^,]*+)?+,)*+{_QUOTED_FIELD_PATTERN}\z'
_BYTE_RANGE_KEY = ["file", "range"]


def has_multiline_records(text_df: DataFrame) -> bool:
    """Return whether any CSV record in a text scan spans multiple lines."""
    return text_df.select(count_if(_ends_in_open_quote(col("value")))).first()[0] > 0


def assemble_csv_records(text_df: DataFrame) -> DataFrame:
    """Assemble LF-delimited lines into non-empty CSV records, returning ``record``, ``position`` and ``is_header``.

    A task holds at most one byte range or one record. Raises ``ValueError`` if a quote is never closed.
    """
    lines = text_df.selectExpr(f"{POSITION_EXPR} AS position", "value AS line").select(
        "position.*", "line"
    )
    quote_stays_open = ~col("line").contains('"') | _ends_in_open_quote(
        concat(lit('"'), "line")
    )
    lines = lines.withColumns(
        {
            "from_outside": _ends_in_open_quote(col("line")),
            "from_inside": quote_stays_open,
        }
    )
    range_window = Window.partitionBy(*_BYTE_RANGE_KEY).orderBy("place")
    lines = _compose_state_transitions(
        repartition_by_keys(lines, *_BYTE_RANGE_KEY), range_window
    )
    for state, begins_inside in (("from_outside", False), ("from_inside", True)):
        record_start = when(
            ~lag(state, 1, begins_inside).over(range_window), struct("range", "place")
        )
        lines = lines.withColumn(
            f"start_{state}", F.max(record_start).over(range_window)
        )
    lines = materialize(lines)

    resolved_lines = lines.join(
        _compute_range_entry_states(lines), _BYTE_RANGE_KEY
    ).select(
        "file",
        "line",
        "first_filled",
        struct("range", "place").alias("own"),
        coalesce(_select_by_entry_state("start_"), "carried_start").alias("start"),
        _select_by_entry_state().alias("ends_inside"),
    )
    is_single_line = expr("start = own AND NOT ends_inside")
    record_key = ["file", "first_filled", "start"]
    concat_expr = expr(
        r"array_join(sort_array(collect_list(struct(own, line))).line, '\n') AS line"
    )
    records = (
        resolved_lines.filter(is_single_line)
        .select(*record_key, "line")
        .union(
            resolved_lines.filter(~is_single_line).groupBy(*record_key).agg(concat_expr)
        )
    )
    return records.selectExpr(
        r"trim(TRAILING '\r' FROM line) AS record",
        "struct(file, start.*) AS position",
        "start = first_filled AS is_header",
    ).filter("record != ''")


def _ends_in_open_quote(line: Column) -> Column:
    return line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN)


def _select_by_entry_state(prefix: str = "") -> Column:
    return when(col("begins_inside"), col(f"{prefix}from_inside")).otherwise(
        col(f"{prefix}from_outside")
    )


def _compose_state_transitions(
    transitions: DataFrame, cumulative_window: WindowSpec
) -> DataFrame:
    """Replace each row's transition (``from_outside``, ``from_inside``) with the cumulative transition through that row.

    A transition preserves, toggles or sets the state, so the result is the last state set with later toggles applied.
    """
    toggle_count = count_if(expr("from_outside AND NOT from_inside")).over(
        cumulative_window
    )
    parity_df = transitions.withColumn("is_swapped", toggle_count % 2 == 1)
    last_set_state = last(
        expr("IF(from_outside = from_inside, from_outside != is_swapped, NULL)"), True
    ).over(cumulative_window)
    initial_states = {"from_outside": lit(False), "from_inside": lit(True)}
    composed = {
        name: coalesce(last_set_state, state) != col("is_swapped")
        for name, state in initial_states.items()
    }
    return parity_df.withColumns(composed).drop("is_swapped")


def _compute_range_entry_states(lines: DataFrame) -> DataFrame:
    """Compute each byte range's entry state (``begins_inside``), carried-over record start and header position."""
    exit_state_expr = "max_by(struct(from_outside, from_inside, start_from_outside, start_from_inside), place) AS last"
    first_nonempty_expr = r"min(struct(range, place)) FILTER (WHERE line NOT IN ('', '\r')) AS first_filled"
    ranges = (
        lines.groupBy(*_BYTE_RANGE_KEY)
        .agg(expr(exit_state_expr), expr(first_nonempty_expr))
        .select(*_BYTE_RANGE_KEY, "first_filled", "last.*")
    )
    file_window = Window.partitionBy("file").orderBy("range")
    range_states = _compose_state_transitions(ranges, file_window).withColumn(
        "begins_inside", lag("from_outside", 1, False).over(file_window)
    )
    entry_states = range_states.select(
        *_BYTE_RANGE_KEY,
        "begins_inside",
        F.max(_select_by_entry_state("start_"))
        .over(file_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("carried_start"),
        F.min("first_filled").over(file_window).alias("first_filled"),
        (col("from_outside") & lead("range").over(file_window).isNull()).alias(
            "is_left_open"
        ),
    )
    entry_states = lookup_table(entry_states, "96 + length(file)")
    if unclosed := entry_states.filter("is_left_open").first():
        raise ValueError(f"{unclosed.file} ends inside a quoted value")
    return entry_states
