"""Reconstruct clean conversations from messages that quote each other, using only built-in Spark functions.

A line's quote level is its number of leading ``>`` marks, except in fenced code. The text at each level is
split into sentences and lines, which are hashed ignoring case, whitespace and punctuation, so a quote still
matches after trimming or rewrapping. Quoted passages are joined to earlier messages in the same conversation
that contain them as unquoted text. A message replies to the source of its outermost matched quote, falling
back to the previous message. Quoted lines traced to a source are removed. Unmatched lines, such as pasted
material or interpreter prompts, are preserved because their text exists nowhere else.

The first reply to a message continues its thread, and every later reply starts a new one. No step collects a
whole conversation or thread in one task.

Messages are ordered by ``turn``, with nulls last and ties broken by role and text hash. Rows are deduplicated,
and rows with a null ``conv_id`` form one conversation. A null text becomes empty, a null role becomes
``unknown``, and other columns are ignored. Texts are never truncated, and empty input produces no rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    array_remove,
    array_union,
    asc_nulls_last,
    btrim,
    coalesce,
    col,
    concat,
    desc,
    explode,
    expr,
    flatten,
    format_string,
    last,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    translate,
    when,
    xxhash64,
)

from factorloom.operators.grid_join import grid_join
from factorloom.operators.ordering import with_positions
from factorloom.partitioning import disable_broadcast
from factorloom.sources.scratch import materialize, materialize_result

TEMPLATE = "<|%s|>\n%s<|end|>\n"

# Placeholder for removed lines. Parsing removes all carriage returns, so it cannot collide with message text.
_GAP_MARKER = "\r"
# Matches a gap marker and any preceding attribution line, such as "On Monday, Kim wrote:".
_GAP_WITH_ATTRIBUTION = r"(?dm)^(?:.*\bwrote:[ \t]*\n[ \t\n]*+)?\r\n?"
# Delimits the line number inserted at the start of a quoted line and before each later sentence in it.
_TAG_MARKER = "\x01"
_INLINE_SENTENCE_END = r"(?<=[.!?])\s++|(?<=[。！？])\s*+"
_SENTENCE_END = rf"{_INLINE_SENTENCE_END}|\n\s*\n"
_RUN_MESSAGES = 10_000
_QUOTE_KEY = ["message", "level"]


def link_messages(messages: DataFrame) -> DataFrame:
    """Strip matched quotes from each message and assign its parent message and thread.

    Besides ``conv_id``, ``turn``, ``role`` and ``text``, the output has ``message`` (sequential ID), ``reply_to``
    (parent message), ``quoted`` (source found for each quote level), ``thread`` (first message of the thread)
    and ``place`` (zero-based position in the thread). Any passage containing a letter or digit can match.
    """

    def build() -> DataFrame:
        numbered = materialize(_assign_message_ids(messages))
        first_messages = numbered.groupBy("conv_id").agg(
            expr("min(message) AS message"), expr("true AS opens")
        )
        parent_expr = "coalesce(quoted[0].source, message - 1)"
        links = materialize(
            numbered.select("message")
            .join(_trace_quotes(numbered), "message", "left")
            .join(first_messages, "message", "left")
            .selectExpr(
                "message",
                "quoted",
                "untraced",
                f"IF(opens, NULL, {parent_expr}) AS reply_to",
            )
        )
        has_quotes = col("quoted").isNotNull()
        parsed = numbered.join(links, "message").withColumn(
            "lines", when(has_quotes, _lines(col("text")))
        )
        cleaned = parsed.withColumn(
            "text", when(has_quotes, _strip_quoted_lines()).otherwise(col("text"))
        )
        return cleaned.drop("lines", "untraced").join(_assign_threads(links), "message")

    return materialize_result(messages.sparkSession, build)


def format_conversations(
    linked: DataFrame, template: str = TEMPLATE, part_messages: int = 200
) -> DataFrame:
    """Return one row per thread part: ``conv_id``, ``thread``, ``part``, ``messages`` in reply order, and ``text``.

    A branching thread starts with its parent message. Threads longer than ``part_messages`` are split
    into multiple parts. ``template`` is formatted with each message's role and text.
    """
    payload_expr = "struct(turn, role, text) AS shown"
    thread_messages = linked.selectExpr("conv_id", "thread", "place", payload_expr)
    branches = linked.filter("place = 0 AND reply_to IS NOT NULL").selectExpr(
        "thread", "reply_to AS message"
    )
    parents = branches.join(
        disable_broadcast(linked.selectExpr("message", "conv_id", payload_expr)),
        "message",
    )
    threads = (
        thread_messages.unionByName(
            parents.selectExpr("conv_id", "thread", "-1L AS place", "shown")
        )
        .groupBy(
            "conv_id",
            "thread",
            expr(f"greatest(place, 0) DIV {part_messages}").alias("part"),
        )
        .agg(expr("sort_array(collect_list(struct(place, shown))).shown AS messages"))
    )
    rendered = transform(
        "messages",
        lambda message: format_string(template, message["role"], message["text"]),
    )
    return threads.withColumn("text", array_join(rendered, ""))


def _assign_message_ids(messages: DataFrame) -> DataFrame:
    """Deduplicate messages and assign IDs that are consecutive within each conversation."""
    role = "coalesce(string(role), 'unknown') AS role"
    text = "coalesce(string(text), '') AS text"
    deduplicated = messages.selectExpr("conv_id", "turn", role, text).distinct()
    sort_keys = ["conv_id", asc_nulls_last("turn"), "role", xxhash64("text")]
    return with_positions(deduplicated, [], sort_keys, sliced=True).selectExpr(
        "position AS message", *deduplicated.columns
    )


def _lines(text: Column) -> Column:
    """Parse text into lines, each with its quote prefix (``marks``), quote depth (``level``) and remaining ``body``."""

    def parse_line(line: Column, is_code: Column) -> Column:
        marks = when(is_code, "").otherwise(
            regexp_extract(line, r"^(?:[ \t]*>[ \t>]*)?", 0)
        )
        level = length(translate(marks, " \t", ""))
        return struct(
            marks.alias("marks"),
            level.alias("level"),
            substr(line, length(marks) + 1).alias("body"),
        )

    def parse_block(block: Column, index: Column) -> Column:
        return transform(
            split(block, "\n"), lambda line: parse_line(line, index % 2 == 1)
        )

    normalised = regexp_replace(text, r"\r\n?", "\n")
    return flatten(
        transform(split(concat(lit("\n"), normalised), "\n(?=```)"), parse_block)
    )


def _has_quote_marks(text: Column) -> Column:
    return text.contains(">") & text.rlike(r"(?m)^[ \t]*>")


def _strip_quoted_lines() -> Column:
    """Rebuild text from ``lines``, dropping those at ``quoted`` levels unless ``untraced``, and collapsing gaps."""

    def is_quote(line: Column) -> Column:
        return array_contains("quoted.level", line["level"])

    def mask_quoted_line(line: Column, index: Column) -> Column:
        masked = when(is_quote(line), _GAP_MARKER).otherwise(
            concat(line["marks"], line["body"])
        )
        return struct(index.alias("number"), masked.alias("line"))

    def restore_line(index: Column) -> Column:
        line = col("lines")[index]
        return struct(
            index.alias("number"),
            concat(lit(_GAP_MARKER), line["marks"], line["body"]).alias("line"),
        )

    # Sorting puts each unmatched line right after its gap marker, which avoids an array search per line.
    unmatched = F.filter("untraced", lambda index: is_quote(col("lines")[index]))
    merged = sort_array(
        concat(transform("lines", mask_quoted_line), transform(unmatched, restore_line))
    )
    text = regexp_replace(array_join(merged["line"], "\n"), r"\r\n\r(?=[ \t>])", "")
    return btrim(
        regexp_replace(
            regexp_replace(text, _GAP_WITH_ATTRIBUTION, ""), r"\n{3,}", "\n\n"
        ),
        lit("\n"),
    )


def _normalise_passage(passage: Column) -> Column:
    return lower(regexp_replace(passage, r"[^\p{L}\p{N}]+", ""))


def _extract_original_passages(messages: DataFrame) -> DataFrame:
    """Return the distinct unquoted sentences and lines of each ``source``, hashed together with ``conv_id``."""
    # Blank out quoted lines, which makes them sentence boundaries.
    bodies = transform(
        _lines(col("text")),
        lambda line: when(line["level"] == 0, line["body"]).otherwise(""),
    )
    is_plain = ~_has_quote_marks(col("text")) & ~col("text").contains("\r")
    unquoted = messages.withColumn(
        "body", when(is_plain, col("text")).otherwise(array_join(bodies, "\n"))
    )
    normalised = transform(
        array_union(split("body", _SENTENCE_END), split("body", "\n")),
        _normalise_passage,
    )
    passages = unquoted.withColumn("piece", explode(array_distinct(normalised))).filter(
        "piece != ''"
    )
    return passages.selectExpr(
        "xxhash64(conv_id, piece) AS passage", "message AS source"
    )


def _extract_quoted_passages(messages: DataFrame) -> DataFrame:
    """Return the hashed sentences and lines per quote level, with length (``characters``) and ``line_numbers``."""

    def tag_sentences(line: Column, index: Column) -> Column:
        tag = concat(lit(_TAG_MARKER), index, lit(_TAG_MARKER))
        body = translate(line["body"], _TAG_MARKER, "?")
        sentences = regexp_replace(
            body,
            lit(rf"(?:^\s*+|{_INLINE_SENTENCE_END})(?=\S)"),
            concat(lit("$0"), tag),
        )
        return when(line["level"] == col("level"), sentences).otherwise("")

    parsed = messages.filter(_has_quote_marks(col("text"))).withColumn(
        "lines", _lines(col("text"))
    )
    levels = parsed.withColumn(
        "level", explode(array_remove(array_distinct("lines.level"), 0))
    )
    levels = levels.select(
        *_QUOTE_KEY,
        "conv_id",
        array_join(transform("lines", tag_sentences), "\n").alias("body"),
    )
    by_split_mode = levels.withColumn("is_line", explode(lit([False, True])))
    raw_passage = explode(
        when(col("is_line"), split("body", "\n")).otherwise(
            split("body", _SENTENCE_END)
        )
    )
    tag_pattern = rf"{_TAG_MARKER}(\d+){_TAG_MARKER}"
    return (
        by_split_mode.withColumn("written", raw_passage)
        .withColumn(
            "piece", _normalise_passage(regexp_replace("written", tag_pattern, ""))
        )
        .withColumn(
            "line_numbers",
            regexp_extract_all("written", lit(tag_pattern)).cast("array<int>"),
        )
        .filter("piece != ''")
        .selectExpr(
            *_QUOTE_KEY,
            "xxhash64(conv_id, piece) AS passage",
            "length(piece) AS characters",
            "line_numbers",
            "is_line",
        )
    )


def _trace_quotes(messages: DataFrame) -> DataFrame:
    """Return the ``quoted`` sources and ``untraced`` line numbers of each message that has a matched quote.

    A line is matched if an earlier message contains it, or if every sentence that overlaps it is matched.
    """
    passages = materialize(_extract_quoted_passages(messages))
    quotes = passages.select(*_QUOTE_KEY, "passage", "characters").distinct()
    passage_sources = _find_passage_sources(
        quotes, materialize(_extract_original_passages(messages))
    )
    weight_expr = "greatest(1000L * characters DIV holders, 1) AS weight"
    matched = materialize(
        _with_latest_source(quotes, passage_sources).selectExpr(
            "* EXCEPT (characters)", weight_expr
        )
    )
    unmatched = (
        passages.join(disable_broadcast(matched), [*_QUOTE_KEY, "passage"], "left_anti")
        .select("message", "is_line", explode("line_numbers").alias("number"))
        .groupBy("message")
        .agg(
            expr("collect_set(number) FILTER (WHERE is_line) AS as_lines"),
            expr("collect_set(number) FILTER (WHERE NOT is_line) AS in_sentences"),
        )
        .selectExpr("message", "array_intersect(as_lines, in_sentences) AS untraced")
    )
    resolved = _resolve_quote_sources(matched, passage_sources).join(
        disable_broadcast(unmatched), "message", "left"
    )
    return resolved.withColumn("untraced", coalesce("untraced", array()))


def _resolve_quote_sources(matched: DataFrame, held: DataFrame) -> DataFrame:
    """Find the best-matching earlier message for each quote level of a message, preferring the latest on ties.

    A passage found in several messages has a lower weight but counts towards each. The latest earlier source of
    each passage is tried first. A source that contains all the passages is optimal; otherwise the search widens.
    """
    best = materialize(_select_best_source(matched, matched, held))
    if not (unresolved := best.filter("NOT has_all")).isEmpty():
        best = best.filter("has_all").unionByName(
            _select_best_source(
                _find_competing_sources(unresolved, matched, held), matched, held
            )
        )
    return best.groupBy("message").agg(
        expr("sort_array(collect_list(struct(level, source))) AS quoted")
    )


def _find_passage_sources(quotes: DataFrame, held: DataFrame) -> DataFrame:
    """Return every ``source`` containing a quoted ``passage``, with the passage's source count as ``holders``."""
    counts = held.groupBy("passage").agg(expr("count(*) AS holders"))
    # Materialize first: Spark cannot split a skewed passage key in a join that reuses an aggregate's partitioning.
    counts = materialize(
        disable_broadcast(counts).join(quotes.select("passage").distinct(), "passage")
    )
    return materialize(
        disable_broadcast(held.select("passage", "source")).join(counts, "passage")
    )


def _with_latest_source(quotes: DataFrame, held: DataFrame) -> DataFrame:
    """As-of join each quoted passage to its latest earlier ``source`` row in ``held``, dropping unmatched passages.

    To limit skew, each passage is partitioned into blocks of message IDs, each seeded with the last preceding source.
    """
    source_struct = struct("source", *held.drop("passage", "source").columns)
    rows = held.select(
        "passage", col("source").alias("message"), source_struct.alias("holder")
    )
    rows = rows.unionByName(quotes, allowMissingColumns=True).selectExpr(
        "*", f"message DIV {_RUN_MESSAGES} AS block"
    )
    prior_blocks_window = (
        Window.partitionBy("passage")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_seeds = (
        rows.groupBy("passage", "block")
        .agg(F.max("holder").alias("holder"))
        .select(
            "passage",
            "block",
            F.max("holder").over(prior_blocks_window).alias("holder"),
        )
        .filter("holder IS NOT NULL")
        .withColumn("message", col("holder.source"))
    )
    prior_messages_window = (
        Window.partitionBy("passage", "block")
        .orderBy("message")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        rows.unionByName(block_seeds, allowMissingColumns=True)
        .withColumn("holder", F.max("holder").over(prior_messages_window))
        .filter("level IS NOT NULL AND holder IS NOT NULL")
        .select(*quotes.columns, "holder.*")
    )


def _select_best_source(
    candidates: DataFrame, matched: DataFrame, held: DataFrame
) -> DataFrame:
    """Select each quote's top ``source`` by ``evidence``; ``has_all`` is true if it contains all matched passages."""
    return (
        disable_broadcast(candidates.select("message", "level", "source").distinct())
        .join(
            matched.select("message", "level", "passage", "weight"),
            ["message", "level"],
        )
        .join(
            disable_broadcast(held.selectExpr("passage", "source", "true AS holds")),
            ["passage", "source"],
            "left",
        )
        .groupBy("message", "level", "source")
        .agg(
            expr("sum(IF(holds, weight, 0)) AS evidence"),
            expr("every(holds IS NOT NULL) AS has_all"),
        )
        .groupBy("message", "level")
        .agg(expr("max(struct(evidence, source, has_all)) AS best"))
        .select("message", "level", "best.*")
    )


def _find_competing_sources(
    best: DataFrame, matched: DataFrame, held: DataFrame
) -> DataFrame:
    """Return each quote's current best ``source`` and every source before the quote that could tie or outscore it.

    The most frequent passages are skipped while their total weight is below the best score, as a competitor must
    also match another. Sources with the same quoted passages share a ``kind``; only the nearest is a candidate.
    """
    frequency_window = Window.partitionBy("message", "level").orderBy(
        desc("holders"), "passage"
    )
    probe_passages = materialize(
        disable_broadcast(matched)
        .join(best.select("message", "level", "evidence"), ["message", "level"])
        .withColumn("reach", F.sum("weight").over(frequency_window))
        .filter("reach >= evidence")
        .select("message", "level", "passage")
    )
    passage_sources = _find_passage_sources(
        matched.join(disable_broadcast(best), _QUOTE_KEY, "left_semi"), held
    )
    signatures = materialize(
        passage_sources.groupBy("source").agg(expr("bit_xor(passage) AS kind"))
    )
    inverted_index = materialize(
        passage_sources.join(disable_broadcast(signatures), "source")
        .select("passage", "kind")
        .distinct()
    )
    candidates = grid_join(
        disable_broadcast(probe_passages), inverted_index, ["passage"]
    ).selectExpr(*_QUOTE_KEY, "kind AS passage")
    return _with_latest_source(
        materialize(candidates.distinct()),
        signatures.selectExpr("kind AS passage", "source"),
    )


def _assign_threads(links: DataFrame) -> DataFrame:
    """Assign each message's ``thread`` and ``place`` by pointer jumping towards the thread's first message.

    A bounded window first maps every message to the head of its run of consecutive replies.
    """
    first_replies = (
        links.filter("reply_to IS NOT NULL")
        .groupBy("reply_to")
        .agg(F.min("message").alias("message"))
    )
    edges = links.select("message").join(first_replies, "message", "left")
    is_head = expr(f"NOT reply_to <=> message - 1 OR message % {_RUN_MESSAGES} = 0")
    block_window = Window.partitionBy(expr(f"message DIV {_RUN_MESSAGES}")).orderBy(
        "message"
    )
    head = last(when(is_head, struct("message", "reply_to")), ignorenulls=True).over(
        block_window
    )
    pointers = materialize(
        edges.withColumn("head", head).selectExpr(
            "message",
            "coalesce(head.reply_to, head.message) AS thread",
            "message - head.message + int(head.reply_to IS NOT NULL) AS place",
            "head.reply_to IS NULL AS arrived",
        )
    )
    while not (pending := pointers.filter("NOT arrived")).isEmpty():
        next_hops = pointers.selectExpr(
            "message AS thread", "thread AS further", "place AS steps", "arrived"
        )
        advanced = pending.drop("arrived").join(next_hops, "thread")
        advanced = advanced.selectExpr(
            "message", "further AS thread", "place + steps AS place", "arrived"
        )
        pointers = materialize(pointers.filter("arrived").unionByName(advanced))
    return pointers.drop("arrived")
