"""Reconstruct conversations from messages that use email-style ``>`` quoting.

Messages have ``conv_id`` (the thread), ``turn`` (order within it), ``role`` and ``text``. Each
sentence and line is hashed ignoring case and whitespace: sentence hashes are robust to rewrapping,
and both are robust to trimming. A quoted passage is attributed to the latest earlier message in the
thread that contains it unquoted. Each quote level is also hashed together with the level it quotes,
to distinguish identical answers to different questions. A message's parent is the message it quotes
at the shallowest depth, with ties broken by amount quoted, then recency. If it has no matched
quotes, its parent is the previous message.

Only built-in Spark functions are used. Threads can be of any size: no step collects more messages
than fit in one bucket (``stretch``) or one output part.

Null text is treated as empty. Rows are deduplicated on all four columns. A null ``conv_id`` is a
regular thread, a null ``turn`` sorts last, and ties on turn are broken by role, then text hash.
Texts are never truncated. Other columns are ignored, and empty input returns no rows.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_union,
    asc_nulls_last,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    flatten,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    length,
    lit,
    lower,
    ltrim,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from wardcast.llm.graphs import chain_positions
from wardcast.llm.tables import text_or_empty
from wardcast.operators.numbering import with_sequence
from wardcast.operators.skew import prepare_lookup, sparse_left_join
from wardcast.scratch import RollingCheckpoint, coalesce_if_small, materialise

MESSAGES_PER_PART = 256
# Quote sources are matched in buckets of this many messages, which bounds skew on common passages.
MESSAGES_PER_STRETCH = 4_096
# Paragraphs are counted as both lines and sentences, so half of a rewrapped one never matches.
MIN_KNOWN_FRACTION = 0.25

_KEY = ["conv_id", "turn", "role", "text_hash"]
_MESSAGE_KEY = ["message_id", "stretch"]
# A line such as "On Monday, Sam wrote:" that introduces a quotation.
_ATTRIBUTION = r"(?md)^.*+(?<=wrote: ?)\n(?=\s*>)"
_SENTENCE = "[^.!?。！？]++[.!?。！？]*+"
_SPACES = " \t\N{NO-BREAK SPACE}\N{IDEOGRAPHIC SPACE}"
_QUOTED_LINE = rf"(?md)^[{_SPACES}]*+>.*+\n?"


def build_conversations(
    messages: DataFrame, part_size: int = MESSAGES_PER_PART
) -> DataFrame:
    """Return reply chains as rows of ``conv_id``, ``branch_id``, ``part`` and ``messages``.

    The first reply to a message continues its branch. Each later reply starts a new branch that
    begins with a copy of the parent, flagged ``is_context``. Otherwise each message appears exactly
    once, with quotes stripped from its ``content``. Long branches are split into parts of
    ``part_size`` messages.

    No text is lost. Quoted paragraphs that mostly have no source in the thread, such as pasted code
    or external quotations, are returned alongside the content as ``unlinked``.
    """
    parsed = materialise(
        _parse_messages(messages).withColumn("row", monotonically_increasing_id())
    )
    n_messages = parsed.count()

    def coalesce_and_materialise(narrow_df: DataFrame) -> DataFrame:
        return materialise(coalesce_if_small(narrow_df, n_messages))

    links = RollingCheckpoint(messages.sparkSession).advance(
        _build_reply_links, parsed, n_messages
    )
    replies = links.filter(isnotnull("parent_id"))
    first_replies = replies.groupBy(col("parent_id").alias("previous")).agg(
        F.min("message_id").alias("node")
    )
    nodes = links.selectExpr("message_id AS node").join(first_replies, "node", "left")
    positions = chain_positions(nodes, n_messages).withColumnRenamed(
        "node", "message_id"
    )
    context_rows = replies.join(
        positions.filter("position = 0"), "message_id"
    ).selectExpr("parent_id AS message_id", "head", "-1L AS position")
    positioned = positions.unionByName(context_rows).join(links, "message_id")
    positioned = positioned.select(
        "key.*", "row", "head", "position", "quote_depth"
    ).drop("text_hash")
    unmatched = coalesce_and_materialise(
        links.filter(size("strays") > 0).select("row", "strays")
    )
    contents = sparse_left_join(parsed, unmatched, ["row"]).select(
        "key.conv_id", "row", _authored_text()
    )
    sizes = parsed.groupBy(col("key.conv_id").alias("thread")).count()
    long_threads = prepare_lookup(
        coalesce_and_materialise(sizes.filter(col("count") > part_size).drop("count"))
    )
    return _assemble_conversations(
        coalesce_and_materialise(positioned), contents, long_threads, part_size
    )


def _authored_text() -> Column:
    """Return a message's unquoted text and, verbatim, the unmatched paragraphs in ``strays``."""

    def get_unmatched_lines(lines: Column) -> Column:
        spans = transform("strays", lambda idx: get("spans", idx))
        return flatten(
            transform(spans, lambda span: F.slice(lines, span.start, span.n_lines))
        )

    unquoted = regexp_replace(
        regexp_replace("tidy", _QUOTED_LINE, ""), r"\n\n\n+", "\n\n"
    )
    # Wrap in a single-element array so the text is split once rather than once per paragraph.
    unmatched_lines = flatten(
        transform(array(split("tidy", "\n")), get_unmatched_lines)
    )
    return struct(
        btrim(unquoted, lit(" \t\n")).alias("content"),
        when(isnotnull("strays"), array_join(unmatched_lines, "\n")).alias("unlinked"),
    ).alias("said")


def _assemble_conversations(
    positioned: DataFrame, contents: DataFrame, long_threads: DataFrame, part_size: int
) -> DataFrame:
    """Attach content to each branch position by ``row`` and collect each part's messages in order.

    Threads that fit in one part need a single shuffle for both steps. Only the text of
    ``long_threads`` is shuffled twice: once to join to its positions and once to group by part.
    """

    def group_into_parts(messages: DataFrame) -> DataFrame:
        is_context = (col("position") < 0).alias("is_context")
        fields = [
            "turn",
            "role",
            "said.content",
            "quote_depth",
            is_context,
            "said.unlinked",
        ]
        message = struct(*fields).alias("message")
        sorted_messages = sort_array(collect_list(struct("position", message))).message
        part = floor(greatest("position", lit(0)) / part_size).alias("part")
        parts = messages.groupBy("conv_id", col("head").alias("branch_id"), part)
        return parts.agg(sorted_messages.alias("messages"))

    same_thread = F.expr("conv_id <=> thread")
    short_thread_rows = (
        positioned.unionByName(contents, allowMissingColumns=True)
        .join(long_threads, same_thread, "left_anti")
        .repartition("conv_id")
        .withColumn("said", F.max("said").over(Window.partitionBy("conv_id", "row")))
        .filter(isnotnull("position"))
    )
    positions, texts = (
        df.join(long_threads, same_thread, "left_semi") for df in (positioned, contents)
    )
    return group_into_parts(short_thread_rows).union(
        group_into_parts(positions.join(texts.drop("conv_id"), "row"))
    )


def _build_reply_links(parsed: DataFrame, n_messages: int) -> DataFrame:
    """Return the ``key``, ``row``, ``message_id`` and ``parent_id`` of each distinct message.

    ``quote_depth`` is the depth at which the parent is quoted, or null if the parent was inferred
    from message order. ``strays`` holds the indices of quoted paragraphs that have no source.
    """
    distinct = parsed.groupBy("key").agg(F.min("row").alias("row"))
    order = [asc_nulls_last(f"key.{name}") for name in _KEY]
    numbered = with_sequence(distinct, order, "message_id", n_messages)
    sources = _aggregate_quote_sources(_match_quote_sources(parsed, numbered))
    previous = numbered.selectExpr("message_id + 1 AS message_id", "key AS before")
    has_previous = isnotnull("before") & F.expr("before.conv_id <=> key.conv_id")
    parent = coalesce("best.source", when(has_previous, col("message_id") - 1))
    joined = numbered.join(sources, "message_id", "left").join(
        previous, "message_id", "left"
    )
    depth = col("best.depth").alias("quote_depth")
    links = joined.select(
        "key", "row", "message_id", parent.alias("parent_id"), depth, "strays"
    )
    return coalesce_if_small(links, n_messages)


def _match_quote_sources(parsed: DataFrame, numbered: DataFrame) -> DataFrame:
    """Match each quoted passage to its ``source``, the latest earlier message that has it unquoted.

    Passages are shuffled as one array per message to their bucket (``stretch``) and matched there
    without another shuffle. Threads that span buckets need an extra step: for each passage quoted
    in a bucket, its latest source from earlier buckets is added as a carry-over row.
    """

    def preceding_window(order_col: str, *partition_cols: str) -> WindowSpec:
        return (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rangeBetween(Window.unboundedPreceding, -1)
        )

    def with_passages(messages: DataFrame) -> DataFrame:
        bucket = floor(col("message_id") / MESSAGES_PER_STRETCH).alias("stretch")
        joined = parsed.join(
            prepare_lookup(messages.select("row", "message_id")), "row"
        )
        return joined.select("message_id", bucket, "passages")

    source_id = when(col("depth") == 0, col("message_id"))
    bucket_starts = numbered.filter(col("message_id") % MESSAGES_PER_STRETCH == 0)
    boundary_threads = prepare_lookup(
        bucket_starts.selectExpr("key.conv_id AS thread").distinct()
    )
    source_passage = _passage_struct(lit(None), lit(0), col("hash"), lit(0))
    carry_over_rows = (
        with_passages(
            numbered.join(
                boundary_threads, F.expr("key.conv_id <=> thread"), "left_semi"
            )
        )
        .select(*_MESSAGE_KEY, inline("passages"))
        .groupBy("hash", "stretch")
        .agg(F.max(source_id).alias("latest"), F.max("depth").alias("deepest"))
        .withColumn(
            "message_id", F.max("latest").over(preceding_window("stretch", "hash"))
        )
        .filter("message_id IS NOT NULL AND deepest > 0")
        .select(*_MESSAGE_KEY, array(source_passage).alias("passages"))
    )
    return (
        with_passages(numbered)
        .union(carry_over_rows)
        .repartition("stretch")
        .select(*_MESSAGE_KEY, inline("passages"))
        .withColumn(
            "source",
            F.max(source_id).over(preceding_window("message_id", "hash", "stretch")),
        )
        .filter("depth > 0")
    )


def _aggregate_quote_sources(quotes: DataFrame) -> DataFrame:
    """Compute each quoting message's ``best`` source and unmatched paragraphs within its bucket."""

    def sum_over(expr: str, *partition_cols: str) -> Column:
        return F.sum(F.expr(expr)).over(
            Window.partitionBy(*_MESSAGE_KEY, *partition_cols)
        )

    priority = struct(
        -col("depth"), sum_over("n_chars", "source", "depth"), "source", "depth"
    )
    matched_fraction = sum_over("nvl2(source, n_chars, 0)", "paragraph") / sum_over(
        "n_chars", "paragraph"
    )
    return (
        quotes.groupBy(*_MESSAGE_KEY, "paragraph", "depth", "source")
        .agg(F.sum("n_chars").alias("n_chars"))
        .withColumn("vote", when(isnotnull("source"), priority))
        .withColumn(
            "stray", when(matched_fraction < MIN_KNOWN_FRACTION, col("paragraph"))
        )
        .groupBy(_MESSAGE_KEY)
        .agg(
            F.max("vote").alias("best"),
            sort_array(collect_set("stray")).alias("strays"),
        )
    )


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Parse rows into ``key``, cleaned ``tidy`` text, paragraph ``spans`` and hashed ``passages``."""

    def parse_line(line: Column) -> Column:
        words = ltrim(line, lit(">"))
        depth = octet_length(line) - octet_length(words)
        return struct(depth.alias("depth"), words.alias("words"))

    def find_boundaries(step: int) -> Column:
        def is_boundary(idx: Column) -> Column:
            line = get("lines", idx)
            neighbour = get("lines", idx + step)
            same_paragraph = neighbour.depth.eqNullSafe(line.depth) & (
                neighbour.words != ""
            )
            return (line.words != "") & ~same_paragraph

        return F.filter(sequence(lit(0), size("lines") - 1), is_boundary)

    def make_span(first: Column, last: Column) -> Column:
        return struct((first + 1).alias("start"), (last - first + 1).alias("n_lines"))

    key = struct(*_KEY[:-1], xxhash64(text_or_empty()).alias("text_hash")).alias("key")
    text = replace(text_or_empty(), lit("\r\n"), lit("\n"))
    paragraphs = transform(
        "spans", lambda span: F.slice("lines", span.start, span.n_lines)
    )
    normalised = lower("tidy")
    for space in _SPACES:
        normalised = replace(normalised, lit(space))
    return (
        messages.select(key, regexp_replace(text, _ATTRIBUTION, "").alias("tidy"))
        .withColumn("lines", transform(split(normalised, "\n"), parse_line))
        .withColumn(
            "spans", zip_with(find_boundaries(-1), find_boundaries(1), make_span)
        )
        .withColumn("paragraphs", paragraphs)
        .withColumn("passages", _passage_hashes(col("key.conv_id"), col("paragraphs")))
        .select("key", "tidy", "spans", "passages")
    )


def _passage_struct(
    paragraph: Column, depth: Column, digest: Column, n_chars: Column
) -> Column:
    paragraph_idx = paragraph.cast("int").alias("paragraph")
    return struct(
        paragraph_idx,
        depth.alias("depth"),
        digest.alias("hash"),
        n_chars.alias("n_chars"),
    )


def _passage_hashes(conv_id: Column, paragraphs: Column) -> Column:
    """Hash every line and sentence, and each quote level together with the next deeper one.

    Every hash includes ``conv_id`` so that passages never match across threads.
    """

    def hash_paragraph(lines: Column, paragraph_idx: Column) -> Column:
        def hash_passage(words: Column) -> Column:
            return _passage_struct(
                paragraph_idx, lines[0].depth, xxhash64(conv_id, words), length(words)
            )

        sentences = regexp_extract_all(array_join(lines.words, ""), lit(_SENTENCE), 0)
        return transform(array_union(lines.words, sentences), hash_passage)

    def text_at_depth(depth: Column) -> Column:
        level_paragraphs = F.filter(paragraphs, lambda lines: lines[0].depth == depth)
        return array_join(flatten(level_paragraphs).words, "")

    def hash_level_pair(depth: Column) -> Column:
        pair_hash = xxhash64(conv_id, text_at_depth(depth), text_at_depth(depth + 1))
        # Triple the weight so this match outweighs the level's lines and sentences combined.
        return _passage_struct(
            lit(None), depth, pair_hash, 3 * length(text_at_depth(depth))
        )

    depths = transform(paragraphs, lambda lines: lines[0].depth)
    quoting_depths = array_intersect(depths, transform(depths, lambda depth: depth - 1))
    return concat(
        flatten(transform(paragraphs, hash_paragraph)),
        transform(quoting_depths, hash_level_pair),
    )
