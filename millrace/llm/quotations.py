"""Reconstruct conversation threads from messages that quote each other, such as emails and forum posts.

Each message is parsed into unquoted text and quotations by nesting level. Sentences are hashed
ignoring case, punctuation and line breaks, so a quotation still matches after being rewrapped or
trimmed. Joining quoted sentence hashes to unquoted ones identifies each reply's parent message.

No step collects a whole conversation, so conversations can be arbitrarily long.
"""

import re
import unicodedata
from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.corpus import readable, stored
from millrace.llm.words import Batches, iter_blocks
from millrace.operators.ordering import (
    POSITION_COLUMN,
    sort_with_position,
    with_running_aggregate,
)
from millrace.operators.skew import salted_lookup_join

_QUOTE_MARKERS = re.compile(r"(?:[ \t]{0,3}>)*+")
# Matches the end of an attribution line ("... wrote:") in English, German, French and Spanish.
_ATTRIBUTION = re.compile(
    r"(?:\b(?:wrote|writes|a écrit|escribió)|\bschrieb\b.{0,200}) ?:\s*$"
)
_FORWARDED = re.compile(
    r"\s*-{2,} ?(?:Original|Forwarded) Message ?-{2,}\s*", re.IGNORECASE
)
_HEADER = re.compile(r"\s*(?:From|To|Cc|Sent|Date|Subject):")
_SENTENCE_END = re.compile(r"(?<=[.!?])\s|(?<=[。！？])|\n[^\S\n]*\n")
_WORD = re.compile(r"\w+")
_QUOTED_SENTENCES_TYPE = pa.list_(
    pa.struct([("level", pa.int32()), ("hash", pa.int64()), ("length", pa.int32())])
)
# Sentinel parent id for top-level messages, representing the conversation's virtual root.
_ROOT_ID = -1


def order_by_reply_tree(messages: DataFrame) -> DataFrame:
    """Assign each message ``(conv_id, turn, role, text)`` its position in the conversation's reply tree.

    The output columns are ``conv_id``, ``position`` (zero-based), ``turn``, ``role``, ``reply_to`` (the
    parent's position), ``depth``, ``text`` with quotations removed, ``n_quoted`` (the number of quoted
    sentences) and ``n_linked`` (how many of those were matched to a source message).

    A sentence's source is the first earlier message in the conversation to contain it unquoted. A message's
    parent is the source of its least nested matched quotation; ties go to the most quoted source, then
    the latest. A message with no matched quotations starts a thread. Threads are ordered depth-first,
    with siblings ordered by turn.

    Rows are deduplicated. Null turns sort first, ties on turn are broken by a hash of the message, null
    text is treated as empty, and rows with a null ``conv_id`` form one conversation. Other columns are ignored.
    """
    parsed_df = stored(_parse_messages(messages))
    quoted_df = parsed_df.select("conversation", "id", F.inline("quoted"))
    unquoted_df = parsed_df.select(
        "conversation", "id", F.explode("said").alias("hash")
    )
    sources_df = unquoted_df.groupBy("conversation", "hash").agg(
        F.min("id").alias("original")
    )
    links_df = (
        salted_lookup_join(quoted_df, sources_df, ["conversation", "hash"])
        .groupBy("id", "level", F.expr("if(original < id, original, NULL) AS original"))
        .agg(F.sum("length").alias("length"), F.count("*").alias("sentences"))
        .groupBy("id")
        .agg(
            F.expr(
                "max(struct(-level, length, original)) FILTER (WHERE original IS NOT NULL).original AS parent"
            ),
            F.expr("sum(sentences) AS n_quoted"),
            F.expr("sum(sentences) FILTER (WHERE original IS NOT NULL) AS n_linked"),
        )
    )
    tree_df = parsed_df.select("conversation", "id").join(links_df, "id", "left")
    tree_df = stored(tree_df.fillna({"parent": _ROOT_ID, "n_quoted": 0, "n_linked": 0}))
    positions_df = _rank_depth_first(tree_df)
    parents_df = positions_df.selectExpr("id AS parent", "position AS reply_to")
    ranked_df = salted_lookup_join(
        tree_df.drop("conversation"), parents_df, ["parent"]
    ).join(positions_df, "id")
    return parsed_df.join(ranked_df, "id").select(
        "conversation.conv_id",
        "position",
        "turn",
        "role",
        "reply_to",
        "depth",
        "text",
        "n_quoted",
        "n_linked",
    )


def conversations(messages: DataFrame, part_messages: int = 256) -> DataFrame:
    """Group the output of ``order_by_reply_tree`` into chat records.

    The output columns are ``conv_id``, ``part``, ``n_messages`` and the ordered ``messages``. A conversation
    with more than ``part_messages`` messages is split into parts, numbered from 0.
    """
    message_struct = F.struct(
        "position", "turn", "role", "reply_to", "depth", F.col("text").alias("content")
    )
    grouped = order_by_reply_tree(messages).groupBy(
        "conv_id", F.expr(f"position DIV {part_messages} AS part")
    )
    return grouped.agg(
        F.count("*").alias("n_messages"),
        F.array_sort(F.collect_list(message_struct)).alias("messages"),
    )


def quote_levels(text: str) -> list[tuple[int, str]]:
    """Split a message into consecutive ``(quote level, passage)`` pairs, where level 0 is unquoted text.

    Each leading '>' adds a level, except inside a fenced code block. An 'Original Message' separator adds
    a level to everything after it. Attribution lines and forwarded message headers are dropped.
    """
    lines = []
    forward_depth = 0
    in_code = False
    in_headers = False
    for line in text.replace("\r\n", "\n").split("\n"):
        in_code ^= line.startswith("```")
        markers = "" if in_code else _QUOTE_MARKERS.match(line)[0]
        level, content = forward_depth + markers.count(">"), line[
            len(markers) :
        ].removeprefix(" " if markers else "")
        if not in_code and not markers and _FORWARDED.fullmatch(content):
            forward_depth = forward_depth + 1
            in_headers = True
            continue
        if in_headers := in_headers and bool(_HEADER.match(content)):
            continue
        if lines and level > lines[-1][0]:
            while lines and not lines[-1][1].strip():
                lines.pop()
            if lines and _ATTRIBUTION.search(lines[-1][1][-300:]):
                lines.pop()
        lines.append((level, content))
    passages = (
        (level, "\n".join(line for _, line in group))
        for level, group in groupby(lines, itemgetter(0))
    )
    return [
        (level, passage.strip("\n")) for level, passage in passages if passage.strip()
    ]


def _hash_sentences(passage: str) -> Iterator[tuple[int, int]]:
    """Yield the hash and length of each normalized sentence."""
    for sentence in _SENTENCE_END.split(passage):
        if normalized := " ".join(
            _WORD.findall(unicodedata.normalize("NFKC", sentence).casefold())
        ):
            yield xxhash.xxh3_64_intdigest(normalized.encode()) - 2**63, len(normalized)


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages, assign each an ``id`` in turn order, and extract unquoted ``text`` and sentence hashes."""

    def parse_batches(batches: Batches) -> Batches:
        for block in iter_blocks(batches):
            unquoted_texts = []
            unquoted_hashes = []
            quoted_sentences = []
            for passages in map(quote_levels, block["text"].to_pylist()):
                sentences = [
                    (level, *sentence)
                    for level, passage in passages
                    for sentence in _hash_sentences(passage)
                ]
                unquoted_texts.append(
                    "\n".join(passage for level, passage in passages if level == 0)
                )
                unquoted_hashes.append(
                    [digest for level, digest, _ in sentences if level == 0]
                )
                quoted_sentences.append(
                    [sentence for sentence in sentences if sentence[0] > 0]
                )
            parsed = block.drop_columns("text").append_column(
                "text", pa.array(unquoted_texts, pa.string())
            )
            parsed = parsed.append_column(
                "said", pa.array(unquoted_hashes, pa.list_(pa.int64()))
            )
            yield parsed.append_column(
                "quoted", pa.array(quoted_sentences, _QUOTED_SENTENCES_TYPE)
            )

    distinct_df = messages.select(
        F.struct(F.col("conv_id").cast("long").alias("conv_id")).alias("conversation"),
        F.col("turn").cast("long").alias("turn"),
        F.col("role").cast("string").alias("role"),
        readable("text").alias("text"),
    ).distinct()
    sorted_df = sort_with_position(
        stored(distinct_df).withColumn("tie", F.xxhash64("role", "text")),
        ["conversation", "turn", "tie"],
    )
    return sorted_df.select(
        "conversation", F.col(POSITION_COLUMN).alias("id"), "turn", "role", "text"
    ).mapInArrow(
        parse_batches,
        "conversation struct<conv_id: long>, id long, turn long, role string, text string, said array<long>, "
        "quoted array<struct<level: int, hash: long, length: int>>",
    )


def _rank_depth_first(tree_df: DataFrame) -> DataFrame:
    """Compute the preorder ``position`` and ``depth`` of each ``id`` by list ranking an Euler tour of the tree.

    The tour has a node (``stop``) on entering a message and another after each of its replies. Each node
    stores a predecessor pointer and the message count and depth change since that predecessor. Pointer jumping
    doubles the span on every iteration, so a conversation of n messages takes about log n iterations at any depth.
    """
    sibling_keys = ["conversation", "parent"]
    ranked_df = with_running_aggregate(
        tree_df.selectExpr(*sibling_keys, "id", "1L AS rank"),
        sibling_keys,
        ["id"],
        "rank",
        F.sum,
    )
    reply_counts_df = tree_df.groupBy(F.col("parent").alias("id")).agg(
        F.count("*").alias("replies")
    )

    def node_sql(message_id: str, replies_done: str) -> str:
        return f"named_struct('conversation', conversation, 'id', {message_id}, 'replies_done', {replies_done})"

    def edge_sql(
        node: str, predecessor: str, message_count: int, depth_delta: int
    ) -> str:
        return f"named_struct('stop', {node}, 'before', {predecessor}, 'messages', {message_count}L, 'levels', {depth_delta}L)"

    entry_edge = edge_sql(
        node_sql("id", "0L"),
        f"if(parent = {_ROOT_ID} AND rank = 1, NULL, {node_sql('parent', 'rank - 1')})",
        1,
        1,
    )
    exit_edge = edge_sql(
        node_sql("parent", "rank"), node_sql("id", "coalesce(replies, 0)"), 0, -1
    )
    tour_df = stored(
        ranked_df.join(reply_counts_df, "id", "left").selectExpr(
            f"inline(array({entry_edge}, {exit_edge}))"
        )
    )
    resolved_dfs = [tour_df.filter("before IS NULL")]
    while not (pending_df := tour_df.filter("before IS NOT NULL")).isEmpty():
        predecessors_df = reduce(DataFrame.union, resolved_dfs, pending_df)
        predecessors_df = predecessors_df.toDF(
            "before", "further", "more_messages", "more_levels"
        )
        tour_df = stored(
            pending_df.join(predecessors_df, "before").selectExpr(
                "stop",
                "further AS before",
                "messages + more_messages AS messages",
                "levels + more_levels AS levels",
            )
        )
        resolved_dfs.append(tour_df.filter("before IS NULL"))
    entry_nodes_df = reduce(DataFrame.union, resolved_dfs).filter(
        "stop.replies_done = 0"
    )
    return stored(
        entry_nodes_df.selectExpr(
            "stop.id", "messages - 1 AS position", "levels - 1 AS depth"
        )
    )
