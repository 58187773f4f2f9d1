"""Select conversations from reply trees using binary lifting (pointer jumping) with self-joins.

A thread of depth ``d`` takes about ``log2(d)`` joins, and no row ever holds a whole path or tree.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    inline,
    lag,
    lit,
    nanvl,
    struct,
    when,
    zeroifnull,
)

from orderlake.llm.corpus import short_lived_shuffles
from orderlake.operators.joins import lookup_join
from orderlake.operators.ranking import first_per_key, top_n_per_group
from orderlake.scratch import materialize

_MESSAGE_KEY = ["tree_id", "message_id"]
_MAX_TURN = 2**63 - 1


def select_best_paths(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """Return the messages on the top ``per_tree`` root-to-leaf paths of each tree.

    Messages have a ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``;
    other columns are ignored. Paths are ranked by mean score (``path_score``), then by length, then
    by smallest leaf id. Each output row has a 1-based path rank, ``branch``, and a 0-based ``turn``.

    Null and NaN scores count as zero. A message whose parent is null or missing is a root. Duplicate
    ids resolve to the highest-scoring row. Rows with a null tree or message id, and messages whose
    ancestry contains a cycle, are excluded. Paths are computed without the text columns, which are
    then re-read and joined back.
    """
    score = nanvl(coalesce(col("score").cast("double"), lit(0.0)), lit(0.0))
    valid_messages = messages.select(
        *_MESSAGE_KEY, "parent_id", "role", "text", score.alias("score")
    )
    valid_messages = valid_messages.dropna(subset=_MESSAGE_KEY)
    with short_lived_shuffles(messages.sparkSession):
        edges = materialize(valid_messages.drop("role", "text"))
        if not edges.groupBy(*_MESSAGE_KEY).count().filter("count > 1").isEmpty():
            dedup_order = [desc("score"), "parent_id"]
            edges = materialize(first_per_key(edges, _MESSAGE_KEY, dedup_order))
            valid_messages = first_per_key(
                valid_messages, _MESSAGE_KEY, [*dedup_order, "role", "text"]
            )
    return _join_best_paths(valid_messages, edges, per_tree)


def build_thread_paths(conversations: DataFrame) -> DataFrame:
    """Like :func:`select_best_paths`, for rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each conversation is treated as a tree in which every turn replies to the previous one, with
    null turns last. All rows of a turn, including duplicates, share the same position. Rows with a
    null ``conv_id`` are excluded.
    """
    turn = coalesce(col("turn").cast("long"), lit(_MAX_TURN))
    messages = conversations.filter("conv_id IS NOT NULL").select(
        col("conv_id").alias("tree_id"), turn.alias("message_id"), "role", "text"
    )
    parent_id = lag("message_id").over(
        Window.partitionBy("tree_id").orderBy("message_id")
    )
    edges = (
        messages.select(_MESSAGE_KEY)
        .distinct()
        .withColumns({"parent_id": parent_id, "score": lit(0.0)})
    )
    return _join_best_paths(messages, materialize(edges), per_tree=1)


def _join_best_paths(messages: DataFrame, edges: DataFrame, per_tree: int) -> DataFrame:
    with short_lived_shuffles(edges.sparkSession):
        members = materialize(_find_path_members(edges, per_tree))
    return lookup_join(messages, members, _MESSAGE_KEY, "inner").select(
        "tree_id", "branch", "path_score", "turn", "message_id", "role", "text"
    )


def _find_path_members(edges: DataFrame, per_tree: int) -> DataFrame:
    """Rank root-to-leaf paths, then add the selected leaves' ancestors, longest jumps first."""
    jump_tables = _build_jump_tables(edges)
    parents = edges.select("tree_id", col("parent_id").alias("message_id")).distinct()
    paths = _collect_root_jumps(jump_tables).join(parents, _MESSAGE_KEY, "anti")
    paths = paths.withColumn("path_score", col("score") / col("length"))
    rank_order = [desc("path_score"), desc("length"), "message_id"]
    members = top_n_per_group(
        paths, ["tree_id"], rank_order, per_tree, "branch"
    ).select(*_MESSAGE_KEY, "branch", "path_score", (col("length") - 1).alias("turn"))
    for level, jump_table in reversed(list(enumerate(jump_tables[:-1]))):
        members = _with_ancestors(members, jump_table, distance=2**level)
    return members


def _build_jump_tables(edges: DataFrame) -> list[DataFrame]:
    """Build jump tables for 1, 2, 4, ... hops: the ancestor (``up``), path length and score sum.

    Messages that have reached their root are omitted from later tables, so one deep thread among
    many shallow ones adds only its own rows.
    """
    jump_cols = (
        col("parent_id").alias("up"),
        lit(1).cast("long").alias("length"),
        "score",
    )
    jump_tables = [edges.select(*_MESSAGE_KEY, *jump_cols)]
    prev_count = None
    # Each iteration resolves at least one message to its root, unless only cycles remain.
    while (active_count := jump_tables[-1].filter("up IS NOT NULL").count()) not in (
        0,
        prev_count,
    ):
        active_jumps = jump_tables[-1].filter("up IS NOT NULL")
        prev_count = active_count
        latest_jumps = active_jumps.union(_collect_root_jumps(jump_tables))
        next_jumps = latest_jumps.toDF(
            "tree_id", "up", "next_up", "next_length", "next_score"
        )
        doubled_jumps = active_jumps.join(next_jumps, ["tree_id", "up"], "left").select(
            *_MESSAGE_KEY,
            col("next_up").alias("up"),
            (col("length") + zeroifnull("next_length")).alias("length"),
            (col("score") + zeroifnull("next_score")).alias("score"),
        )
        jump_tables.append(materialize(doubled_jumps.hint("rebalance")))
    return jump_tables


def _collect_root_jumps(jump_tables: list[DataFrame]) -> DataFrame:
    return functools.reduce(DataFrame.union, jump_tables).filter("up IS NULL")


def _with_ancestors(
    members: DataFrame, jump_table: DataFrame, distance: int
) -> DataFrame:
    """Add the ancestor ``distance`` hops above each path member, where one exists."""
    node = struct("message_id", "turn")
    ancestor = struct(
        col("up").alias("message_id"), (col("turn") - distance).alias("turn")
    )
    nodes = when(col("turn") >= distance, array(node, ancestor)).otherwise(array(node))
    joined = members.join(
        jump_table.filter("up IS NOT NULL").select(*_MESSAGE_KEY, "up"),
        _MESSAGE_KEY,
        "left",
    )
    return joined.select("tree_id", "branch", "path_score", inline(nodes))
