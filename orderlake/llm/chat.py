"""Format conversations as training text with a loss mask, and parse that text back into turns."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, collect_list, isnull, sort_array, struct

from orderlake.llm.corpus import text_or_empty
from orderlake.llm.reply_trees import select_best_paths, build_thread_paths
from orderlake.llm.spans import SPANS_SCHEMA

Turn = tuple[str, str]

_PATH_COLUMNS = ("tree_id", "branch", "path_score")

#: Opening and closing turn delimiters for each standard role.
ROLE_DELIMITERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}

#: Delimiters for any other role: before the role name, between name and text, and after the text.
FALLBACK_DELIMITERS = ("[ROLE]", "[/ROLE]", "[/TURN]")


class ChatTemplate:
    """Wraps turns in delimiters, which must have at least two characters and no backslash.

    Message text is escaped by inserting a backslash after the first character of any delimiter and
    after every backslash. This prevents text from spoofing another turn and round-trips exactly.
    """

    def __init__(
        self,
        bos_token: str = "<s>",
        role_delimiters: Mapping[str, tuple[str, str]] = ROLE_DELIMITERS,
        trained_role: str = "assistant",
    ):
        self._begin = bos_token
        self._marks = role_delimiters
        self._trained_role = trained_role
        delimiters = [
            bos_token,
            *FALLBACK_DELIMITERS,
            *(d for pair in role_delimiters.values() for d in pair),
        ]
        delimiter_pattern = "|".join(map(re.escape, delimiters))
        self._control = re.compile(f"({delimiter_pattern})")
        self._needs_escape = re.compile(rf"\\|(?={delimiter_pattern}).")

    def escape(self, text: str) -> str:
        """Escape all delimiters and backslashes in ``text``."""
        if "\\" not in text and not self._control.search(text):
            return text
        return self._needs_escape.sub(r"\g<0>\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        """Reverse :meth:`escape`."""
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def render(self, turns: Iterable[Turn]) -> tuple[str, list[tuple[int, int]]]:
        """Return the formatted text and the code point spans of the trained role's messages."""
        parts = [self._begin]
        offset = len(self._begin)
        loss_spans = []
        for role, text in turns:
            fallback = (
                f"{FALLBACK_DELIMITERS[0]}{self.escape(role)}{FALLBACK_DELIMITERS[1]}",
                FALLBACK_DELIMITERS[2],
            )
            opening, closing = self._marks.get(role, fallback)
            escaped = self.escape(text)
            if role == self._trained_role:
                loss_spans.append(
                    (offset + len(opening), offset + len(opening) + len(escaped))
                )
            parts.append(opening + escaped + closing)
            offset += len(parts[-1])
        return "".join(parts), loss_spans

    def read(self, formatted: str) -> list[Turn]:
        """Parse text produced by :meth:`render` back into its original turns."""
        roles = {opening: role for role, (opening, _) in self._marks.items()}
        parts, turns = self._control.split(formatted), []
        for before, delimiter, after in zip(parts[::2], parts[1::2], parts[2::2]):
            if delimiter in roles:
                turns.append((roles[delimiter], self.unescape(after)))
            elif delimiter == FALLBACK_DELIMITERS[1]:
                turns.append((self.unescape(before), self.unescape(after)))
        return turns


def format_reply_trees(
    messages: DataFrame, per_tree: int = 1, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format a conversation per path from :func:`~orderlake.llm.reply_trees.select_best_paths`."""
    return format_turns(select_best_paths(messages, per_tree), _PATH_COLUMNS, template)


def format_threads(
    conversations: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format a conversation per path from :func:`~orderlake.llm.reply_trees.build_thread_paths`."""
    return format_turns(build_thread_paths(conversations), _PATH_COLUMNS, template)


def format_turns(
    turns: DataFrame, keys: Sequence[str], template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Group turns by ``keys`` and render each group as ``formatted`` text with ``loss_spans``.

    Rows are ordered by ``turn``, then role and text. A null role or text sorts last and is rendered
    as an empty string. Each conversation becomes one output row, so it must fit in a task's memory.
    """

    def render_batch(conversations: pa.Array) -> pa.Array:
        turn_lists = (
            [(t["role"], t["text"]) for t in conv.as_py()] for conv in conversations
        )
        span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
        result_type = pa.struct(
            {"formatted": pa.string(), "loss_spans": pa.list_(span_type)}
        )
        return pa.array(map(template.render, turn_lists), result_type)

    def nulls_last(col_name: str) -> list[Column]:
        return [
            isnull(col_name).alias(f"no_{col_name}"),
            text_or_empty(col_name).alias(col_name),
        ]

    turn = struct("turn", *nulls_last("role"), *nulls_last("text"))
    grouped_df = turns.groupBy(*keys).agg(sort_array(collect_list(turn)).alias("turns"))
    render_udf = arrow_udf(render_batch, f"formatted string, loss_spans {SPANS_SCHEMA}")
    return grouped_df.select(*keys, render_udf("turns").alias("chat")).select(
        *keys, "chat.*"
    )


def parse_formatted_turns(
    df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the ``formatted`` column and add ``turns`` and the unescaped ``loss_text``."""

    def parse_batch(texts: pa.Array, loss_spans: pa.Array) -> pa.Array:
        records = []
        for text, spans in zip(texts.to_pylist(), loss_spans.to_pylist()):
            loss_parts = (
                template.unescape(text[span["start"] : span["end"]]) for span in spans
            )
            records.append((template.read(text), "".join(loss_parts)))
        turn_type = pa.struct({"role": pa.string(), "text": pa.string()})
        return pa.array(
            records, pa.struct({"turns": pa.list_(turn_type), "loss_text": pa.string()})
        )

    schema = "turns array<struct<role:string,text:string>>, loss_text string"
    parsed = arrow_udf(parse_batch, schema)("formatted", "loss_spans")
    return df.withColumns({"turns": parsed["turns"], "loss_text": parsed["loss_text"]})
