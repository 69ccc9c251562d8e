"""Chat template rendering for training data, with character spans for loss masking.

Input columns are ``conv_id``, ``turn``, ``role`` and ``text``. A NULL role or text is treated as an
empty string. Rows are ordered by turn (NULLs last), then by role and text; duplicate rows count as
separate turns. All rows with a NULL ``conv_id`` form a single conversation.
"""

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial
from itertools import batched, groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskframe.llm.scratch import materialize
from riskframe.llm.templates import RenderBuffer, Turn, compile_template
from riskframe.llm.words import Batches
from riskframe.operators.skew import LargeGroups
from riskframe.session import get_parallelism

STANDARD_TEMPLATE = r"""
{{- bos_token }}
{%- for message in messages -%}
    <|turn|>{{ message.role }}<|text|>
    {%- if message.role == 'assistant' -%}
        {% generation %}{{ message.content }}{% endgeneration %}
    {%- else -%}
        {{ message.content }}
    {%- endif -%}
    {{ eos_token }}{{ '\n' }}
{%- endfor -%}
{% if add_generation_prompt %}<|turn|>assistant<|text|>{% endif -%}
"""
STANDARD_CONSTANTS = {
    "bos_token": "<s>",
    "eos_token": "</s>",
    "add_generation_prompt": False,
}

# Control tokens of the standard template and of other common formats a tokenizer may recognize.
STANDARD_CONTROL_TOKENS = (
    "<s>",
    "</s>",
    "<|turn|>",
    "<|text|>",
    "<|endoftext|>",
    "[INST]",
    "[/INST]",
)

_STANDARD_TURN_PATTERN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)</s>", re.S)
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.S)
_ROWS_PER_BATCH = 64

# A band (range of turn numbers) is considered skewed if its rows would fill more parts than this.
_PARTS_PER_BAND = 16

Rows = Iterable[dict[str, Any]]


def _escape(controls: tuple[str, ...], text: str) -> str:
    text = text.replace("\\", "\\\\")
    for token in controls:
        while token in text:
            text = text.replace(token, f"{token[0]}\\{token[1:]}")
    return text


def unescape(text: str) -> str:
    """Reverse the escaping applied by :meth:`ChatFormat.escape`."""
    return _ESCAPE_PATTERN.sub(r"\1", text)


@dataclass(frozen=True)
class ChatFormat:
    """A chat template, its constants, and the control tokens to escape to prevent injection."""

    template: str = STANDARD_TEMPLATE
    constants: Mapping[str, Any] = field(default_factory=STANDARD_CONSTANTS.copy)
    controls: tuple[str, ...] = STANDARD_CONTROL_TOKENS

    def __post_init__(self) -> None:
        if any(len(token) < 2 or "\\" in token for token in self.controls):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )

    def escape(self, text: str) -> str:
        """Double each backslash and insert one after the first character of each control token."""
        return _escape(self.controls, text)

    def render(self, conversations: DataFrame, part_turns: int = 512) -> DataFrame:
        """Render conversations as ``conv_id``, ``first_turn``, ``whole``, ``text`` and ``loss_spans``.

        Each conversation is split into parts of at most ``part_turns`` turns, rendered in parallel.
        Concatenating the parts in ``first_turn`` order gives the full text. ``whole`` is true for
        single-part conversations. ``loss_spans`` are code point offsets into the part's ``text``.
        """
        escape = partial(_escape, self.controls)
        render_turn = compile_template(self.template, self.constants, escape)

        def render_parts(parts: Rows) -> Rows:
            for part in parts:
                buffer = RenderBuffer()
                for turn in part["turns"]:
                    render_turn(
                        Turn(turn["role"], turn["text"], turn["place"], part["total"]),
                        buffer,
                    )
                yield {
                    "conv_id": part["conv_id"],
                    "first_turn": part["turns"][0]["place"],
                    "whole": len(part["turns"]) == part["total"],
                    "text": "".join(buffer.pieces),
                    "loss_spans": buffer.spans,
                }

        schema = """conv_id long, first_turn long, whole boolean, text string,
            loss_spans array<struct<start: long, stop: long>>"""
        return _map_rows(_parts(conversations, part_turns), render_parts, schema)


def audit_rendered_conversations(rendered_df: DataFrame) -> DataFrame:
    """Parse the standard template's output and compute counts and checksums per conversation.

    ``turns_sha256`` covers each turn's role and text, both followed by a newline. ``loss_chars`` and
    ``loss_sha256`` cover the text in the loss spans. All three are computed on unescaped text. Text
    is shuffled only for multi-part conversations, and is hashed incrementally.
    """
    counts_schema = "conv_id long, n_turns long, loss_chars long, formatted_chars long"
    parts_schema = (
        f"{counts_schema}, first_turn long, whole boolean, turns string, loss string"
    )
    parts_df = _map_rows(rendered_df, _parse_rendered_parts, parts_schema)
    sorted_df = parts_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    digests_df = _map_rows(
        sorted_df,
        _digest_conversations,
        f"{counts_schema}, turns_sha256 string, loss_sha256 string",
    )
    return digests_df.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
    )


def _parts(conversations: DataFrame, part_turns: int) -> DataFrame:
    """Group consecutive turns into parts, numbering rows per turn range to avoid a single-task sort."""
    turn = F.col("turn").cast("long")
    banded_df = conversations.select(
        F.col("conv_id").cast("long"),
        F.floor(turn / part_turns).alias("band"),
        turn,
        *(
            F.make_valid_utf8(F.coalesce(name, F.lit(""))).alias(name)
            for name in ("role", "text")
        ),
    )
    turns_df = _cut_crowded_bands(banded_df, _PARTS_PER_BAND * part_turns).select(
        F.struct("conv_id", "band", "piece").alias("span"), "turn", "role", "text"
    )
    conv_window = Window.partitionBy("span.conv_id")
    running_count = F.sum("count").over(
        conv_window.orderBy(F.asc_nulls_last("span.band"), "span.piece")
    )
    offsets_df = (
        turns_df.groupBy("span")
        .count()
        .select(
            "span",
            (running_count - F.col("count")).alias("before"),
            F.sum("count").over(conv_window).alias("total"),
        )
    )
    span_window = Window.partitionBy("span").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    return (
        turns_df.join(offsets_df, "span")
        .withColumn("place", F.col("before") + F.row_number().over(span_window) - 1)
        .groupBy("span", "total", F.expr(f"(place - before) div {part_turns}"))
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "role", "text"))).alias(
                "turns"
            )
        )
        .select("span.conv_id", "total", "turns")
    )


def _cut_crowded_bands(rows: DataFrame, max_rows: int) -> DataFrame:
    """Range-partition bands larger than ``max_rows``, adding a ``piece`` id that follows turn order.

    Only duplicate or NULL turn numbers cause this skew. The source partition id breaks ties, so even
    identical rows are spread out. Pieces are materialized because range bounds are resampled on
    every evaluation.
    """
    keyed_df = rows.withColumn("crowd", F.xxhash64("conv_id", "band"))
    regular_df, skewed_df = LargeGroups.find(keyed_df, "crowd", max_rows).split(
        keyed_df
    )
    regular_df = regular_df.withColumn("piece", F.lit(0))
    if skewed_df is None:
        return regular_df
    sort_cols = ("conv_id", F.asc_nulls_last("turn"), "role", "text", "origin")
    salted_df = skewed_df.withColumn("origin", F.spark_partition_id())
    partitioned_df = salted_df.repartitionByRange(
        get_parallelism(rows.sparkSession), *sort_cols
    ).drop("origin")
    return regular_df.unionByName(
        materialize(partitioned_df.withColumn("piece", F.spark_partition_id()))
    )


def _map_rows(
    frame: DataFrame, func: Callable[[Rows], Rows], schema_ddl: str
) -> DataFrame:
    """Stream each partition's rows through ``func``, converting from and to Arrow in small batches."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for start in range(0, len(batch), _ROWS_PER_BATCH)
            for row in batch.slice(start, _ROWS_PER_BATCH).to_pylist()
        )
        for results in batched(func(rows), _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return frame.mapInArrow(map_batches, schema)


def _parse_rendered_parts(parts: Rows) -> Rows:
    for part in parts:
        text = part["text"]
        matches = _STANDARD_TURN_PATTERN.findall(text)
        turns = "".join(
            f"{unescape(role)}\n{unescape(content)}\n" for role, content in matches
        )
        loss = "".join(
            unescape(text[span["start"] : span["stop"]]) for span in part["loss_spans"]
        )
        counts = {
            "n_turns": len(matches),
            "loss_chars": len(loss),
            "formatted_chars": len(text),
        }
        if part["whole"]:
            turns, loss = (
                hashlib.sha256(value.encode()).hexdigest() for value in (turns, loss)
            )
        yield part | counts | {"turns": turns, "loss": loss}


def _digest_conversations(parts: Rows) -> Rows:
    for conv_id, conv_parts in groupby(parts, itemgetter("conv_id")):
        result = {
            "conv_id": conv_id,
            "n_turns": 0,
            "loss_chars": 0,
            "formatted_chars": 0,
        }
        hashers = {"turns": hashlib.sha256(), "loss": hashlib.sha256()}
        for part in conv_parts:
            for name in ("n_turns", "loss_chars", "formatted_chars"):
                result[name] += part[name]
            for name, hasher in hashers.items():
                hasher.update(part[name].encode())
                result[f"{name}_sha256"] = (
                    part[name] if part["whole"] else hasher.hexdigest()
                )
        yield result
