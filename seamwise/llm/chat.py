"""Render DataFrames of chat turns as training examples with loss masks."""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import count, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from seamwise.functions.membership import bloom_might_contain
from seamwise.llm.chat_formats import INSTRUCTION_BRACKETS, ChatFormat
from seamwise.llm.template_syntax import TemplateError
from seamwise.llm.workers import ship_package_to_executors, sanitize_text

MAX_TURNS_PER_EXAMPLE = 1024

_EXAMPLES_SCHEMA = (
    "conv_id BIGINT, section BIGINT, piece BIGINT, text STRING, "
    "loss_spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, error STRING"
)
_DIGESTS_SCHEMA = "conv_id BIGINT, n_turns BIGINT, turns_sha256 STRING, loss_chars BIGINT, loss_sha256 STRING, formatted_chars BIGINT"
_MESSAGE_FIELDS = ("conv_id", "turn", "role", "text")
_ROWS_PER_BATCH = 256
_EXPECTED_LONG_CONVERSATIONS = 10_000


def format_conversations(
    turns: DataFrame,
    chat_format: ChatFormat = INSTRUCTION_BRACKETS,
    add_generation_prompt: bool = False,
    example_turns: int = MAX_TURNS_PER_EXAMPLE,
) -> DataFrame:
    """Render (conv_id, turn, role, text) rows as (conv_id, section, piece, text, loss_spans, error) examples.

    `loss_spans` holds the end-exclusive code point ranges of the template's generation blocks. A conversation
    normally produces one example. To bound task memory, a conversation with more than `example_turns` rows is split
    into sections covering that many turn numbers, and a section that still has too many rows is split into pieces.
    Concatenating the texts in (section, piece) order gives the full rendering; spans are relative to each example.
    Conversations are never split if the template uses `messages` for anything other than a single top-level loop.

    A null role or text is treated as an empty string. Null turn numbers sort first, ties are broken by role and then
    text, and duplicate rows are all rendered. Rows with a null conv_id form one conversation. If an example fails to
    render, its text is null and `error` holds the message. Other columns are ignored. Empty input gives empty output.
    """
    unsplit_df, sectioned_df = _build_examples(
        turns, chat_format, add_generation_prompt, example_turns
    )
    return unsplit_df.union(sectioned_df)


def digest_conversations(
    turns: DataFrame,
    chat_format: ChatFormat = INSTRUCTION_BRACKETS,
    example_turns: int = MAX_TURNS_PER_EXAMPLE,
) -> DataFrame:
    """Render each conversation and compute its digests from only the rendered text and loss mask.

    `turns_sha256` hashes role, newline, text, newline for each of the `n_turns` parsed turns. `loss_chars` and
    `loss_sha256` cover all unescaped text in the loss spans, and `formatted_chars` is the rendered length. Compare
    these with the input to verify that a format round-trips without dropping or injecting content. Nulls, ties and
    duplicates are handled as in `format_conversations`.
    """
    unsplit_df, sectioned_df = _build_examples(
        turns, chat_format, add_generation_prompt=False, example_turns=example_turns
    )
    # Digests are order-dependent. Only the examples of long conversations still need sorting.
    sectioned_df = sectioned_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "section", "piece"
    )
    digest_fn = partial(_digest_examples, chat_format=chat_format)
    return _map_rows(unsplit_df, digest_fn, _DIGESTS_SCHEMA).union(
        _map_rows(sectioned_df, digest_fn, _DIGESTS_SCHEMA)
    )


def _build_examples(
    turns: DataFrame,
    chat_format: ChatFormat,
    add_generation_prompt: bool,
    example_turns: int,
) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames of examples: conversations that need no splitting, and the few that may be split."""
    # Compile on the driver so that a malformed template fails before any task runs.
    can_split = (
        chat_format.compile(add_generation_prompt).only_loop_over("messages")
        is not None
    )
    text_cols = [sanitize_text(name).alias(name) for name in ("role", "text")]
    df = turns.select(F.col("conv_id").cast("bigint"), "turn", *text_cols)
    long_ids_df = (
        df.groupBy("conv_id")
        .count()
        .where(F.col("count") > example_turns)
        .select("conv_id")
    )
    may_need_split = (
        bloom_might_contain(F.col("conv_id"), long_ids_df, _EXPECTED_LONG_CONVERSATIONS)
        if can_split
        else F.lit(False)
    )
    unsplit_df = (
        df.where(~may_need_split)
        .repartition("conv_id")
        .sortWithinPartitions(*df.columns)
    )
    sectioned_df = (
        _assign_sections(df.where(may_need_split), example_turns)
        .repartition("conv_id", "section")
        .sortWithinPartitions("conv_id", "section", "turn", "role", "text")
    )
    return (
        _map_rows(
            unsplit_df,
            partial(_render_conversations, chat_format, add_generation_prompt),
            _EXAMPLES_SCHEMA,
        ),
        _map_rows(
            sectioned_df,
            partial(
                _render_sections, chat_format, add_generation_prompt, example_turns
            ),
            _EXAMPLES_SCHEMA,
        ),
    )


def _assign_sections(df: DataFrame, example_turns: int) -> DataFrame:
    """Add `section`, `n_before` (the conversation's rows in earlier sections) and `n_turns` (its total rows)."""
    df = df.withColumn(
        "place", F.struct("conv_id", _section_index(example_turns).alias("section"))
    )
    conv_window = Window.partitionBy("place.conv_id")
    n_turns = F.sum("count").over(conv_window)
    n_before = F.sum("count").over(conv_window.orderBy("place.section")) - F.col(
        "count"
    )
    counts_df = (
        df.groupBy("place")
        .count()
        .select("place", n_before.alias("n_before"), n_turns.alias("n_turns"))
    )
    is_long = F.col("n_turns") > example_turns
    return df.join(counts_df, "place").select(
        *_MESSAGE_FIELDS,
        F.when(is_long, F.col("place.section")).otherwise(0).alias("section"),
        F.when(is_long, F.col("n_before")).otherwise(0).alias("n_before"),
        "n_turns",
    )


def _section_index(example_turns: int) -> Column:
    return F.call_function(
        "div", F.greatest(F.col("turn").cast("bigint"), F.lit(0)), F.lit(example_turns)
    )


def _map_rows(df: DataFrame, func, schema: str) -> DataFrame:
    """Stream each partition, in order, through a generator that consumes dicts and yields tuples."""
    ship_package_to_executors(df.sparkSession)
    row_type = pa.struct(to_arrow_schema(DataType.fromDDL(schema)))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(i, _ROWS_PER_BATCH)
            for batch in batches
            for i in range(0, len(batch), _ROWS_PER_BATCH)
        )
        results = func(row for chunk in chunks for row in chunk.to_pylist())
        while output_rows := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(output_rows, row_type))

    return df.mapInArrow(map_batches, schema)


def _render_conversations(
    chat_format: ChatFormat, add_generation_prompt: bool, turns: Iterable[dict]
) -> Iterator[tuple]:
    template = chat_format.compile(add_generation_prompt)
    for conv_id, messages in groupby(turns, itemgetter("conv_id")):
        yield conv_id, 0, 0, *_try_render(template.render, messages=list(messages))


def _render_sections(
    chat_format: ChatFormat,
    add_generation_prompt: bool,
    example_turns: int,
    turns: Iterable[dict],
) -> Iterator[tuple]:
    template = chat_format.compile(add_generation_prompt)
    for (*key, offset, n_turns), section in groupby(
        turns, itemgetter("conv_id", "section", "n_before", "n_turns")
    ):
        piece_ids = count()
        while messages := [
            {name: turn[name] for name in _MESSAGE_FIELDS}
            for turn in islice(section, example_turns)
        ]:
            yield *key, next(piece_ids), *_try_render(
                template.render_part, "messages", messages, offset, n_turns
            )
            offset += len(messages)


def _try_render(render_fn: Callable, *args, **kwargs) -> tuple:
    """Call `render_fn` and return (text, loss_spans, error), capturing any TemplateError message in `error`."""
    try:
        return *render_fn(*args, **kwargs), None
    except TemplateError as error:
        return None, [], str(error)


def _digest_examples(
    examples: Iterable[dict], chat_format: ChatFormat
) -> Iterator[tuple]:
    for conv_id, conv_examples in groupby(examples, itemgetter("conv_id")):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for example in conv_examples:
            formatted = example["text"] or ""
            formatted_chars += len(formatted)
            for role, text in chat_format.read_turns(formatted):
                turns_hash.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            for span in example["loss_spans"]:
                loss_text = chat_format.unescape(formatted[span["start"] : span["end"]])
                loss_hash.update(loss_text.encode())
                loss_chars += len(loss_text)
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars
