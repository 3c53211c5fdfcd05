"""Turning conversations into training windows that fit a token budget, from built-in functions alone.

Prefix sums of the turns' tokens give each turn its place in the conversation. A window takes whole turns while
they fit. In front of them it repeats the system turn in force and a little history, with the loss masked, so that
each assistant text is a target exactly once.

Windows are cut within blocks of a fixed number of tokens, each of which also receives the history that precedes it.
Nearly every conversation is one block, and its text is shuffled once. The turns of a longer one first find their
blocks by running sums over slices, so no task ever gathers such a conversation.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    inline,
    isnotnull,
    isnull,
    least,
    left,
    lit,
    min_by,
    regexp_count,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_element_at,
    when,
    zeroifnull,
    zip_with,
)

from tapeline.functions.columns import (
    ColumnOrName,
    alias_columns,
    integer_divide,
    with_expensive_columns,
)
from tapeline.llm.chat_template import ROLE_DELIMITERS, START, render_turn, unescape
from tapeline.llm.columns import let, null_to_empty
from tapeline.operators.ordered import (
    Running,
    make_balanced_slicer,
    add_running_aggregates,
)
from tapeline.scratch import materialize, materialize_and_broadcast_if_small

TURNS_PER_SLICE = 100_000

_TURN_ORDER = ("turn", "role", "text")
_TURN = "struct<role string, marked string, tokens long>"


@dataclass(frozen=True)
class ChatBudget:
    """Sizes in tokens. A new window also starts with the first turn of every block of `windows_per_block` windows."""

    window: int = 1024
    history: int = 256
    marks_per_turn: int = 3
    windows_per_block: int = 32

    def __post_init__(self):
        if (
            not 0 <= self.history < self.window
            or min(self.marks_per_turn, self.windows_per_block) < 1
        ):
            raise ValueError(
                "history must be less than a window, and marks and blocks must not be empty"
            )


def estimate_tokens(text: Column) -> Column:
    """Count runs of up to six letters or three digits, and every other visible character."""
    return regexp_count(text, lit(r"\p{L}{1,6}|\p{N}{1,3}|\S"))


def format_chats(
    turns: DataFrame,
    budget: ChatBudget = ChatBudget(),
    count_tokens: Callable[[Column], Column] = estimate_tokens,
) -> DataFrame:
    """One row per window of the conversations in `conv_id`, `turn`, `role` and `text`. Other columns are ignored.

    - `conv_id`, `start`: the conversation, and its tokens before the window's own turns, which orders the windows.
    - `text`, `n_tokens`: the formatted window. `n_context_turns` of its turns are repeated and `n_turns` its own.
    - `loss_spans`: the `start`, from 0, and `length` in code points of each of its own assistant texts.
    - `is_whole`: the conversation fits a block and has no other window.
    - `over_budget`: the window has one turn of its own that, with the system turn, is too long. Nothing is cut off.

    Turns go by `turn`, nulls first, then by role and text, and repeated rows are repeated turns. A null role or text
    is empty. Rows without `conv_id` form one conversation. An empty table has no windows.
    """
    is_whole = col("is_only_block") & (size("windows") == 1)
    return (
        format_blocks(turns, budget, count_tokens)
        .withColumn("is_whole", is_whole)
        .select("conv_id", inline("windows"), "is_whole")
        .withColumn("over_budget", col("n_tokens") > budget.window)
    )


def format_blocks(
    turns: DataFrame,
    budget: ChatBudget = ChatBudget(),
    count_tokens: Callable[[Column], Column] = estimate_tokens,
) -> DataFrame:
    """Like `format_chats`, but one row holds all `windows` of a block, in order.

    `is_only_block` says that these are all windows of `conv_id`, so work on whole conversations needs no further
    shuffle for them.
    """
    role = null_to_empty("role").alias("role")
    text = null_to_empty("text")
    tokens = count_tokens(text).cast("long") + budget.marks_per_turn
    rows = turns.select(
        "conv_id", "turn", role, text.alias("text"), tokens.alias("tokens")
    )
    blocks = with_expensive_columns(
        _build_blocks(rows, budget),
        {"windows": transform(_window_bounds(budget), _format_window)},
    )
    return blocks.filter(size("windows") > 0).select(
        "conv_id", "is_only_block", "windows"
    )


def loss_text(
    text: ColumnOrName = "text", spans: ColumnOrName = "loss_spans"
) -> Column:
    """All text of a window that lies under the loss mask, unescaped, with nothing in between."""
    return array_join(
        transform(
            spans,
            lambda span: unescape(substring(text, span["start"] + 1, span["length"])),
        ),
        "",
    )


def _build_blocks(rows: DataFrame, budget: ChatBudget) -> DataFrame:
    """For each block: its `own` turns, these and their history as `known`, and the `system` turn before them all."""
    block_tokens = budget.window * budget.windows_per_block
    sizes = rows.groupBy(col("conv_id").alias("long_id")).agg(
        F.sum("tokens").alias("total")
    )
    long_ids = materialize_and_broadcast_if_small(
        sizes.filter(col("total") > block_tokens).select("long_id")
    )
    is_long = col("conv_id").eqNullSafe(col("long_id"))
    of_short = rows.join(long_ids, is_long, "anti")
    # The opening of the text lets slices part turns that all have the same number.
    of_long = materialize(
        rows.join(long_ids, is_long, "semi").withColumn(
            "opening", left("text", lit(32))
        )
    )

    said = struct("role", "text", "tokens")
    own_block, served_block = (
        integer_divide(col("start") + reach, block_tokens)
        for reach in (0, budget.history)
    )
    placed = (
        add_running_aggregates(
            of_long,
            ["conv_id"],
            _TURN_ORDER,
            make_balanced_slicer(
                of_long, ["conv_id", "turn", "role", "opening"], TURNS_PER_SLICE
            ),
            start=Running("sum", "tokens").before(),
            system=Running("last", when(col("role") == "system", said)).before(),
        )
        .fillna({"start": 0})
        .withColumn("block", explode(sequence(own_block, served_block)))
    )

    def rendered(turn: Column) -> Column:
        marked = render_turn(turn["role"], turn["text"])
        return struct(
            *alias_columns(
                {"role": turn["role"], "marked": marked, "tokens": turn["tokens"]}
            )
        )

    starts = aggregate(
        "turns.tokens",
        array(zeroifnull("start")).cast("array<long>"),
        lambda sums, tokens: concat(sums, array(element_at(sums, -1) + tokens)),
    )
    known = zip_with(
        F.slice(starts, 1, size("turns")),
        "turns",
        lambda start, turn: struct(start.alias("start"), rendered(turn).alias("turn")),
    )
    return (
        placed.unionByName(of_short, allowMissingColumns=True)
        .groupBy("conv_id", "block")
        .agg(
            sort_array(collect_list(struct(*_TURN_ORDER, "tokens"))).alias("turns"),
            F.min("start").alias("start"),
            min_by("system", "start").alias("system"),
        )
        .withColumns(
            {
                "known": known,
                "system": when(isnotnull("system"), rendered(col("system"))),
            }
        )
        .withColumn(
            "own",
            F.filter(
                "known",
                lambda place: place["start"] >= zeroifnull("block") * block_tokens,
            ),
        )
        .withColumn("is_only_block", isnull("block"))
    )


def _turn_end_offset(place: Column) -> Column:
    return place["start"] + place["turn"]["tokens"]


def _total(numbers: Column) -> Column:
    return aggregate(numbers, lit(0).cast("long"), lambda total, number: total + number)


def _window_bounds(budget: ChatBudget) -> Column:
    """For each window of a block: the `start` of its first turn, the `limit` that its turns end by, its `context`."""

    def context_of(first: Column) -> Column:
        earlier = F.filter("known", lambda place: place["start"] < first["start"])
        systems = F.filter(earlier["turn"], lambda turn: turn["role"] == "system")

        def with_history(system: Column) -> Column:
            room = (
                budget.window
                - first["turn"]["tokens"]
                - coalesce(system["tokens"], lit(0))
            )
            oldest = first["start"] - least(room, lit(budget.history))
            history = F.filter(
                earlier,
                lambda place: (place["start"] >= oldest)
                & (place["turn"]["role"] != "system"),
            )
            return concat(array_compact(array(system)), history["turn"])

        return let(coalesce(try_element_at(systems, lit(-1)), "system"), with_history)

    def opened_at(first: Column) -> Column:
        def window(context: Column) -> Column:
            limit = first["start"] + budget.window - _total(context["tokens"])
            return struct(
                *alias_columns(
                    {"start": first["start"], "limit": limit, "context": context}
                )
            )

        return let(context_of(first), window)

    def take(windows: Column, place: Column) -> Column:
        fits = _turn_end_offset(place) <= try_element_at(windows, lit(-1))["limit"]
        return when(fits, windows).otherwise(concat(windows, array(opened_at(place))))

    return aggregate(
        "own",
        array().cast(f"array<struct<start long, limit long, context array<{_TURN}>>>"),
        take,
    )


def _format_window(cut: Column) -> Column:
    """The formatted window that one of a block's `_cuts` describes."""
    first, context = cut["start"], cut["context"]

    def is_inside(place: Column) -> Column:
        return (place["start"] == first) | (
            (place["start"] > first) & (_turn_end_offset(place) <= cut["limit"])
        )

    def formatted(own: Column) -> Column:
        all_turns = concat(context, own)
        return struct(
            first.alias("start"),
            concat(lit(START), array_join(all_turns["marked"], "")).alias("text"),
            _total(all_turns["tokens"]).alias("n_tokens"),
            size(context).alias("n_context_turns"),
            size(own).alias("n_turns"),
            _loss_spans(context, own).alias("loss_spans"),
        )

    return let(F.filter("own", is_inside)["turn"], formatted)


def _loss_spans(context: Column, own: Column) -> Column:
    opening, closing = map(len, ROLE_DELIMITERS["assistant"])

    def advance(state: Column, turn: Column) -> Column:
        length = F.length(turn["marked"])
        span = struct(
            (state["position"] + opening).alias("start"),
            (length - opening - closing).alias("length"),
        )
        spans = when(
            turn["role"] == "assistant", concat(state["spans"], array(span))
        ).otherwise(state["spans"])
        return struct(
            (state["position"] + length).alias("position"), spans.alias("spans")
        )

    beginning = struct(
        (len(START) + F.length(array_join(context["marked"], ""))).alias("position"),
        array().cast("array<struct<start int, length int>>").alias("spans"),
    )
    return aggregate(own, beginning, advance)["spans"]
