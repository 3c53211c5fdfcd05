"""Chat template: turn delimiters, and reversible escaping for delimiters that appear in message text."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    transform,
    when,
)

from tapeline.functions.columns import ColumnOrName

START = "<s>"
ROLE_DELIMITERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
# Any other role is written between ROLE_START and ROLE_END, and its text ends with TURN_END.
ROLE_START = "[ROLE]"
ROLE_END = "[/ROLE]"
TURN_END = "[/TURN]"
CONTROL_STRINGS = (
    START,
    *(delimiter for pair in ROLE_DELIMITERS.values() for delimiter in pair),
    ROLE_START,
    ROLE_END,
    TURN_END,
)

# Entities that replace the first character of a control string, or of a literal occurrence of one of these entities.
_ENTITIES = {"&": "&amp;", "<": "&lt;", "[": "&#91;"}


def _regex_alternation(strings) -> str:
    return "|".join(map(re.escape, strings))


def escape(text: Column) -> Column:
    """Escape control strings and existing escape sequences in `text`, leaving everything else unchanged."""
    reserved = (*_ENTITIES.values(), *CONTROL_STRINGS)
    for char, entity in _ENTITIES.items():
        suffix_pattern = _regex_alternation(
            string[1:] for string in reserved if string[0] == char
        )
        text = regexp_replace(text, f"{re.escape(char)}(?={suffix_pattern})", entity)
    return text


def unescape(text: Column) -> Column:
    """Restore text escaped by `escape`."""
    for char, entity in reversed(_ENTITIES.items()):
        text = replace(text, lit(entity), lit(char))
    return text


def render_turn(role: Column, text: Column) -> Column:
    """Escape a turn's text and wrap it in its role's delimiters."""
    prefix = concat(lit(ROLE_START), escape(role), lit(ROLE_END))
    suffix = lit(TURN_END)
    for name, (start, end) in ROLE_DELIMITERS.items():
        prefix = when(role == name, start).otherwise(prefix)
        suffix = when(role == name, end).otherwise(suffix)
    return concat(prefix, escape(text), suffix)


def parse_turns(formatted: ColumnOrName) -> Column:
    """Parse a formatted chat into an array with the `role` and unescaped `text` of each turn."""
    prefix_pattern = f"{_regex_alternation(start for start, _ in ROLE_DELIMITERS.values())}|{re.escape(ROLE_START)}(.*?){re.escape(ROLE_END)}"
    pattern = f"(?s)(?:{prefix_pattern})(.*?)(?:{_regex_alternation([TURN_END, *(end for _, end in ROLE_DELIMITERS.values())])})"

    def parse_turn(turn: Column) -> Column:
        role = unescape(regexp_extract(turn, pattern, 1))
        for name, (start, _) in ROLE_DELIMITERS.items():
            role = when(turn.startswith(start), name).otherwise(role)
        return struct(
            role.alias("role"), unescape(regexp_extract(turn, pattern, 2)).alias("text")
        )

    return transform(regexp_extract_all(formatted, lit(pattern), 0), parse_turn)
