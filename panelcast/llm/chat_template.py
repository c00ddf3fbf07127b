"""Chat template for serializing turns to a single string and parsing them back."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as ``turn_start``, role, ``text_start``, text and ``turn_end``.

    Content must not be able to inject these markers or the tokenizer's other ``reserved`` strings. Inside roles and
    texts they are escaped with a backslash after their first character. A string that already has backslashes there
    gets one more, which makes escaping reversible. All other text is unchanged.
    """

    turn_start: str = "<s>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")

    def __post_init__(self) -> None:
        controls = self.controls
        first_chars = {control[:1] for control in controls}
        if any(
            len(control) < 2 or "\\" in control or first_chars & set(control[1:])
            for control in controls
        ):
            raise ValueError(
                "A control string needs two characters, no backslash, and no opening character inside"
            )
        if sum(
            control.startswith(prefix) for control in controls for prefix in controls
        ) > len(controls):
            raise ValueError("No control string may begin with another")

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings that require escaping."""
        return self.turn_start, self.text_start, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        """Escape every control string in ``text``."""
        return F.regexp_replace(text, self._opening_character(), r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape``."""
        return F.regexp_replace(text, self._opening_character() + r"\\", "$1")

    def header(self, role: Column) -> Column:
        """Build the header that precedes a turn's text."""
        return F.concat(
            F.lit(self.turn_start), self.escape(role), F.lit(self.text_start)
        )

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of turns with unescaped ``role`` and ``text`` fields."""

        def parse_turn(raw_turn: Column) -> Column:
            parts = F.split(
                F.substr(raw_turn, F.lit(len(self.turn_start) + 1)),
                re.escape(self.text_start),
            )
            return F.struct(
                self.unescape(parts[0]).alias("role"),
                self.unescape(parts[1]).alias("text"),
            )

        return F.transform(
            F.filter(
                F.split(formatted, re.escape(self.turn_end)), lambda part: part != ""
            ),
            parse_turn,
        )

    def _opening_character(self) -> str:
        alternatives = (
            rf"{re.escape(control[0])}(?=\\*+{re.escape(control[1:])})"
            for control in self.controls
        )
        return f"({'|'.join(alternatives)})"
