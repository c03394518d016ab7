"""What an operator carries over from one piece of a feed to the next.

Operators that depend on earlier rows take a ``memory``. What they remember are DataFrames, so
one definition serves a whole table and a stream of micro-batches alike, and no key's rows have
to meet in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame


class StateStore:
    """The memory for input that comes in one piece: it is empty and keeps nothing.

    Attributes:
        lasting: Whether anything that is remembered can be recalled later.
        closing: Whether this piece ends the input, so that nothing may be held back.
        checks_order: Whether a piece that goes back in ``seq`` is an error, and not just late.
    """

    lasting = False
    closing = True
    checks_order = True

    def recall(self, name: str) -> DataFrame | None:
        """The rows remembered under this name during the previous piece."""
        return None

    def remember(self, name: str, rows: DataFrame) -> None:
        """Keep rows for the next piece only."""

    def look_up(
        self, name: str, keys: Sequence[str], rows: DataFrame
    ) -> DataFrame | None:
        """What earlier pieces last gave to ``update`` for the keys that occur in these rows."""
        return None

    def update(self, name: str, keys: Sequence[str], rows: DataFrame) -> None:
        """Keep one row per key until a later piece replaces it. Other keys are left untouched."""

    def value(self, name: str) -> Any:
        """The value last noted under this name, or None."""
        return None

    def note(self, name: str, value: Any) -> None:
        """Keep a small JSON value until it is noted again."""

    def cache(self, rows: DataFrame) -> DataFrame:
        """Mark rows that are used several times while this piece is handled."""
        return rows


STATELESS = StateStore()
