r"""Chat templates: the markers that delimit turns, and their escaping in message text.

Escaping doubles each backslash and inserts one after a marker's first character, so ``</s>``
becomes ``<\/s>``. A tokenizer then finds no markers in the text, so no message can end its own turn.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, replace, when


def unescape(text: str) -> str:
    """Restore escaped text to its original form."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


@dataclass(frozen=True)
class ChatTemplate:
    """The opening and closing markers for each known role.

    Turns with any other role use the three ``other_role`` markers: before the role name, between
    the name and the text, and after the text.
    """

    roles: Mapping[str, tuple[str, str]]
    other_role: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[/TURN]")

    def __post_init__(self) -> None:
        prefixes = [self.other_role[0], *(prefix for prefix, _ in self.roles.values())]
        if len(set(prefixes)) < len(prefixes):
            raise ValueError("Every role needs an opening marker of its own.")
        for marker, other in product(self.markers, repeat=2):
            overlaps = other[:1] in marker[1:] or (
                marker != other and marker.startswith(other)
            )
            if len(marker) < 2 or "\\" in marker or overlaps:
                raise ValueError(
                    f"The marker {marker!r} cannot be escaped unambiguously."
                )

    @property
    def markers(self) -> list[str]:
        """All distinct markers in the template, sorted."""
        return sorted(
            {*self.other_role, *(m for pair in self.roles.values() for m in pair)}
        )

    def escape(self, text: Column) -> Column:
        """Escape all backslashes and markers in ``text``."""
        replacements = [
            ("\\", "\\\\"),
            *((m, f"{m[0]}\\{m[1:]}") for m in self.markers),
        ]
        return reduce(
            lambda acc, pair: replace(acc, *map(lit, pair)), replacements, text
        )

    def frame(self, role: Column) -> tuple[Column, Column]:
        """Return the prefix and suffix that enclose a turn's text for ``role``."""
        before_name, after_name, after_text = map(lit, self.other_role)
        prefix = concat(before_name, self.escape(role), after_name)
        suffix = after_text
        for name, (role_prefix, role_suffix) in self.roles.items():
            prefix = when(role == name, role_prefix).otherwise(prefix)
            suffix = when(role == name, role_suffix).otherwise(suffix)
        return prefix, suffix

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the role and unescaped text of each turn in a rendered conversation."""
        roles = {prefix: role for role, (prefix, _) in self.roles.items()}
        segments = re.split(f"({'|'.join(map(re.escape, self.markers))})", formatted)
        pairs = zip(segments[1::2], map(unescape, segments[2::2]), strict=True)
        for prefix, text in pairs:
            yield (roles[prefix], text) if prefix in roles else (text, next(pairs)[1])
            next(pairs)


DEFAULT_TEMPLATE = ChatTemplate(
    {
        "system": ("[SYS]", "[/SYS]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("<s>", "</s>"),
    }
)
