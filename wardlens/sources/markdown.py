"""Render report tables as a Markdown document."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple


class PrintedTable(NamedTuple):
    """A small table to render. Each row holds a ``section`` followed by one text cell per heading."""

    caption: str
    headings: Sequence[str]
    rows: Sequence[Sequence[str | None]]


def to_markdown(tables: Iterable[PrintedTable]) -> str:
    """Render each table under its caption, with a bold header row at the start of each section."""
    lines = []
    for table in tables:
        lines += [
            f"## {table.caption}",
            "",
            _format_row(table.headings),
            _format_row(["---"] * len(table.headings)),
        ]
        current_section = None
        for section, *cells in table.rows:
            if section != current_section:
                lines.append(
                    _format_row(
                        [section and f"**{section}**", *[None] * (len(cells) - 1)]
                    )
                )
            lines.append(_format_row(cells))
            current_section = section
        lines.append("")
    return "\n".join(lines)


def _format_row(cells: Sequence[str | None]) -> str:
    return (
        "| "
        + " | ".join(
            " ".join((cell or "").replace("|", "\\|").split()) for cell in cells
        )
        + " |"
    )
