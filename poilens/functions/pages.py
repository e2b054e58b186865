"""Parsing of stored web pages, whatever their markup."""

from __future__ import annotations

from html.parser import HTMLParser


class PageParser(HTMLParser):
    """The standard library's parser, which reads on after a malformed declaration."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Take a section such as ``<![if x]>`` for a comment; the parser fails on unknown ones."""
        return self.parse_bogus_comment(i)
