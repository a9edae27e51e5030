"""A chat template for multimodal turns, and a parser for its output.

A turn is rendered as ``<turn ROLE>``, a newline, its parts, ``</turn>`` and a newline. Attachments
are rendered as ``<image/>``, ``<audio/>`` or ``<document/>``. Markers in the input text are escaped
by inserting a backslash after the ``<``, in addition to any already there. Other text is unchanged.
"""

import math
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import quote, unquote

END_OF_TURN = "</turn>\n"

_MARKER_AHEAD = r"(?=\\*/?(?:turn|image|audio|document))"
_TO_ESCAPE = re.compile("<" + _MARKER_AHEAD)
_ESCAPED = re.compile(r"<\\" + _MARKER_AHEAD)
_TURN_PATTERN = re.compile(r"<turn ([^>]*)>\n(.*?)" + END_OF_TURN, re.DOTALL)


@dataclass(frozen=True)
class TokenRates:
    """Token counts that a model's encoders produce for each type of attachment placeholder."""

    image_tile_pixels: int = 512
    per_image_tile: int = 256
    per_audio_second: float = 25.0
    per_document_page: int = 512


class Text(NamedTuple):
    text: str | None

    def accept(self, visitor: "TurnWriter") -> None:
        visitor.visit_text(self)


class Image(NamedTuple):
    uri: str | None
    width: int | None
    height: int | None

    def accept(self, visitor: "TurnWriter") -> None:
        visitor.visit_image(self)


class Audio(NamedTuple):
    uri: str | None
    seconds: float | None

    def accept(self, visitor: "TurnWriter") -> None:
        visitor.visit_audio(self)


class Document(NamedTuple):
    uri: str | None
    pages: int | None

    def accept(self, visitor: "TurnWriter") -> None:
        visitor.visit_document(self)


def parse_parts(
    parts: Iterable[dict | None] | None,
) -> Iterator[Text | Image | Audio | Document]:
    """Parse parts by ``type``, skipping nulls and treating unknown types as text."""
    part_classes = {"image": Image, "audio": Audio, "document": Document}
    for part in filter(None, parts or ()):
        part_class = part_classes.get(part.get("type"), Text)
        yield part_class(*map(part.get, part_class._fields))


class TurnWriter:
    """Visitor that renders the parts of one turn as a string. Offsets are in code points.

    A missing, non-positive or non-finite size defaults to one tile, second or page.
    """

    def __init__(
        self, role: str, count_tokens: Callable[[str], int], rates: TokenRates
    ):
        self._count_tokens = count_tokens
        self._rates = rates
        self._pending: list[str] = []
        self.formatted = f"<turn {quote(role)}>\n"
        self.text_spans: list[tuple[int, int]] = []
        self.attachments: list[tuple[str, str | None, int, int]] = []
        # The opening and closing markers are one token each.
        self.n_tokens = 2 + count_tokens(role)

    def write(self, parts: Iterable[Text | Image | Audio | Document]) -> "TurnWriter":
        for part in parts:
            part.accept(self)
        self._flush_text()
        self.formatted += END_OF_TURN
        return self

    def visit_text(self, part: Text) -> None:
        self._pending.append(part.text or "")

    def visit_image(self, part: Image) -> None:
        tile_size = self._rates.image_tile_pixels
        n_tiles = math.ceil(_sanitize_size(part.width) / tile_size) * math.ceil(
            _sanitize_size(part.height) / tile_size
        )
        self._attach("image", part.uri, n_tiles * self._rates.per_image_tile)

    def visit_audio(self, part: Audio) -> None:
        self._attach(
            "audio",
            part.uri,
            math.ceil(_sanitize_size(part.seconds) * self._rates.per_audio_second),
        )

    def visit_document(self, part: Document) -> None:
        self._attach(
            "document",
            part.uri,
            _sanitize_size(part.pages) * self._rates.per_document_page,
        )

    def _attach(self, kind: str, uri: str | None, n_tokens: int) -> None:
        self._flush_text()
        self.attachments.append((kind, uri, len(self.formatted), n_tokens))
        self.formatted += f"<{kind}/>"
        self.n_tokens += n_tokens

    def _flush_text(self) -> None:
        """Write the buffered text parts, escaping them together since a marker may span parts."""
        text, self._pending = escape("".join(self._pending)), []
        if text:
            self.text_spans.append(
                (len(self.formatted), len(self.formatted) + len(text))
            )
            self.formatted += text
            self.n_tokens += self._count_tokens(text)


def escape(text: str) -> str:
    return _TO_ESCAPE.sub(r"<\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub("<", text)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and unescaped text of each turn, preserving attachment placeholders."""
    for turn in _TURN_PATTERN.finditer(formatted):
        yield unquote(turn[1]), unescape(turn[2])


def _sanitize_size(value: float | None) -> float:
    return value if value is not None and 0 < value < math.inf else 1
