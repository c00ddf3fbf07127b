"""Decodes one layer of encoding and maps each decoded byte back to its source span."""

import binascii
import bz2
import html
import lzma
import re
import unicodedata
import zlib
from array import array
from bisect import bisect_right
from collections.abc import Callable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

Span = tuple[int, int]

# Maps a span of decoded bytes to the span of encoded bytes that contains it.
SpanMapper = Callable[[int, int], Span]


class DecodedSegment(NamedTuple):
    """The decoded content of an input segment, with a mapping back to source offsets."""

    encoding: str
    content: bytes
    origin: SpanMapper


@dataclass
class DecodeBudget:
    """Tracks how many more bytes may be decoded."""

    room: int

    def take(self, size: int) -> bool:
        """Try to consume ``size`` bytes. Failure halves the budget, so many decompression bombs cost at most two."""
        fits = size <= self.room
        self.room = self.room - size if fits else self.room // 2
        return fits


# Repeated percent-encoding, such as %2541, is decoded in a single step.
_URL_ESCAPE = re.compile(rb"%(?:25)*[0-9A-Fa-f]{2}")
_FORM_ESCAPE = re.compile(_URL_ESCAPE.pattern + rb"|\+")
_BACKSLASH_ESCAPE = re.compile(
    rb"""\\(?:u[0-9a-f]{4}|u\{[0-9a-f]{1,5}\}|x[0-9a-f]{2}|(?-i:[nrt])|["'/\\])""", re.I
)
_CHARACTER_REFERENCE = re.compile(
    rb"&(?:amp;)*(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|[A-Za-z]{2,8});"
)
# In UTF-8: no-break space, soft hyphen, special-width and zero-width spaces, word joiner, byte order mark, full-width
# forms and mathematical letters.
_LOOKALIKE = re.compile(
    rb"\xc2[\xa0\xad]|\xe2\x80[\x80-\x8f]|\xe2\x81\xa0|\xef\xbb\xbf|\xef[\xbc\xbd][\x80-\xbf]"
    rb"|\xf0\x9d[\x90-\x9f][\x80-\xbf]"
)
_LINE_END = re.compile(rb"\n(?<!\S{15}\n)(?<!\S{15}\r\n)")
_CONTROL_ESCAPES = {b"n": b"\n", b"r": b"\r", b"t": b"\t"}

# Standard or URL-safe alphabet, optionally line-wrapped. Shorter runs cannot hold a secret, even a compressed one.
_BASE64 = re.compile(rb"[\w+/-]{15,}+(?:\r?\n[\w+/-]++)*+")
_LINE_BREAK = re.compile(rb"\r?\n")
_URL_SAFE_TO_STANDARD = bytes.maketrans(b"-_", b"+/")

# Magic bytes and decompressor factory for each format.
_COMPRESSION_FORMATS = {
    "gzip": (re.compile(rb"\x1f\x8b\x08"), partial(zlib.decompressobj, wbits=31)),
    "zlib": (re.compile(rb"x[\x01\x5e\x9c\xda]"), zlib.decompressobj),
    "bzip2": (re.compile(rb"BZh[1-9]1AY&SY"), bz2.BZ2Decompressor),
    "xz": (
        re.compile(rb"\xfd7zXZ\x00"),
        partial(lzma.LZMADecompressor, memlimit=128 << 20),
    ),
}
# Decompress in small chunks so that a corrupt stream still yields the data before the corruption.
_DECOMPRESS_CHUNK_BYTES = 16


def unwrap(content: bytes, budget: DecodeBudget) -> Iterator[DecodedSegment]:
    """Yield every single-step decoding of any part of ``content``. Decompression stops once it exceeds the budget."""
    yield from _decode_escaped_lines(
        content, "url", _URL_ESCAPE, _URL_ESCAPE, _decode_url_escape
    )
    yield from _decode_escaped_lines(
        content, "url", _URL_ESCAPE, _FORM_ESCAPE, _decode_url_escape
    )
    yield from _decode_escaped_lines(
        content,
        "unicode",
        _BACKSLASH_ESCAPE,
        _BACKSLASH_ESCAPE,
        _decode_backslash_escape,
    )
    yield from _decode_escaped_lines(
        content, "unicode", _LOOKALIKE, _LOOKALIKE, _normalize_character
    )
    yield from _decode_escaped_lines(
        content,
        "html",
        _CHARACTER_REFERENCE,
        _CHARACTER_REFERENCE,
        _decode_character_reference,
    )
    yield from _decode_base64_runs(content)
    yield from _decompress_streams(content, budget)


def _decode_url_escape(escape: bytes) -> bytes:
    return b" " if escape == b"+" else binascii.unhexlify(escape[-2:])


def _decode_backslash_escape(escape: bytes) -> bytes:
    letter = escape[1:2].lower()
    digits = escape[2:].strip(b"{}")
    if letter == b"x":
        return binascii.unhexlify(digits)
    return (
        chr(int(digits, 16)).encode(errors="replace")
        if digits
        else _CONTROL_ESCAPES.get(letter, letter)
    )


def _decode_character_reference(reference: bytes) -> bytes:
    return html.unescape("&" + reference[1:].replace(b"amp;", b"").decode()).encode()


def _normalize_character(encoded: bytes) -> bytes:
    character = encoded.decode()
    return (
        b""
        if unicodedata.category(character) == "Cf"
        else unicodedata.normalize("NFKC", character).encode()
    )


def _decode_escaped_lines(
    content: bytes,
    encoding: str,
    detection_pattern: re.Pattern,
    escape: re.Pattern,
    decode: Callable[[bytes], bytes],
) -> Iterator[DecodedSegment]:
    """Yield each line that matches ``detection_pattern``, with every ``escape`` in it decoded."""
    end = 0
    while match := detection_pattern.search(content, end):
        start, end = _find_line_span(content, match.start())
        decoded, span_mapper = _replace_escapes(content, start, end, escape, decode)
        if decoded and decoded != content[start:end]:
            yield DecodedSegment(encoding, decoded, span_mapper)


def _find_line_span(content: bytes, position: int) -> Span:
    """Return the span of the line at ``position``. A newline after a very long word may be a wrap, so it is ignored."""
    start = content.rfind(b"\n", 0, position)
    while start >= 0 and not _LINE_END.match(content, start):
        start = content.rfind(b"\n", 0, start)
    end_match = _LINE_END.search(content, position)
    return start + 1, end_match.start() if end_match else len(content)


def _replace_escapes(
    content: bytes,
    start: int,
    end: int,
    escape: re.Pattern,
    decode: Callable[[bytes], bytes],
) -> tuple[bytes, SpanMapper]:
    """Return the unescaped ``content[start:end]`` and its span mapper. Literal and decoded segments alternate."""
    decoded = bytearray()
    decoded_offsets = array("q", [0])
    source_offsets = array("q", [start])
    for match in escape.finditer(content, start, end):
        decoded += content[source_offsets[-1] : match.start()]
        decoded_offsets.append(len(decoded))
        decoded += decode(match[0])
        decoded_offsets.append(len(decoded))
        source_offsets.extend(match.span())
    decoded += content[source_offsets[-1] : end]

    def get_source_span(position: int) -> Span:
        segment = bisect_right(decoded_offsets, position) - 1
        source_pos = source_offsets[segment] + position - decoded_offsets[segment]
        return (
            (source_offsets[segment], source_offsets[segment + 1])
            if segment % 2
            else (source_pos, source_pos + 1)
        )

    return bytes(decoded), lambda first, stop: (
        get_source_span(first)[0],
        get_source_span(stop - 1)[1],
    )


def _decode_base64_runs(content: bytes) -> Iterator[DecodedSegment]:
    """Decode each base64 run at all four offsets, since it may start with a path or another prefix."""
    for run in _BASE64.finditer(content):
        digits, span_mapper = _replace_escapes(
            content, *run.span(), _LINE_BREAK, lambda _: b""
        )
        digits = digits.translate(_URL_SAFE_TO_STANDARD)
        for offset in range(4):
            has_extra_digit = (len(digits) - offset) % 4 == 1
            decoded = binascii.a2b_base64(
                digits[offset : len(digits) - has_extra_digit] + b"=="
            )
            yield DecodedSegment(
                "base64", decoded, partial(_base64_source_span, span_mapper, offset)
            )


def _base64_source_span(
    unwrapped: SpanMapper, offset: int, first: int, stop: int
) -> Span:
    return unwrapped(offset + 4 * first // 3, offset + (4 * stop + 2) // 3)


def _decompress_streams(
    content: bytes, budget: DecodeBudget
) -> Iterator[DecodedSegment]:
    """Decompress each embedded stream. Any byte may depend on any other, so every span maps to the whole stream."""
    for encoding, (magic, make_decompressor) in _COMPRESSION_FORMATS.items():
        for match in magic.finditer(content):
            decompressor = make_decompressor()
            decoded = bytearray()
            end = match.start()
            with suppress(zlib.error, lzma.LZMAError, OSError):
                while (
                    not decompressor.eof
                    and end < len(content)
                    and len(decoded) <= budget.room
                ):
                    chunk = content[end : end + _DECOMPRESS_CHUNK_BYTES]
                    end += len(chunk)
                    decoded += decompressor.decompress(
                        chunk, budget.room + 1 - len(decoded)
                    )
            if decoded:
                stream_span = match.start(), end - len(decompressor.unused_data)
                yield DecodedSegment(
                    encoding, bytes(decoded), lambda first, stop, span=stream_span: span
                )
