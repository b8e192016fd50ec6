"""Single-layer decoders that find encoded byte spans and map decoded offsets back to the source."""

import base64
import bz2
import html
import lzma
import re
import unicodedata
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate

import zstandard

Span = tuple[int, int]

# The decoded bytes, and a function that maps a decoded span to its source span.
Decoded = tuple[bytes, Callable[[int, int], Span]]

_PERCENT = re.compile(rb"%[0-9A-Fa-f]{2}")
_FORM = re.compile(_PERCENT.pattern + rb"|\+")
# A plus next to an escaped colon or equals sign indicates form encoding, where plus means space.
_FORM_MARKER = re.compile(rb"%3[ADad](?:\+|(?<=\+...))")
_UNICODE = re.compile(
    rb"""\\(?:u[0-9A-Fa-f]{4}|U[0-9A-Fa-f]{8}|x[0-9A-Fa-f]{2}|u\{[0-9A-Fa-f]{1,6}\})
    | \\["'/\\nr]
    | %u[0-9A-Fa-f]{4}
    | &\#(?:[0-9]{1,7}|[xX][0-9A-Fa-f]{1,6});
    | &(?:amp|apos|colon|equals|lowbar|percnt|period|plus|quot|sol);
    | \xef(?:\xbc[\x81-\xbf]|\xbd[\x80-\x9e]|\xbb\xbf)  # full-width ASCII, byte order mark
    | \xe2(?:\x80[\x8b-\x8d]|\x81\xa0)                  # characters without width
    | \xc2\xad                                          # soft hyphen
    """,
    re.VERBOSE,
)
_LINE_BREAKS = {rb"\n": b"\n", rb"\r": b"\r"}
_WIDE_ASCII = re.compile(rb"(?:[\t-~]\x00){11,}+[\t-~]?")
_LINE = re.compile(rb"[^\n]+")
_COMPRESSED = re.compile(
    rb"\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda]|BZh[1-9]1AY|\xfd7zXZ\x00|\x28\xb5\x2f\xfd"
)
_INFLATE_STEP = 4096

_BASE64_DIGITS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_"
_MIN_BASE64_LENGTH = 16
_PLAIN_WORD = re.compile(rb"[A-Za-z][a-z]*+(?!=)")
_MIN_TEXT_LENGTH = _MIN_BASE64_LENGTH * 6 // 8
_TEXT = re.compile(rb"[\t-\r -~]{%d,}" % _MIN_TEXT_LENGTH)


def make_run_finder(alphabet: bytes, min_length: int) -> Callable[[bytes], list[Span]]:
    """Build a function that finds runs of at least ``min_length`` bytes from ``alphabet``.

    Using a translation table is several times faster than matching a regex character class.
    """
    translation_table = bytes(byte in alphabet for byte in range(256))
    run_pattern = re.compile(b"\x01" * min_length + b"+")
    return lambda data: [
        match.span()
        for match in run_pattern.finditer(data.translate(translation_table))
    ]


_find_base64_runs = make_run_finder(_BASE64_DIGITS, _MIN_BASE64_LENGTH)


def decode_once(data: bytes, byte_budget: int) -> Iterator[tuple[str, Decoded]]:
    """Apply each decoder once, yielding the non-empty results with their encoding names.

    Decompression of each stream stops one byte past ``byte_budget``.
    """
    decoders = {
        "url": _unescape(data, _PERCENT, _decode_url_escape),
        "form": _unescape(data, _FORM, _decode_url_escape, _FORM_MARKER),
        "unicode": _unescape(data, _UNICODE, _decode_backslash_escape),
        "utf-16": _decode_utf16(data),
        "base64": _decode_base64(data),
        "compressed": _decompress_streams(data, byte_budget + 1),
    }
    return (
        (name, decoded)
        for name, results in decoders.items()
        for decoded in results
        if decoded[0]
    )


def _unescape(
    data: bytes,
    escape: re.Pattern,
    decode: Callable[[bytes], bytes],
    marker: re.Pattern | None = None,
) -> Iterator[Decoded]:
    """Unescape each line that contains ``marker``, which defaults to the ``escape`` pattern.

    Whole lines are decoded because a secret may be only partly escaped.
    """
    marker = marker or escape
    if not marker.search(data):
        return
    for line in _LINE.finditer(data):
        if not marker.search(data, *line.span()):
            continue
        parts = []
        starts = []
        origins = []
        size = 0
        pos = line.start()
        for match in escape.finditer(data, *line.span()):
            literal = data[pos : match.start()]
            unescaped = decode(match[0])
            parts += [literal, unescaped]
            starts += [size, size + len(literal)]
            origins += [pos, match.start()]
            size = size + len(literal) + len(unescaped)
            pos = match.end()
        locate = partial(_locate_unescaped, [*starts, size], [*origins, pos])
        yield b"".join([*parts, data[pos : line.end()]]), locate


def _locate_unescaped(
    starts: list[int], origins: list[int], start: int, end: int
) -> Span:
    """Map an unescaped span to its source span.

    Parts alternate between literal bytes and decoded escapes. An escape is always included in full.
    """
    first = bisect_right(starts, start) - 1
    last = bisect_right(starts, end - 1) - 1
    return (
        origins[first] + (0 if first % 2 else start - starts[first]),
        origins[last + 1] if last % 2 else origins[last] + end - starts[last],
    )


def _decode_url_escape(escape: bytes) -> bytes:
    return b" " if escape == b"+" else bytes([int(escape[1:], 16)])


def _decode_backslash_escape(escape: bytes) -> bytes:
    if not escape.isascii():
        return unicodedata.normalize("NFKC", escape.decode()).encode("ascii", "ignore")
    if len(escape) == 2:
        return _LINE_BREAKS.get(escape, escape[1:])
    if escape.startswith(b"&") and escape[1:2].isalpha():
        return html.unescape(escape.decode()).encode()
    is_decimal = escape.startswith(b"&#") and escape[2:3].isdigit()
    code_point = int(escape.strip(b"\\%uUxX{}&#;"), 10 if is_decimal else 16)
    if escape.startswith(b"\\x"):
        return bytes([code_point])
    return chr(code_point).encode(errors="replace") if code_point <= 0x10FFFF else b"?"


def _decode_utf16(data: bytes) -> Iterator[Decoded]:
    """Decode ASCII runs in UTF-16 LE or BE; both put a zero byte between adjacent characters."""
    if 0 not in data:
        return
    for run in _WIDE_ASCII.finditer(data):
        yield run[0][::2], lambda start, end, offset=run.start(): (
            offset + 2 * start,
            offset + 2 * end - 1,
        )


def _decode_base64(data: bytes) -> Iterator[Decoded]:
    """Decode standard or URL-safe Base64, even if unpadded, wrapped, indented or undelimited."""
    joined, starts, origins = _unwrap_lines(data)
    for start, end in _find_base64_runs(joined):
        tail = joined[start + 1 : end]
        if tail.isalpha() and tail.islower():
            continue
        last_line_start = starts[bisect_right(starts, end - 1) - 1]
        word = (
            _PLAIN_WORD.match(joined, last_line_start)
            if last_line_start > start
            else None
        )
        for offset in range(start, start + 4):
            encoded = joined[offset : end - 1 if (end - offset) % 4 == 1 else end]
            content = base64.urlsafe_b64decode(encoded + b"==")
            if word and word.end() == end:
                content = _strip_trailing_prose(
                    content, word[0], (last_line_start - offset) * 6 // 8
                )
            yield content, partial(_locate_base64, starts, origins, offset)


def _unwrap_lines(data: bytes) -> tuple[bytes, list[int], list[int]]:
    """Strip and join lines, returning the result and each line's output and source offsets."""
    joined = bytearray()
    starts = []
    origins = []
    pos = 0
    for line in data.splitlines(keepends=True):
        starts.append(len(joined))
        pos += len(line)
        origins.append(pos - len(line.lstrip()))
        joined += line.strip()
    return bytes(joined), starts, origins


def _strip_trailing_prose(content: bytes, word: bytes, offset: int) -> bytes:
    """Truncate decoded text at ``offset`` if the trailing ``word`` cannot be part of its Base64."""
    text_match = offset >= _MIN_TEXT_LENGTH and _TEXT.match(
        content, offset - _MIN_TEXT_LENGTH
    )
    if not text_match:
        return content
    is_well_formed = base64.b64encode(content).rstrip(b"=")[-1] == word[-1]
    return (
        content
        if is_well_formed and text_match.end() == len(content)
        else content[:offset]
    )


def _locate_base64(
    starts: list[int], origins: list[int], skipped: int, start: int, end: int
) -> Span:
    """Map a span of decoded bytes (8 bits each) to its source Base64 digits (6 bits each).

    ``starts`` and ``origins`` hold each line's offset in the unwrapped and source data.
    """

    def to_source_offset(digit_index: int) -> int:
        line = bisect_right(starts, digit_index) - 1
        return origins[line] + digit_index - starts[line]

    return (
        to_source_offset(skipped + start * 8 // 6),
        to_source_offset(skipped + (end * 8 - 1) // 6) + 1,
    )


def _decompress_streams(data: bytes, max_bytes: int) -> Iterator[Decoded]:
    """Decompress embedded gzip, zlib, bzip2, xz and Zstandard streams.

    Every decoded span maps to the whole stream, from its header to the end of ``data``.
    """
    for start in (match.start() for match in _COMPRESSED.finditer(data)):
        try:
            content = _decompress(memoryview(data)[start:], max_bytes)
        except (OSError, EOFError, zlib.error, lzma.LZMAError, zstandard.ZstdError):
            continue
        yield content, lambda *_, stream_span=(start, len(data)): stream_span


def _decompress(stream: memoryview, max_bytes: int) -> bytes:
    match stream[0]:
        case 0x28:
            return zstandard.ZstdDecompressor().stream_reader(stream).read(max_bytes)
        case 0x42:
            return bz2.BZ2Decompressor().decompress(stream, max_bytes)
        case 0xFD:
            return lzma.LZMADecompressor().decompress(stream, max_bytes)
        case _:
            return _inflate_in_chunks(stream, max_bytes)


def _inflate_in_chunks(stream: memoryview, max_bytes: int) -> bytes:
    """Decompress a gzip or zlib stream in chunks.

    Chunking limits copying: zlib copies unconsumed input, and its short header may occur many
    times in a text.
    """
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 32)
    content = bytearray()
    for offset in range(0, len(stream), _INFLATE_STEP):
        content += decompressor.decompress(
            stream[offset : offset + _INFLATE_STEP], max_bytes - len(content)
        )
        if decompressor.eof or len(content) == max_bytes:
            break
    return bytes(content)
