"""Detect and redact credentials, including those inside nested encodings.

Each text is decoded breadth-first. Every layer is scanned for secret patterns and run through all
applicable decoders, and unseen results are queued until none remain. Findings are mapped back
through the layers to character offsets in the original text. No shuffle is required.
"""

import re
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

from docketry.llm.columns import valid_utf8_text
from docketry.llm.decoders import Span, decode_once, make_run_finder

SECRET_KINDS = ("assign", "access", "hex")

# Finding kind for a span that could not be fully decoded and so may contain secrets.
OPAQUE = "opaque"

_ASSIGNMENT = re.compile(
    rb"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)"""
)
_MIN_VALUE_LENGTH = 6
_MAX_NAME_LENGTH = len("password=")
_ACCESS_KEY = re.compile(rb"AKIA[A-Z0-9]{16,}")
_find_hex_runs = make_run_finder(b"0123456789abcdef", 24)

# Size budget for all decoded layers of a text: a multiple of its size plus a fixed allowance.
_EXPANSION, _SPARE_BYTES = 64, 32 << 20

_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "via": pa.list_(pa.string()),
        }
    )
)


class Finding(NamedTuple):
    """A secret at code points ``start`` to ``end``. ``via`` lists its encodings, outermost first."""

    kind: str
    start: int
    end: int
    via: tuple[str, ...]


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Add a ``secrets`` column to ``docs`` with the results of ``find_secrets`` for each text.

    Null or empty text has no findings. Rows are scanned independently, so duplicates get identical
    results. Invalid UTF-8 bytes are read as U+FFFD.
    """

    @arrow_udf(from_arrow_type(_FINDINGS_TYPE))
    def find_secrets_udf(texts: pa.Array) -> pa.Array:
        return pa.array([find_secrets(text.as_py()) for text in texts], _FINDINGS_TYPE)

    return docs.withColumn("secrets", find_secrets_udf(valid_utf8_text()))


def redact_secrets(docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """Replace secrets in each text with ``mask``, merging overlapping or adjacent findings.

    Nulls are preserved, and invalid UTF-8 bytes are replaced with U+FFFD.
    """

    def redact(text: str) -> str:
        clean_parts, last_end = [], 0
        for finding in find_secrets(text):
            if finding.start > last_end or not clean_parts:
                clean_parts.append(text[last_end : finding.start])
            last_end = max(last_end, finding.end)
        return mask.join([*clean_parts, text[last_end:]])

    @arrow_udf("string")
    def redact_udf(texts: pa.Array) -> pa.Array:
        values = (text.as_py() for text in texts)
        return pa.array(
            (text and redact(text) for text in values), pa.string(), size=len(texts)
        )

    return docs.withColumn("text", redact_udf(make_valid_utf8("text")))


def find_secrets(text: str) -> list[Finding]:
    """Return the secrets in ``text``, sorted by start offset and then by kind.

    ``assign`` is a password, token or key assignment, ``access`` is a cloud access key ID, and
    ``hex`` is a long hexadecimal string. If decoding exceeds the size budget, as with a
    decompression bomb, the encoded span is reported as ``opaque`` rather than assumed safe.
    """
    data = text.encode()
    matches: dict[tuple[str, int, int], tuple[str, ...]] = {}
    for layer, within_budget in _decode_layers(data):
        for kind, span in (
            _find_matches(layer) if within_budget else [(OPAQUE, (0, len(layer.data)))]
        ):
            matches.setdefault((kind, *layer.origin(*span)), layer.via)

    byte_offsets = sorted({0, *(offset for _, *span in matches for offset in span)})
    char_counts = (
        len(data[start:end].decode(errors="replace"))
        for start, end in pairwise(byte_offsets)
    )
    byte_to_char = dict(zip(byte_offsets, accumulate(char_counts, initial=0)))
    findings = (
        Finding(kind, byte_to_char[a], byte_to_char[b], via)
        for (kind, a, b), via in matches.items()
    )
    return sorted(
        findings, key=lambda f: (f.start, (*SECRET_KINDS, OPAQUE).index(f.kind), f.end)
    )


@dataclass(frozen=True)
class _DecodedLayer:
    data: bytes
    via: tuple[str, ...] = ()
    locators: tuple[Callable[[int, int], Span], ...] = ()

    def origin(self, start: int, end: int) -> Span:
        """Map a span of this layer to byte offsets in the original text."""
        for locate in reversed(self.locators):
            start, end = locate(start, end)
        return start, end


def _decode_layers(data: bytes) -> Iterator[tuple[_DecodedLayer, bool]]:
    """Yield each layer breadth-first, with a flag for whether it fits within the size budget."""
    remaining_bytes = _EXPANSION * len(data) + _SPARE_BYTES
    queue = deque([_DecodedLayer(data)])
    # Deduplicate by content and source span to skip cycles and decoding steps that commute.
    seen = {(data, (0, len(data)))}
    while queue:
        layer = queue.popleft()
        yield layer, True
        for encoding, (content, locate) in decode_once(layer.data, remaining_bytes):
            child = _DecodedLayer(
                content, (*layer.via, encoding), (*layer.locators, locate)
            )
            dedup_key = (content, child.origin(0, len(content)))
            if dedup_key in seen:
                continue
            if len(content) > remaining_bytes:
                yield child, False
                remaining_bytes //= 2
                continue
            remaining_bytes -= len(content)
            seen.add(dedup_key)
            queue.append(child)


def _find_matches(layer: _DecodedLayer) -> Iterator[tuple[str, Span]]:
    data = layer.data
    lowered = layer.data.lower()
    pos = 0
    last_end = 0
    while match := _ASSIGNMENT.search(lowered, pos):
        if len(match[1]) >= _MIN_VALUE_LENGTH and match.end() > last_end:
            yield "assign", match.span()
        pos = last_end = match.end()
        if "base64" in layer.via:
            # When lines have been joined, the matched value may include the next secret's name.
            pos = max(match.start(1), last_end - _MAX_NAME_LENGTH)
    for match in _ACCESS_KEY.finditer(data):
        yield "access", match.span()
    for span in _find_hex_runs(data):
        yield "hex", span
