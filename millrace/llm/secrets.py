"""Secrets in texts, also those that lie wrapped in URL, Unicode, base64 or compressed layers.

A text is the first entry of a worklist. Each entry is scanned for secrets, then everything in it that
can be unwrapped gives further entries: its percent and backslash escapes in place, and the content of each base64
run, unpacked as long as it is compressed. This goes on until nothing new comes out; content that
was already seen at the same place, such as an archive that holds itself, is not followed again.
Every entry knows where its characters come from, so all findings are spans of the original text.
"""

from __future__ import annotations

import base64
import bz2
import lzma
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from itertools import chain

import pandas as pd
import zstandard
from pyspark.sql import Column, functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

KINDS = ("assign", "access", "hex")
SPANS = ArrayType(StructType().add("kind", StringType()).add("start", IntegerType()).add("end", IntegerType()).add("layers", StringType()))
SHORTEST = 16  # characters of the shortest secret
MOST_UNPACKED = 1 << 26  # characters that the layers of one text may hold together

_named = ("passw", "secret", "token", "apikey", "api_key")  # one of these is in every assignment
_assigned = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_access = re.compile(r"AKIA[A-Z0-9]{14,}")
_hex = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
_escapes = re.compile(r"(?:%[0-9A-Fa-f]{2})+|(?:\\u[0-9A-Fa-f]{4})+|(?:\\x[0-9A-Fa-f]{2})+")
_base64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{%d,}" % -(-SHORTEST * 4 // 3))
_url_safe = str.maketrans("-_", "+/")
_packed = {b"\x1f\x8b": lambda: zlib.decompressobj(31), b"BZh": bz2.BZ2Decompressor, b"\xfd7zXZ": lzma.LZMADecompressor,
           b"\x28\xb5\x2f\xfd": lambda: zstandard.ZstdDecompressor().decompressobj()}


class Layer:
    """A text and where it comes from: runs of it, each at a steady rate of source characters for one of its own.

    A run is ``(start here, start in the source, end in the source, source characters, own characters)``; where
    the rate is unknown, both numbers are zero and each character stands for the run's whole source.
    """

    def __init__(self, text: str, source: Layer | None = None, runs: list[tuple[int, int, int, int, int]] = (), how: str = ""):
        self.text, self.source, self.runs, self.how = text, source, runs, how
        self.starts = [run[0] for run in runs]

    def origin(self, start: int, end: int) -> tuple[int, int]:
        """The span of the original text that a span of this layer comes from."""
        if self.source is None:
            return start, end
        first, last = (self.runs[bisect_right(self.starts, at) - 1] for at in (start, end - 1))
        begin = first[1] + ((start - first[0]) * first[3] // first[4] if first[4] else 0)
        stop = last[1] - (-(end - last[0]) * last[3] // last[4]) if last[4] else last[2]
        return self.source.origin(begin, min(stop, last[2]))


def plain_secrets(text: str) -> Iterator[tuple[str, int, int]]:
    """Kind, start and end of the secrets that a text shows openly."""
    low = text.lower()
    if any(name in low for name in _named):
        yield from (("assign", *m.span()) for m in _assigned.finditer(text) if len(m[2]) >= 12)
    if "AKIA" in text:
        yield from (("access", *m.span()) for m in _access.finditer(text))
    yield from (("hex", *m.span()) for m in _hex.finditer(text))


def unescaped(layer: Layer) -> Layer | None:
    """The layer with its escapes replaced by what they stand for; escapes that are no valid text stay."""
    text, pieces, runs, at, length = layer.text, [], [], 0, 0
    if "%" not in text and "\\" not in text:
        return None
    for mark in _escapes.finditer(text):
        width = {"%": 3, "u": 6, "x": 4}[mark[0][0] if mark[0][0] == "%" else mark[0][1]]
        codes = bytes.fromhex("".join(mark[0][i + width - (4 if width == 6 else 2):i + width] for i in range(0, len(mark[0]), width)))
        try:
            plain = codes.decode({3: "utf-8", 6: "utf-16-be", 4: "latin-1"}[width])
        except UnicodeDecodeError:
            continue
        if at < mark.start():
            pieces.append(text[at:mark.start()])
            runs.append((length, at, mark.start(), 1, 1))
            length += mark.start() - at
        steady = len(plain) * width == len(mark[0])
        pieces.append(plain)
        runs.append((length, *mark.span(), width * steady, int(steady)))
        length, at = length + len(plain), mark.end()
    if not runs:
        return None
    runs.append((length, at, len(text), 1, 1))
    return Layer("".join(pieces) + text[at:], layer, runs, "escapes")


def unpacked(content: bytes, room: int) -> tuple[bytes, int]:
    """Compressed content taken out of all its wrappers, and how many there were. Broken archives give what is readable.

    Raises ``OverflowError`` beyond ``room`` bytes.
    """
    wrappers, seen = 0, set()
    while content not in seen:
        tool = next((make for magic, make in _packed.items() if content.startswith(magic)), None)
        if tool is None and len(content) > 2 and content[0] & 15 == 8 and (content[0] << 8 | content[1]) % 31 == 0:
            tool = zlib.decompressobj
        if tool is None:
            break
        seen.add(content)
        inner = inflated(tool(), content, room)
        if not inner:
            break
        content, wrappers = inner, wrappers + 1
        room -= len(content)
    return content, wrappers


def inflated(tool, content: bytes, room: int) -> bytes:
    """What ``tool`` makes of compressed content, fed in small steps so that it can't outgrow ``room`` by much."""
    parts = []
    for at in range(0, len(content), 1024):
        try:
            parts.append(tool.decompress(content[at:at + 1024]))
        except (zlib.error, OSError, EOFError, lzma.LZMAError, zstandard.ZstdError):
            break
        room -= len(parts[-1])
        if room < 0:
            raise OverflowError
    return b"".join(parts)


def decoded_runs(layer: Layer, room: int) -> Iterator[Layer]:
    """The readable contents of the layer's base64 runs."""
    for mark in _base64.finditer(layer.text):
        run = mark[0].translate(_url_safe)
        if len(run) % 4 == 1:
            continue
        content, wrappers = unpacked(base64.b64decode(run + "=" * (-len(run) % 4)), room)
        try:
            text = content.decode()
        except UnicodeDecodeError:
            continue
        if all(c.isprintable() or c.isspace() for c in text):
            steady = not wrappers and text.isascii()
            yield Layer(text, layer, [(0, *mark.span(), 4 * steady, 3 * steady)], "base64" + " compressed" * wrappers)


def secret_spans(text: str | None, most_unpacked: int = MOST_UNPACKED) -> list[tuple[str, int, int, str]]:
    """Kind, start, end and layers of every secret, by start and kind; ``layers`` is empty for those in plain sight.

    Null and empty texts have none. A text whose layers would hold more than ``most_unpacked`` characters together
    gives an ``unfinished`` span over the whole text besides what was found until then, so it can be looked at apart.
    """
    found: dict[tuple[str, int, int], str] = {}
    waiting, seen = [Layer(text or "")], set()
    try:
        for layer in waiting:  # grows while it is read
            for kind, start, end in plain_secrets(layer.text):
                found.setdefault((kind, *layer.origin(start, end)), layer.how)
            for inner in filter(None, chain((unescaped(layer),), decoded_runs(layer, most_unpacked))):
                place = inner.text, *inner.origin(0, max(len(inner.text), 1))
                if inner.text and place not in seen:
                    seen.add(place)
                    most_unpacked -= len(inner.text)
                    if most_unpacked < 0:
                        raise OverflowError
                    inner.how = f"{layer.how} {inner.how}".strip()
                    waiting.append(inner)
    except OverflowError:
        found["unfinished", 0, len(text)] = ""
    order = {kind: i for i, kind in enumerate(KINDS)}
    return sorted(((*span, how) for span, how in found.items()), key=lambda s: (s[1], order.get(s[0], 9), s[2]))


@F.pandas_udf(SPANS)
def _found_secrets(texts: pd.Series) -> pd.Series:
    names = "kind", "start", "end", "layers"
    return texts.map(lambda text: [dict(zip(names, span)) for span in secret_spans(text)])


def find_secrets(text: Column) -> Column:
    """The secrets of a column of texts as spans in code points; see ``secret_spans``."""
    return _found_secrets(F.coalesce(text, F.lit("")))


def span_list(spans: Column) -> Column:
    """Spans written as ``kind:start:end``, separated by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
