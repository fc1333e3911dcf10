"""Find credentials in texts, also inside encoded layers.

The patterns run over the text, then over every layer that unwrapping gives: URL
escapes, Unicode escapes, and base64, whose bytes may be compressed. Each new
layer is unwrapped in turn until nothing new appears; a layer seen before ends that
branch, so escapes that decode to themselves cannot loop. What a compressed run holds
is read to its end in pieces of bounded size, each a layer. A finding in a layer is
reported at the place in the original text that produced it.
"""

from __future__ import annotations

import base64
import binascii
import bz2
import hashlib
import lzma
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain
from typing import Any
from urllib.parse import unquote_to_bytes

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starload.llm.text import encode, map_rows

ASSIGNMENT = re.compile(
    r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX_KEY = re.compile(r"[0-9a-f]{32,}")
#: In the order in which kinds at the same place are listed.
KINDS = ("assign", "access", "hex")
SHORTEST_VALUE = 8

URL_ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
UNICODE_ESCAPES = re.compile(r"(?:\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2}|\\U[0-9A-Fa-f]{8}|&#x[0-9A-Fa-f]{1,6};|&#[0-9]{1,7};)+")
ONE_ESCAPE = re.compile(r"\\[uUx]([0-9A-Fa-f]+)|&#x([0-9A-Fa-f]+);|&#([0-9]+);")
BASE64_RUN = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
#: What may follow a full line of wrapped base64: a line that is as long, or a shorter last one.
NEXT_LINE = re.compile(r"[ \t]*\r?\n[ \t]*([A-Za-z0-9+/_-]+)(={0,2})")
ANYTHING = re.compile(r".*", re.DOTALL)
#: Bytes that are not all text are searched if they hold as many plain characters in a row as the shortest credential.
PLAIN_BYTES = re.compile(rb"[\t\n\r\x20-\x7e]{14}")
#: Plain characters in UTF-16 or UTF-32.
WIDE_BYTES = re.compile(rb"(?:[\t\n\r\x20-\x7e]\x00(?:\x00\x00)?){8,}")
PRINTABLE = re.compile(r"[^\x00-\x08\x0e-\x1f\x7f-\x9f�]*")

#: Unpacked data is searched in pieces of about this many bytes, so that a crafted run cannot fill the memory.
PIECE = 1 << 25
#: Bytes that a piece repeats from the one before, for what lies across the border.
OVERLAP = 1 << 22
#: Bytes given to an unpacker at once, and the most that is taken from one that can stop in between.
FED, TAKEN = 1 << 10, 1 << 20
#: Start of the compressed form, and what makes its unpacker.
PACKED: tuple[tuple[bytes, Callable[[], Any]], ...] = (
    (b"\x1f\x8b", lambda: zlib.decompressobj(31)),
    *((b"\x78" + level, zlib.decompressobj) for level in (b"\x01", b"\x5e", b"\x9c", b"\xda")),
    (b"BZh", bz2.BZ2Decompressor),
    (b"\xfd7zXZ", lzma.LZMADecompressor),
    (b"\x28\xb5\x2f\xfd", lambda: zstandard.ZstdDecompressor().decompressobj()),
)
LONGEST_MAGIC = max(len(magic) for magic, _ in PACKED)
DAMAGE = (zlib.error, OSError, EOFError, lzma.LZMAError, zstandard.ZstdError)

Span = tuple[str, int, int]


@dataclass
class Layer:
    """A decoded text whose pieces know where in the enclosing layer they come from."""

    text: str
    outer: Layer | None = None
    starts: tuple[int, ...] = ()
    origins: tuple[tuple[int, int, bool], ...] = ()

    def place(self, start: int, end: int) -> tuple[int, int]:
        """Span of the original text behind `start:end` of this layer; decoded pieces count whole."""
        if self.outer is None:
            return start, end
        first, last = bisect_right(self.starts, start) - 1, bisect_right(self.starts, end - 1) - 1
        begin, _, plain = self.origins[first]
        begin += start - self.starts[first] if plain else 0
        left, right, plain = self.origins[last]
        stop = left + end - self.starts[last] if plain else right
        return self.outer.place(begin, stop)


def base_spans(text: str) -> list[Span]:
    """Leftmost non-overlapping matches of each kind; values that are too short are dropped."""
    found = []
    if ":" in text or "=" in text:
        found = [("assign", *m.span()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= SHORTEST_VALUE]
    found += [("access", *m.span()) for m in ACCESS_KEY.finditer(text)]
    return found + [("hex", *m.span()) for m in HEX_KEY.finditer(text)]


def readable(data: bytes) -> str | None:
    """The text of decoded bytes; of partly binary ones what can be read, or None if that is too little for a credential."""
    try:
        text = data.decode("utf-8")
        if PRINTABLE.fullmatch(text):
            return text
    except UnicodeDecodeError:
        pass
    data = WIDE_BYTES.sub(lambda m: m[0].replace(b"\x00", b""), data)
    return data.decode("utf-8", "replace") if PLAIN_BYTES.search(data) else None


def from_url(run: str) -> Iterator[str]:
    yield unquote_to_bytes(run).decode("utf-8", "replace")


def from_unicode(run: str) -> Iterator[str]:
    points = [int(a or b, 16) if a or b else int(c) for a, b, c in ONE_ESCAPE.findall(run)]
    if all(p <= 0x10FFFF for p in points):
        joined = "".join(map(chr, points)).encode("utf-16", "surrogatepass")
        yield joined.decode("utf-16", "replace")


def unpacker(data: bytes) -> Any | None:
    return next((make() for magic, make in PACKED if data.startswith(magic)), None)


def unpack(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Plain bytes of all compressed parts that follow each other, then whatever comes after them; damage ends it."""
    fed = (chunk[i : i + FED] for chunk in chunks for i in range(0, len(chunk), FED))
    ahead = b""
    while True:
        while len(ahead) < LONGEST_MAGIC and (more := next(fed, b"")):
            ahead += more
        if not (opened := unpacker(ahead)):
            yield from chain((ahead,), fed)
            return
        try:
            while not opened.eof:
                if hasattr(opened, "needs_input"):
                    yield opened.decompress(ahead, TAKEN)
                    ahead = next(fed, None) if opened.needs_input and not opened.eof else b""
                else:
                    yield opened.decompress(ahead)
                    ahead = None if opened.eof else next(fed, None)
                if ahead is None and not opened.eof:
                    return
        except DAMAGE:
            return
        ahead = opened.unused_data


def pieces(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """The same bytes in pieces of bounded size that overlap."""
    piece, fresh = bytearray(), True
    for chunk in chunks:
        piece += chunk
        fresh = fresh or bool(chunk)
        if len(piece) >= PIECE:
            yield bytes(piece)
            del piece[:-OVERLAP]
            fresh = False
    if fresh:
        yield bytes(piece)


def from_base64(run: str) -> Iterator[str]:
    """Texts of the pieces of what the run holds; compressed data is unpacked until it is plain or seen before."""
    body = run.rstrip("=").replace("-", "+").replace("_", "/")
    if len(body) % 4 == 1:
        body = body[:-1]
    try:
        data = base64.b64decode(body + "=" * (-len(body) % 4))
    except binascii.Error:
        return
    rest, seen = iter(()), set()
    while unpacker(data) and (mark := hashlib.blake2b(data).digest()) not in seen:
        seen.add(mark)
        rest = pieces(unpack(chain((data,), rest)))
        data = next(rest, b"")
    yield from filter(None, map(readable, chain((data,), rest)))


def wrapped_runs(text: str) -> Iterator[re.Match]:
    """Base64 that goes on over line breaks: lines of one length, and the shorter one after them."""
    done = 0
    for m in BASE64_RUN.finditer(text) if "\n" in text else ():
        if m.start() < done:
            continue
        width, end, more = len(m[0]), m.end(), not m[0].endswith("=")
        while more and (line := NEXT_LINE.match(text, end)) and len(line[1]) <= width:
            end, more = line.end(), len(line[1]) == width and not line[2]
        if end > m.end():
            done = end
            yield ANYTHING.match(text, m.start(), end)


def from_wrapped(run: str) -> Iterator[str]:
    return from_base64("".join(run.split()))


Runs = Callable[[str], Iterator[re.Match]]
Decoder = Callable[[str], Iterator[str]]
DECODERS: tuple[tuple[Runs, Decoder], ...] = (
    (URL_ESCAPES.finditer, from_url), (UNICODE_ESCAPES.finditer, from_unicode), (BASE64_RUN.finditer, from_base64),
    (wrapped_runs, from_wrapped),
)


def unwrap(layer: Layer, runs: Runs, decode: Decoder) -> Iterator[Layer]:
    """The layer with every decodable run replaced; of a run in several pieces, all but the first are layers of their own."""
    pieces, starts, origins, at, size = [], [], [], 0, 0
    for m in runs(layer.text):
        decoded = decode(m[0])
        plain = next(decoded, None)
        if not plain or plain == m[0]:
            continue
        for piece, origin in ((layer.text[at : m.start()], (at, m.start(), True)), (plain, (*m.span(), False))):
            if piece:
                pieces.append(piece)
                starts.append(size)
                origins.append(origin)
                size += len(piece)
        at = m.end()
        for further in decoded:
            yield Layer(further, layer, (0,), ((*m.span(), False),))
    if not at:
        return
    if tail := layer.text[at:]:
        pieces.append(tail)
        starts.append(size)
        origins.append((at, len(layer.text), True))
    yield Layer("".join(pieces), layer, tuple(starts), tuple(origins))


def all_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Spans of the text itself, and those together with what its layers hold; both in reading order."""
    order = lambda s: (s[1], KINDS.index(s[0]), s[2])
    inside = lambda layer: chain.from_iterable(unwrap(layer, runs, decode) for runs, decode in DECODERS)
    base = sorted(base_spans(text), key=order)
    spans, work, seen = set(base), [inside(Layer(text))], {hash_of(text)}
    while work:
        inner = next(work[-1], None)
        if inner is None:
            work.pop()
        elif (mark := hash_of(inner.text)) not in seen:
            seen.add(mark)
            work.append(inside(inner))
            spans.update((kind, *inner.place(a, b)) for kind, a, b in base_spans(inner.text))
    return base, sorted(spans, key=order)


def hash_of(text: str) -> bytes:
    return hashlib.blake2b(encode(text), digest_size=16).digest()


def listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def scan_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Spans of credentials in every text: base matches counted by kind, and all spans.

    Spans are `kind:start:end` in code points, end exclusive. Null and empty
    texts have none. Repeated rows stay repeated; other columns are ignored.
    """
    schema = StructType().add(id_column, docs.schema[id_column].dataType)
    for field in StructType.fromDDL("n_assign bigint, n_access bigint, n_hex bigint, base_spans string, spans string"):
        schema.add(field)

    def rows(key, text):
        base, spans = all_spans(text or "")
        yield (key, *(sum(s[0] == kind for s in base) for kind in KINDS), listed(base), listed(spans))

    return map_rows(docs, [id_column, text_column], rows, schema)


def redact(text: str | None) -> str | None:
    """The text with every span replaced by the kind of what stood there; overlapping spans become one."""
    if not text:
        return text
    pieces, at = [], 0
    for kind, start, end in all_spans(text)[1]:
        if start >= at:
            pieces += [text[at:start], f"[{kind} removed]"]
        at = max(at, end)
    return "".join(pieces) + text[at:]


def redact_secrets(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The same rows and columns with credentials taken out of the text; null texts stay null."""
    return docs.withColumn(text_column, F.pandas_udf(lambda texts: texts.map(redact, na_action="ignore"), "string")(text_column))
