"""Secrets in texts, also inside nested encodings.

Every text starts a worklist of layers. A text layer is scanned for secrets, then
unwrapped: percent and Unicode escapes give a decoded copy of it, base64 runs give
bytes. Bytes are opened in turn: their readable stretches are texts again, and
compressed data in them gives more bytes. The work ends when no layer gives a new
one; layers seen before are skipped, so data that reproduces itself ends too.
Findings are traced back through all layers to a span of the original text.
"""

from __future__ import annotations

import base64
import bz2
import hashlib
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.spans import SPAN, count_kind, digest, joined
from starmart.sources.tables import read_table

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex")

#: Escapes, also of the sign that starts them, so that ``%252541`` is one step and not three.
ESCAPES = re.compile(
    r"(?:%(?:25)*[0-9A-Fa-f]{2})+|\\u(?:005[Cc]u)*([0-9A-Fa-f]{4})|\\x(?:5[Cc]x)*([0-9A-Fa-f]{2})"
)
#: A base64 run, with the lines after it that hold nothing else.
BASE64 = re.compile(
    r"""(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+(?:\r?\n[\x20\t]*[A-Za-z0-9+/_-]++(?=={0,2}["'),;<\]]*(?:\r?\n|\Z)))*+={0,2}"""
)
LINE = re.compile(r"[A-Za-z0-9+/_-]+={0,2}")
#: Secrets and their encodings are all written in ASCII; the shortest has 16 characters.
READABLE = re.compile(rb"[\x00-\x7f]{16,}")
#: How gzip, bzip2 and zlib data starts.
PACKED = re.compile(rb"\x1f\x8b\x08|BZh[1-9]1AY&SY|x[\x01\x5e\x9c\xda]")
#: Compressed bytes read at once, and unpacked bytes that make a layer; larger data gives several, which overlap.
READ, LAYER, OVERLAP = 1 << 12, 1 << 26, 1 << 16

Span = tuple[str, int, int]
#: Turns a span of a layer into the span of the outer layer that it came from.
Place = Callable[[int, int], tuple[int, int]]


def scan(text: str) -> list[Span]:
    """Secrets written openly in ``text``: key assignments, access keys and hexadecimal keys."""
    found = []
    if ":" in text or "=" in text:
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    return _ordered(found)


def _ordered(spans) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def _unescape(text: str) -> Iterator[tuple[str, Place]]:
    """``text`` with its escapes decoded once; nothing without escapes."""
    parts, begins, spans, at, length = [], [], [], 0, 0

    def add(plain: str, start: int, end: int):
        nonlocal length
        if plain:
            parts.append(plain)
            begins.append(length)
            spans.append((start, end))
            length += len(plain)

    for m in ESCAPES.finditer(text):
        add(text[at : m.start()], at, m.start())
        if m[0][0] == "%":
            signs = re.sub("%(?:25)*(?=[0-9A-Fa-f]{2})", "", m[0])
            add(bytes.fromhex(signs).decode("utf-8", "replace"), *m.span())
        else:
            add(chr(int(m[1] or m[2], 16)), *m.span())
        at = m.end()
    if not at:
        return
    add(text[at:], at, len(text))

    def origin(k: int) -> tuple[int, int]:
        i = bisect_right(begins, k) - 1
        start, end = spans[i]
        # Texts without escapes, and escapes of equal length, go character by character.
        step, rest = divmod(end - start, len(parts[i]))
        start, end = (start, end) if rest else (start + (k - begins[i]) * step, start + (k - begins[i] + 1) * step)
        return start, end

    yield "".join(parts), lambda a, b: (origin(a)[0], origin(b - 1)[1])


def _open_base64(text: str) -> Iterator[tuple[bytes, Place]]:
    """Bytes of every base64 run, read from each of its first four characters.

    Four characters make three bytes, so one of these readings is in step with
    encoded data that starts anywhere in the run, such as after a path or another word.
    """
    for m in BASE64.finditer(text):
        lines = [x.span() for x in LINE.finditer(text, *m.span())]
        run = "".join(text[a:b] for a, b in lines).rstrip("=")
        plain = run.translate({45: 43, 95: 47})
        begins = [0, *accumulate(b - a for a, b in lines[:-1])]
        words: list[int] = []

        def place(a: int, b: int, shift: int) -> tuple[int, int]:
            """From the start of the word that byte ``a`` is in, to the end of the line of byte ``b - 1``."""
            if not words:
                words.extend([0, *(x.end() for x in re.finditer("[/_-]", run))])
            first, last = shift + a * 4 // 3, shift + (b - 1) * 4 // 3 + 1
            i, j = bisect_right(begins, first) - 1, bisect_right(begins, last) - 1
            k = bisect_right(words, first) - 1
            while words[k] > begins[i] and words[k] % 4 != shift:
                k -= 1
            return lines[i][0] + max(0, words[k] - begins[i]), lines[j][1]

        for shift in range(4):
            size = len(plain) - shift
            part = plain[shift : len(plain) - (size % 4 == 1)]
            yield base64.b64decode(part + "=" * (-len(part) % 4)), lambda a, b, shift=shift, place=place: place(a, b, shift)


def _unpack(data: bytes, start: int) -> Iterator[tuple[bytes, int]]:
    """What the compressed data at ``start`` holds, in overlapping layers, and where each was read to.

    Damaged data gives what can be read of it. The last layer may be empty.
    """
    reader = bz2.BZ2Decompressor() if data[start : start + 1] == b"B" else zlib.decompressobj(47)
    held, at = bytearray(), start
    while at < len(data) and not reader.eof:
        try:
            held += reader.decompress(data[at : at + READ])
        except (OSError, zlib.error):
            break
        at = min(at + READ, len(data)) - len(reader.unused_data)
        if len(held) >= LAYER:
            yield bytes(held), at
            del held[:-OVERLAP]
    yield bytes(held), at


def _open_bytes(data: bytes) -> Iterator[tuple[str | bytes, Place]]:
    """Readable stretches of ``data``, and what is compressed in it."""
    for m in READABLE.finditer(data):
        yield m[0].decode("ascii"), lambda a, b, start=m.start(): (start + a, start + b)
    at = 0
    while m := PACKED.search(data, at):
        for plain, at in _unpack(data, m.start()):
            if plain:
                yield plain, lambda a, b, span=(m.start(), at): span
        at = max(at, m.start() + 1)


def _open(layer: str | bytes) -> Iterator[tuple[str | bytes, Place]]:
    if isinstance(layer, bytes):
        yield from _open_bytes(layer)
        return
    if "%" in layer or "\\" in layer:
        yield from _unescape(layer)
    yield from _open_base64(layer)


def scan_layers(text: str) -> list[Span]:
    """Secrets in ``text`` and in everything encoded in it, as spans of ``text`` itself."""
    found, seen = set(), set()
    # Each layer is opened fully before the next one is made, so only one chain of layers is held at a time.
    work = [iter([(text, lambda a, b: (a, b))])]
    places: list[Place] = []
    while work:
        del places[len(work) - 1 :]
        layer, place = next(work[-1], (None, None))
        if layer is None:
            work.pop()
            continue
        data = layer if isinstance(layer, bytes) else layer.encode("utf-8", "surrogatepass")
        key = (type(layer), hashlib.blake2b(data, digest_size=16).digest())
        if key in seen:
            continue
        seen.add(key)
        places.append(place)
        for kind, a, b in scan(layer) if isinstance(layer, str) else ():
            # Binary data that repeats itself every three bytes or less can read as a long row of digits.
            if kind == "hex" and len(places) > 1 and len(set(layer[a:b])) < 4:
                continue
            for outer in reversed(places):
                a, b = outer(a, b)
            found.add((kind, a, b))
        work.append(_open(layer))
    return _ordered(found)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add ``open_secrets`` and ``secrets`` to ``docs``, found in the whole ``text``.

    Both are arrays of ``kind, start, end``, ordered by start: the secrets
    written openly, and those together with the ones found in encoded layers. A
    null or empty text has none. Columns of those two names are replaced.
    """

    def find(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for series in texts:
            plain = [t or "" for t in series]
            yield pd.DataFrame({
                "open": [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in scan(t)] for t in plain],
                "all": [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in scan_layers(t)] for t in plain],
            })

    found = F.pandas_udf(find, f"open array<{SPAN}>, all array<{SPAN}>")
    return docs.withColumn("_found", found("text")).withColumns({
        "open_secrets": F.col("_found.open"), "secrets": F.col("_found.all"),
    }).drop("_found")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    found = find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id",
        *(count_kind("open_secrets", kind).alias(f"n_{kind}") for kind in KINDS),
        digest("open_secrets").alias("base_sha256"),
        joined("secrets").alias("spans"),
    )
