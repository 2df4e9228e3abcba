"""Personal data, and the terms that give it away.

Emails, IP addresses, payment cards and phone numbers are found by their form.
Other terms of a text can reveal them as well: how strongly is estimated from how
many texts of the whole corpus hold the term, the entity, and both. A term's
disclosure is the share of the entity's information content, -log2 P(entity), that
is known once the term is. It nears 1 as more texts show the term only with that
entity. Above one threshold the term is generalised to its kind, above a higher one
it is removed, in every text that holds it.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.arrays import slices, sum_over_tasks
from starmart.llm.spans import SPAN, count_kind, digest, joined
from starmart.llm.storage import stored
from starmart.session import broadcast_if_small
from starmart.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
HINTS = ("generalised", "removed")

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
WORD = re.compile(r"\w{3,}")
#: Different terms that a task counts before it hands the counts on.
COUNTED = 200_000

Span = tuple[str, int, int]


def _emails(text: str) -> Iterator[Span]:
    """Addresses, found from their ``@`` so that a long word is read once."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and (text[start - 1] in "._%+-" or (text[start - 1].isascii() and text[start - 1].isalnum())):
            start -= 1
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            end = domain.end()
            yield "email", start, end
        at = text.find("@", max(at + 1, end))


def _luhn(digits: str) -> bool:
    doubled = (int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits)))
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def scan(text: str) -> list[Span]:
    """Personal data in ``text`` by form, ordered by start."""
    found = list(_emails(text))
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                found.append(("phone", *m.span()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def without(text: str, spans: list[Span]) -> str:
    """``text`` with blanks in place of its ``spans``, which are ordered by start."""
    parts, at = [], 0
    for _, start, end in spans:
        if end > at:
            parts += [text[at:start], " " * (end - max(at, start))]
            at = end
    return "".join([*parts, text[at:]])


def terms_of(text: str, spans: list[Span]) -> set[str]:
    """Different words outside ``spans``, in lower case."""
    return set(map(str.lower, WORD.findall(without(text, spans))))


def _term_counts(texts: DataFrame, copies: DataFrame) -> DataFrame:
    """How many distinct texts hold each term: ``term, term_n``. Each of n copies counts as 1 / n."""

    def count(batches):
        counts: dict[str, float] = {}
        for batch in slices(batches):
            for text, n in zip(batch.column("text").to_pylist(), batch.column("n").to_pylist(), strict=True):
                for term in terms_of(text, scan(text)):
                    counts[term] = counts.get(term, 0.0) + 1 / (n or 1)
            if len(counts) >= COUNTED:
                yield pa.RecordBatch.from_pydict({"term": list(counts), "part": list(counts.values())})
                counts = {}
        if counts:
            yield pa.RecordBatch.from_pydict({"term": list(counts), "part": list(counts.values())})

    parts = texts.join(broadcast_if_small(copies), "_key", "left").select("text", "n")
    parts = parts.mapInArrow(count, "term string, part double")
    return parts.groupBy("term").agg(F.round(F.sum("part")).alias("term_n"))


def _with_entities(texts: DataFrame) -> DataFrame:
    """Distinct texts that hold personal data: ``_key, personal, entities, terms``."""

    def find(batches):
        for batch in slices(batches):
            rows = []
            for key, text in zip(batch.column("_key").to_pylist(), batch.column("text").to_pylist(), strict=True):
                if spans := scan(text):
                    personal = [dict(zip(("kind", "start", "end"), s, strict=True)) for s in spans]
                    entities = sorted({text[a:b].lower() for _, a, b in spans})
                    rows.append((key, personal, entities, sorted(terms_of(text, spans))))
            if rows:
                columns = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    kinds = [pa.binary(), pa.list_(span), pa.list_(pa.string()), pa.list_(pa.string())]
    names = ["_key", "personal", "entities", "terms"]
    found = texts.mapInArrow(
        find, f"_key binary, personal array<{SPAN}>, entities array<string>, terms array<string>"
    )
    return found.dropDuplicates(["_key"])


def _revealing(
    found: DataFrame, counts: DataFrame, total: int, generalise: float, remove: float, least: float, prior: float
) -> DataFrame:
    """Terms that disclose an entity, with what to do about them: ``term, kind``."""
    entities = found.select("_key", F.explode("entities").alias("entity"))
    # Entities of the same texts have the same disclosures, so one of them stands for all.
    marks = [F.bit_xor(F.xxhash64("_key")).alias("mark"), F.bit_xor(F.hash("_key")).alias("mark_2")]
    alike = entities.groupBy("entity").agg(F.count(F.lit(1)).alias("entity_n"), *marks)
    alike = alike.groupBy("entity_n", "mark", "mark_2").agg(F.min("entity").alias("entity"))
    entities = entities.join(alike.select("entity", "entity_n"), "entity")
    terms = found.select("_key", F.explode("terms").alias("term")).join(counts, "term")

    share = F.least(F.col("entity_n") / total, F.lit(1 - 1 / (2 * total)))

    def likely(both):
        return (both + prior * share) / (F.col("term_n") + prior)

    def disclosure(both):
        return 1 - F.log(likely(both)) / F.log(share)

    def reveals(both):
        return (disclosure(both) >= generalise) & (likely(both) >= least)

    # Pairs that stay below the thresholds even if they always occur together are not counted.
    pairs = entities.join(terms, "_key").where(reveals(F.least("entity_n", "term_n")))
    together = pairs.groupBy("entity", "term", "entity_n", "term_n").agg(F.count(F.lit(1)).alias("both"))
    most = together.where(reveals(F.col("both"))).groupBy("term").agg(F.max(disclosure(F.col("both"))).alias("most"))
    return most.select("term", F.when(F.col("most") >= remove, HINTS[1]).otherwise(HINTS[0]).alias("kind"))


def _places(texts: DataFrame, revealing: DataFrame) -> DataFrame:
    """Where the ``revealing`` terms stand in every distinct text: ``_key, hints``.

    A table of bits, one for each hash of a revealing term, passes over nearly all
    other words where they are read; a join settles the rest.
    """
    size = 1 << min(29, max(16, (8 * revealing.count()).bit_length()))

    def mark(batches):
        bits = np.zeros(size // 8, np.uint8)
        for batch in batches:
            at = batch.column("at").to_numpy()
            np.bitwise_or.at(bits, at >> 3, np.left_shift(1, at & 7).astype(np.uint8))
        return bits

    # Every hash is in one row only, so adding up the tasks' tables joins their bits.
    hashes = revealing.select(F.crc32(F.col("term").cast("binary")).bitwiseAND(F.lit(size - 1)).alias("at")).distinct()
    table = texts.sparkSession.sparkContext.broadcast(sum_over_tasks(hashes, mark, np.zeros(size // 8, np.uint8)).tobytes())

    def find(batches):
        bits = table.value
        for batch in slices(batches):
            keys, places = [], []
            for key, text in zip(batch.column("_key").to_pylist(), batch.column("text").to_pylist(), strict=True):
                found = []
                for m in WORD.finditer(without(text, scan(text))):
                    term = m[0].lower()
                    at = zlib.crc32(term.encode("utf-8", "surrogatepass")) & (size - 1)
                    if bits[at >> 3] >> (at & 7) & 1:
                        found.append({"term": term, "start": m.start(), "end": m.end()})
                if found:
                    keys.append(key)
                    places.append(found)
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(places, kind)], ["_key", "places"])

    kind = pa.list_(pa.struct([("term", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    found = texts.mapInArrow(find, "_key binary, places array<struct<term:string,start:long,end:long>>")
    terms = found.dropDuplicates(["_key"]).select("_key", F.inline("places")).join(revealing, "term")
    return terms.groupBy("_key").agg(F.sort_array(F.collect_list(F.struct("start", "end", "kind"))).alias("hints"))


def find_personal_data(
    docs: DataFrame, generalise: float = 0.8, remove: float = 0.95, least: float = 0.25, prior: float = 1.0
) -> DataFrame:
    """Add ``personal`` and ``revealing`` to ``docs``: spans in the whole ``text``, ordered by start.

    ``personal`` holds emails, IP addresses, cards and phone numbers.
    ``revealing`` holds the terms, wherever they stand, whose disclosure of any
    entity reaches ``generalise`` or ``remove``, counted over the distinct texts of
    all ``docs``. P(entity | term) is smoothed as if ``prior`` more texts held the
    term, with the entity as frequent in them as anywhere, so it also tells
    something of entities and terms seen once. Disclosure compares it with the
    entity's share of all texts, which falls as the corpus grows; a term for which it
    is below ``least`` therefore stays. A null or empty text has no spans.
    Columns of those two names are replaced.
    """
    key = F.unhex(F.md5(F.coalesce("text", F.lit(""))))
    texts = docs.select(key.alias("_key"), "text").where("text != ''")
    copies = stored(texts.groupBy("_key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    total = max(texts.count() - (copies.agg(F.sum(F.col("n") - 1)).first()[0] or 0), 2)
    found = stored(_with_entities(texts))
    revealing = stored(_revealing(found, _term_counts(texts, copies), total, generalise, remove, least, prior))
    spans = found.select("_key", "personal").join(stored(_places(texts, revealing)), "_key", "full")

    none = F.lit(None).cast(f"array<{SPAN}>")
    ordered = F.transform("hints", lambda h: F.struct(h["kind"].alias("kind"), h["start"].alias("start"), h["end"].alias("end")))
    return (
        docs.drop("personal", "revealing").withColumn("_key", key).join(spans, "_key", "left")
        .withColumn("personal", F.coalesce("personal", none, F.array().cast(f"array<{SPAN}>")))
        .withColumn("revealing", F.coalesce(ordered, F.array().cast(f"array<{SPAN}>")))
        .drop("_key", "hints")
    )


def sanitise(found: DataFrame) -> DataFrame:
    """Add ``sanitised``: the ``text`` with its ``personal`` and ``revealing`` spans replaced.

    Personal data becomes its kind in brackets, a generalised term ``[NAME]``,
    ``[NUMBER]`` or ``[TERM]``, and a removed term nothing. A null text stays null.
    """

    def clean(texts: pd.Series, personal: pd.Series, revealing: pd.Series) -> pd.Series:
        cleaned = []
        for text, *spans in zip(texts, personal, revealing, strict=True):
            # Of overlapping spans the first and longest names what they cover together.
            runs = []
            for s in sorted([*spans[0], *spans[1]], key=lambda s: (s["start"], -s["end"])):
                if runs and s["start"] < runs[-1][2]:
                    runs[-1][2] = max(runs[-1][2], s["end"])
                else:
                    runs.append([s["kind"], s["start"], s["end"]])
            for hint, start, end in reversed(runs):
                old = text[start:end]
                kind = "NUMBER" if old.isdigit() else "NAME" if old[:1].isupper() else "TERM"
                new = "" if hint == HINTS[1] else f"[{kind if hint == HINTS[0] else hint.upper()}]"
                text = text[:start] + new + text[end:]
            cleaned.append(text)
        return pd.Series(cleaned, dtype="object")

    return found.withColumn("sanitised", F.pandas_udf(clean, "string")("text", "personal", "revealing"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and places of personal data, and of terms that reveal it, in every document."""
    found = find_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    rank = F.transform(
        F.array_sort(F.transform(
            F.concat("personal", "revealing"),
            lambda s: F.struct(
                s["start"].alias("start"),
                F.array_position(F.array(*map(F.lit, (*KINDS, *HINTS))), s["kind"]).alias("rank"),
                s["kind"].alias("kind"), s["end"].alias("end"),
            ),
        )),
        lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")),
    )
    return found.select(
        "doc_id",
        *(count_kind("personal", kind).alias(f"n_{kind}") for kind in KINDS),
        digest("personal").alias("base_sha256"),
        joined(rank).alias("spans"),
    )
