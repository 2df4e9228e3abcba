"""Byte-pair encoding of whole texts, cut at boundaries that no token can cross.

Two neighbouring bytes that stand side by side inside no token of the vocabulary
never end up in one token, so a text can be cut between them. The pieces are
encoded one by one and their tokens put end to end, which gives the tokens of the
whole text. White space is in no token, so every text falls into short pieces
first, most of them seen before; a long run without any cut is merged with a heap.

The encoder serves vocabularies in the ``tokenizers`` library's JSON format whose
last symbol of a word carries an end mark, such as ``</w>``.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.sources.tables import read_table

WORD_VOCABULARY = "word_bpe_49k.json"
#: Runs without ASCII white space.
RUN = re.compile(r"[^\x20\x09-\x0D]+")
#: Remembered words and runs per Python process, and the length up to which they are remembered.
REMEMBERED = 400_000
LONGEST_REMEMBERED = 64
#: Pieces with more symbols than this are merged with a heap.
LONG_PIECE = 100
NO_RULE = 1 << 40
#: Characters below these have one form only, and their lower case doesn't depend on their neighbours.
NOT_SIMPLE = re.compile("[\u0300-\U0010FFFF]")


def _byte_symbols() -> dict[int, int]:
    """The symbol of every byte: itself if it can be printed, else the next character from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: 0x100 + i for i, b in enumerate(hidden)}


BYTE_SYMBOLS = _byte_symbols()


class RunEncoder(dict):
    """Token ids, packed as little-endian 32-bit integers, of runs without white space."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model = content["model"]
        library = Tokenizer.from_file(path)
        self._normalize, self._split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        self._simple_words = regex.compile(content["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self._ids = {token: i.to_bytes(4, "little") for token, i in model["vocab"].items()}
        self._end = model["end_of_word_suffix"]
        if not self._end or library.decoder is not None:
            raise ValueError(f"{path} does not mark the ends of words")
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        plain = (token.removesuffix(self._end) for token in model["vocab"])
        self._inside = {pair for token in plain for pair in zip(token, token[1:])}
        added = {token.content: i.to_bytes(4, "little") for i, token in library.get_added_tokens_decoder().items()}
        self._ids |= added
        self._specials = list(added)
        self._added = re.compile("|".join(map(re.escape, sorted(added, key=len, reverse=True))))

    def __missing__(self, run: str) -> bytes:
        if self._is_simple(run):
            words = self._simple_words.findall(run.lower())
            packed = self._word(run.encode().decode("latin-1").translate(BYTE_SYMBOLS)) if words == [run] else (
                b"".join([self[word] for word in words]))
        else:
            packed, at = b"", 0
            for special in self._added.finditer(run):
                packed += self._any(run[at : special.start()]) + self._ids[special[0]]
                at = special.end()
            packed += self._any(run[at:])
        if len(run) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[run] = packed
        return packed

    def _is_simple(self, text: str) -> bool:
        return (text.isascii() or not NOT_SIMPLE.search(text)) and not any(token in text for token in self._specials)

    def _any(self, text: str) -> bytes:
        return b"".join([self._word(word) for word, _ in self._split(self._normalize(text))])

    def _word(self, word: str) -> bytes:
        """Token ids of one word, given as a symbol for each byte."""
        return b"".join([self._ids[token] for piece in self._pieces(word) for token in self._merge(piece)])

    def _pieces(self, word: str) -> list[list[str]]:
        """The symbols of ``word``, cut wherever no token can cross; the last one carries the end mark."""
        symbols = [*word[:-1], word[-1] + self._end]
        pairs = list(zip(word, word[1:]))
        if self._inside.issuperset(pairs):
            return [symbols]
        cuts = [0, *(i for i, pair in enumerate(pairs, 1) if pair not in self._inside), len(word)]
        return [symbols[a:b] for a, b in zip(cuts, cuts[1:])]

    def _merge(self, symbols: list[str]) -> list[str]:
        """Join neighbours by the lowest rank, leftmost first, until no rule applies."""
        if len(symbols) > LONG_PIECE:
            return self._merge_long(symbols)
        rank = self._ranks.get
        waiting = list(map(rank, zip(symbols, symbols[1:]), repeat(NO_RULE)))
        while waiting and (best := min(waiting)) < NO_RULE:
            i = waiting.index(best)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
            del waiting[i]
            if i:
                waiting[i - 1] = rank((symbols[i - 1], symbols[i]), NO_RULE)
            if i < len(waiting):
                waiting[i] = rank((symbols[i], symbols[i + 1]), NO_RULE)
        return symbols

    def _merge_long(self, symbols: list[str]) -> list[str]:
        ranks, last = self._ranks, len(symbols)
        before, after = list(range(-1, last - 1)), list(range(1, last + 1))
        waiting = [(ranks[pair], i, *pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
        heapq.heapify(waiting)
        while waiting:
            _, i, left, right = heapq.heappop(waiting)
            j = after[i]
            if symbols[i] != left or j >= last or symbols[j] != right:
                continue  # one of them has been joined to another since
            symbols[i], symbols[j] = left + right, ""
            after[i] = after[j]
            if after[i] < last:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < last and (rank := ranks.get((symbols[a], symbols[b]))) is not None:
                    heapq.heappush(waiting, (rank, a, symbols[a], symbols[b]))
        return [s for s in symbols if s]

    def encode(self, text: str | None) -> bytes:
        """Token ids of a whole text, packed; none for null."""
        text = text or ""
        parts = self._simple_words.findall(text.lower()) if self._is_simple(text) else RUN.findall(text)
        return b"".join(map(self.__getitem__, parts))


def encoder(path: str) -> RunEncoder:
    """The encoder of a vocabulary file, made once per Python process."""
    if path not in _ENCODERS:
        _ENCODERS[path] = RunEncoder(path)
    return _ENCODERS[path]


_ENCODERS: dict[str, RunEncoder] = {}


def token_texts(path: str) -> np.ndarray:
    """The tokens of a vocabulary file by their ids."""
    vocabulary = Tokenizer.from_file(path).get_vocab()
    texts = np.full(max(vocabulary.values()) + 1, "", object)
    texts[list(vocabulary.values())] = list(vocabulary)
    return texts


def encode(text: str | Column, vocabulary: str) -> Column:
    """Token ids of whole texts as little-endian 32-bit integers, four bytes each; null is an empty text.

    ``vocabulary`` is the path of the vocabulary file on every worker.
    """

    def packed(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in series:
            yield pd.Series(list(map(encoder(vocabulary).encode, texts)), dtype="object")

    return F.pandas_udf(packed, "binary")(text)


def decode(tokens: str | Column, vocabulary: str) -> Column:
    """The text that tokens given by ``encode`` stand for; null is no tokens."""

    def plain(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        texts = token_texts(vocabulary)
        for packed in series:
            yield _joined(packed, texts)

    return F.pandas_udf(plain, "string")(tokens)


def _joined(tokens: pd.Series, texts: np.ndarray) -> pd.Series:
    return pd.Series([" ".join(texts[np.frombuffer(t or b"", "<u4")]) for t in tokens], dtype="object")


def encode_and_decode(text: str | Column, vocabulary: str) -> Column:
    """``tokens`` as by ``encode`` and ``decoded`` as by ``decode``, from one pass in one Python process."""

    def both(series: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = token_texts(vocabulary)
        for texts in series:
            tokens = pd.Series(list(map(encoder(vocabulary).encode, texts)), dtype="object")
            yield pd.DataFrame({"tokens": tokens, "decoded": _joined(tokens, known)})

    return F.pandas_udf(both, "tokens binary, decoded string")(text)


def document_tokens(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Number and digest of every document's tokens, and the digest of the text decoded from them.

    ``vocabulary`` defaults to the word vocabulary in the folder that TOKENIZER_DIR names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", encode_and_decode("text", vocabulary).alias("coded"))
    return docs.select(
        "doc_id",
        F.expr("octet_length(coded.tokens) div 4").alias("n_tokens"),
        F.sha2("coded.tokens", 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )
