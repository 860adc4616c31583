"""Byte-pair encoding as a streaming transducer, and decoding as an incremental one.

``encode`` adds the token ids of a text column and ``decode`` turns ids back into
text. Both read the vocabulary, merges, normalisers and split pattern of a
tokenizer file in the ``tokenizers`` JSON format and give that library's results.

A word is never merged as a whole if it is long. Reading a merge list once gives
the *lookahead*: how many symbols beyond a token's end can still change it. The
encoder keeps a window of that size plus a block, emits the tokens that end
before the lookahead begins, and goes on after the last one, so memory stays
constant and time linear in the length of a word.
"""

from __future__ import annotations

import codecs
import json
import unicodedata
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 256          # symbols encoded beyond the lookahead at a time
WORD_CACHE = 1 << 17  # encoded words a task remembers
DECODE_BLOCK = 1 << 16  # ids decoded at a time
ROWS = 500           # texts whose results are handed back together
NEVER = 1 << 60

# GPT-2's split pattern, which byte-level pre-tokenizers apply unless told not to.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


def sufficient_lookahead(merges: Iterable[tuple[int, int, int]], starts: dict[int, list[int]],
                         lengths: dict[int, int]) -> int:
    """Symbols after a token's end that can still change it, for merges in rank order.

    What follows a text can undo its last tokens only by a chain of merges: each
    joins a token ``a`` to something that begins with the token that the merge
    before it, of lower rank, took from the text. The longest such chain, in symbols of its
    ``a`` tokens, bounds how far a change reaches back. ``starts`` lists the tokens
    that a token's symbols can begin with.
    """
    reach: dict[int, int] = {}
    longest = 0
    for left, right, _ in merges:
        far = lengths[left] + max((reach.get(token, 0) for token in starts[right]), default=0)
        if far > reach.get(left, 0):
            reach[left] = far
            longest = max(longest, far)
    return longest


class Merger:
    """Merge rules over integer symbols, applied lowest rank first and leftmost first."""

    def __init__(self, merges: list[tuple[int, int, int]], lengths: dict[int, int], lookahead: int):
        self.rank: dict[int, dict[int, int]] = defaultdict(dict)
        for i, (a, b, _) in enumerate(merges):
            self.rank[a].setdefault(b, i)
        self.made = [c for _, _, c in merges]
        self.lengths = lengths
        self.lookahead = lookahead
        self.longest = max(lengths.values(), default=1)

    def merge(self, symbols: list[int]) -> list[int]:
        """Tokens of a whole sequence."""
        tokens, rank = list(symbols), self.rank
        ranks = [rank[a].get(b, NEVER) for a, b in zip(tokens, tokens[1:])]
        while ranks:
            best = min(ranks)
            if best == NEVER:
                break
            at = ranks.index(best)
            tokens[at] = token = self.made[best]
            del tokens[at + 1], ranks[at]
            if at:
                ranks[at - 1] = rank[tokens[at - 1]].get(token, NEVER)
            if at < len(ranks):
                ranks[at] = rank[token].get(tokens[at + 1], NEVER)
        return tokens

    def stream(self, symbols: list[int], block: int = BLOCK) -> Iterator[int]:
        """The same tokens, each emitted as soon as later symbols cannot change it."""
        start, window = 0, self.lookahead + max(block, self.longest)
        while len(symbols) - start > window:
            stable = window - self.lookahead
            end = 0
            for token in self.merge(symbols[start:start + window]):
                if end + self.lengths[token] > stable:
                    break
                end += self.lengths[token]
                yield token
            start += end
        yield from self.merge(symbols[start:] if start else symbols)


class Tokenizer:
    """Encoder and decoder for one tokenizer file; ``only_decodes`` leaves out what encoding needs."""

    def __init__(self, spec: str, only_decodes: bool = False):
        parts = json.loads(spec)
        model = parts["model"]
        if model["type"] != "BPE" or model.get("byte_fallback") or model.get("continuing_subword_prefix"):
            raise ValueError("only byte-level BPE files are supported")
        self.vocab: dict[str, int] = model["vocab"]
        self.added = {t["content"]: t["id"] for t in parts["added_tokens"]}
        letters = byte_letters()
        self.output, self.separator = self._output(parts["decoder"], letters)
        if only_decodes:
            del self.vocab
            return
        self.normalise = [_normaliser(x) for x in _flat(parts["normalizer"], "normalizers")]
        self.pieces, self.spaceless = _splitter(_flat(parts["pre_tokenizer"], "pretokenizers"))
        self.specials = regex.compile("|".join(map(regex.escape, sorted(self.added, key=len, reverse=True)))
                                      or r"(?!)")
        suffix = model.get("end_of_word_suffix") or ""
        self.inner = [self.vocab[c] for c in letters]
        self.last = [self.vocab[c + suffix] for c in letters]
        merges, lengths, starts = self._merges(model["merges"], suffix)
        self.merger = Merger(merges, lengths, sufficient_lookahead(merges, starts, lengths))
        self.words = Words(self)

    def _merges(self, listed: list, suffix: str):
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in listed]
        merges = [(self.vocab[a], self.vocab[b], self.vocab[a + b]) for a, b in pairs]
        bare = {i: (t[:-len(suffix)] if suffix and t.endswith(suffix) else t) for t, i in self.vocab.items()}
        lengths = {i: max(len(t), 1) for i, t in bare.items()}
        starts = {i: [self.vocab[t[:n]] for n in range(1, len(t)) if t[:n] in self.vocab] + [i]
                  for i, t in bare.items()}
        return merges, lengths, starts

    def _output(self, decoder: dict | None, letters: list[str]) -> tuple[dict[int, bytes], bytes]:
        """The bytes each id decodes to, and what stands between two ids."""
        if decoder is None:
            out = {i: t.encode() for t, i in self.vocab.items()}
            between = b" "
        elif decoder["type"] == "ByteLevel":
            byte = {c: b for b, c in enumerate(letters)}
            out = {i: bytes(byte[c] for c in t) if all(c in byte for c in t) else t.encode()
                   for t, i in self.vocab.items()}
            between = b""
        else:
            raise ValueError(f"unsupported decoder {decoder['type']}")
        return out | {i: t.encode() for t, i in self.added.items()}, between

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text; strings of special tokens in it become those tokens."""
        runs, start = [], 0
        for found in self.specials.finditer(text):
            runs += [self._segment(text[start:found.start()]), [self.added[found.group()]]]
            start = found.end()
        runs.append(self._segment(text[start:]))
        return np.fromiter(chain.from_iterable(runs), np.int32)

    def _segment(self, text: str) -> Iterable[int]:
        for step in self.normalise:
            text = step(text)
        if len(self.words) > WORD_CACHE:
            self.words.turn()
        return chain.from_iterable(map(self.words.__getitem__, text.split(" ") if self.spaceless else self.pieces(text)))

    def word(self, piece: str) -> list[int]:
        data = piece.encode("utf-8", "replace")
        symbols = [self.inner[b] for b in data[:-1]] + [self.last[data[-1]]]
        return list(self.merger.stream(symbols))

    def decode(self, ids: Iterable[int]) -> str:
        """Text of token ids, special ones included; incomplete characters become U+FFFD."""
        ids = list(ids)
        reader, out = codecs.getincrementaldecoder("utf-8")("replace"), []
        for start in range(0, len(ids), DECODE_BLOCK):
            block = self.separator.join(map(self.output.__getitem__, ids[start:start + DECODE_BLOCK]))
            out.append(reader.decode(self.separator * bool(start) + block))
        return "".join(out) + reader.decode(b"", True)


class Words(dict):
    """Ids of the words met lately; a word of several pieces has those of its pieces."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.older: dict[str, list[int]] = {}

    def turn(self) -> None:
        """Start anew, but keep the present words at hand until the next turn."""
        self.older = dict(self)
        self.clear()

    def __missing__(self, word: str) -> list[int]:
        if (ids := self.older.get(word)) is not None:
            self[word] = ids
            return ids
        pieces = self.tokenizer.pieces(word)
        ids = self.tokenizer.word(word) if pieces == [word] else [i for piece in pieces for i in self[piece]]
        self[word] = ids
        return ids


def _flat(part: dict | None, name: str) -> list[dict]:
    return [] if part is None else part[name] if part["type"] == "Sequence" else [part]


def _normaliser(part: dict) -> Callable[[str], str]:
    if part["type"] in ("NFC", "NFD", "NFKC", "NFKD"):
        return lambda text: unicodedata.normalize(part["type"], text)
    if part["type"] == "Replace":
        pattern = regex.compile(part["pattern"].get("Regex") or regex.escape(part["pattern"]["String"]))
        content = part["content"].replace("\\", "\\\\")
        return lambda text: pattern.sub(content, text)
    if part["type"] == "Lowercase":
        return lambda text: text.replace("Σ", "σ").lower()  # each letter alone, without the final-sigma rule
    raise ValueError(f"unsupported normalizer {part['type']}")


def _splitter(parts: list[dict]) -> tuple[Callable[[str], list[str]], bool]:
    """What cuts a text into pieces, within which merges happen, and whether words between spaces can be cut alone."""
    patterns = []
    for part in parts:
        if part["type"] == "Split" and part["behavior"] in ("Removed", "Isolated") and part["invert"]:
            patterns.append(part["pattern"]["Regex"])
        elif part["type"] == "ByteLevel" and not part["add_prefix_space"]:
            patterns += [BYTE_LEVEL_PATTERN] if part["use_regex"] else []
        else:
            raise ValueError(f"unsupported pre-tokenizer {part['type']}")
    if len(patterns) != 1:
        raise ValueError("the tokenizer must split texts by one pattern")
    spaceless = not regex.search(r" |\(\?|\\b|\\s", patterns[0].replace(r"[^\s", "[^"))
    return regex.compile(patterns[0]).findall, spaceless


def encode(df: DataFrame, tokenizer_file: str, text: str = "text", ids: str = "ids",
           decoded: str | None = None) -> DataFrame:
    """Add the token ids of ``text`` as an array column ``ids`` (replacing one of that name).

    With ``decoded``, a column of that name gets the text that the ids stand for,
    from the same pass, so that the ids need not travel to a second worker.

    Null and empty texts get an empty array. Other columns stay; each row is
    encoded on its own, so repeated rows, nulls elsewhere and empty tables need
    no rule. No row moves: the work is one pass over the scan's partitions.
    """
    spec = df.sparkSession.sparkContext.broadcast(_read(tokenizer_file))

    @F.pandas_udf("array<int>")
    def token_ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = Tokenizer(spec.value)
        for part in _parts(batches):
            yield pd.Series([tokenizer.encode(text or "") for text in part], dtype=object)

    @F.pandas_udf("ids array<int>, decoded string")
    def both_ways(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tokenizer = Tokenizer(spec.value)
        for part in _parts(batches):
            coded = [tokenizer.encode(text or "") for text in part]
            yield pd.DataFrame({"ids": pd.Series(coded, dtype=object),
                                "decoded": pd.Series([tokenizer.decode(x.tolist()) for x in coded], dtype=object)})

    if decoded is None:
        return df.withColumn(ids, token_ids(F.col(text)))
    return (df.withColumn("_coded", both_ways(F.col(text)))
            .withColumns({ids: F.col("_coded.ids"), decoded: F.col("_coded.decoded")}).drop("_coded"))


def decode(df: DataFrame, tokenizer_file: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the text that ``ids`` stand for as column ``text``; null and empty arrays give an empty text."""
    spec = df.sparkSession.sparkContext.broadcast(_read(tokenizer_file))

    @F.pandas_udf("string")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = Tokenizer(spec.value, only_decodes=True)
        for part in _parts(batches):
            yield pd.Series(["" if x is None else tokenizer.decode(x.tolist()) for x in part], dtype=object)

    return df.withColumn(text, decoded(F.col(ids)))


def _parts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The same rows in smaller pieces, which bound what a task holds of its results."""
    for batch in batches:
        for start in range(0, len(batch), ROWS):
            yield batch.iloc[start:start + ROWS]


def _read(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()
