"""Byte-pair encoding and decoding with the vocabulary of a public tokenizer file.

All new words of a batch are encoded together. An index maps each mergeable
pair of neighbouring symbols to all its positions; the active ranks are taken in
ascending order, every occurrence of a pair is merged in one vector operation,
and only the lists of the pairs that a merge creates are updated. The cost
follows the number of distinct pairs, not of words.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from tickerlake.llm.memory import give_back, giving_back

SPACE, MARK = r" \t\n\v\f\r", r"!-&(-/:-@\[-`{-~"
WORD = re.compile(f"[^{SPACE}]+")
# Words without the ASCII punctuation around them, and that punctuation, so that fewer different words are met. The
# vocabulary's own splitting cuts there too if a letter or digit stands on one side; other words are left whole.
PART = re.compile(
    f"[^{SPACE}{MARK}]++(?:(?=[{SPACE}]|$)|(?<=[A-Za-z0-9À-ÖØ-öø-ÿ]))"
    f"|[{MARK}][{MARK}']*+(?=[{SPACE}A-Za-z0-9]|$)"
    f"|[^{SPACE}]+"
)
SLICE_CHARS = 1 << 21
KEPT_WORDS = 300_000
# The splitter needs much more memory than its result, so it gets this many words at a time.
SPLIT_WORDS = 5000


class PairMerger:
    """The merges of a vocabulary, applied to many symbol sequences at once."""

    def __init__(self, merges: list[tuple[int, int, int]], size: int) -> None:
        """merges: (left, right, merged) symbol ids by ascending rank, all below size."""
        self.left, self.right, self.merged = np.array(merges or [(0, 0, 0)], np.int64).T
        used = np.full(size, len(merges))
        for side in (self.left, self.right):
            np.minimum.at(used, side[: len(merges)], np.arange(len(merges)))
        if np.any(used[self.merged[: len(merges)]] < np.arange(len(merges))):
            raise ValueError("a merge uses a symbol that only a later merge makes")
        self.size = size
        keys = self.left * size + self.right if merges else np.array([-1])
        self.order = np.argsort(keys)
        self.keys = keys[self.order]

    def merge(self, symbols: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge each sequence as far as it goes.

        symbols: all sequences one after another; ends: where each one ends. Returns the same for the result.
        """
        symbols = symbols.astype(np.int64)
        count = len(symbols)
        after, before = np.arange(1, count + 1), np.arange(-1, count - 1)
        after[ends[ends > 0] - 1] = -1
        before[ends[ends < count]] = -1
        alive = np.ones(count, bool)
        positions: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def index(starts: np.ndarray) -> None:
            pairs = symbols[starts] * self.size + symbols[after[starts]]
            found = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
            known = self.keys[found] == pairs
            ranks, starts = self.order[found[known]], starts[known]
            by_rank = np.argsort(ranks, kind="stable")
            ranks, first = np.unique(ranks[by_rank], return_index=True)
            for rank, places in zip(ranks.tolist(), np.split(starts[by_rank], first[1:]), strict=False):
                if rank not in positions:
                    positions[rank] = []
                    heapq.heappush(active, rank)
                positions[rank].append(places)

        index(np.flatnonzero(after >= 0))
        while active:
            rank = heapq.heappop(active)
            at = np.sort(np.concatenate(positions.pop(rank)))
            at = at[np.concatenate(([True], at[1:] != at[:-1]))]
            at = at[alive[at] & (after[at] >= 0)]
            at = at[(symbols[at] == self.left[rank]) & (symbols[after[at]] == self.right[rank])]
            if self.left[rank] == self.right[rank] and len(at) > 1:  # aaa: the leftmost pair merges, then every second
                chained = np.concatenate(([False], after[at[:-1]] == at[1:]))
                places = np.arange(len(at))
                at = at[(places - np.maximum.accumulate(np.where(chained, 0, places))) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            following = after[gone]
            symbols[at], alive[gone], after[at] = self.merged[rank], False, following
            before[following[following >= 0]] = at[following >= 0]
            index(np.concatenate((before[at][before[at] >= 0], at[following >= 0])))
        return symbols[alive], np.concatenate(([0], np.cumsum(alive)))[ends]


class WordNumbers(dict):
    """Numbers of words, in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        return number


class WordEncoder:
    """Token ids of words, as the tokenizers library gives them; words met before are looked up."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        if model["type"] != "BPE" or spec["decoder"] or spec["post_processor"] or model["continuing_subword_prefix"]:
            raise ValueError(f"{path} is not a plain BPE vocabulary without decoder")
        self.vocabulary, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        tokenizer = Tokenizer.from_file(path)
        self.normalizer, self.splitter = tokenizer.normalizer, tokenizer.pre_tokenizer
        pairs = (merge.split(" ") if isinstance(merge, str) else merge for merge in model["merges"])
        merges = [(self.vocabulary[a], self.vocabulary[b], self.vocabulary[a + b]) for a, b in pairs]
        self.merger = PairMerger(merges, max(self.vocabulary.values()) + 1)
        letters = [token for token in self.vocabulary if len(token) == 1]
        self.inner, self.last = np.full((2, max(map(ord, letters)) + 1), -1)
        for letter in letters:
            self.inner[ord(letter)] = self.vocabulary[letter]
            self.last[ord(letter)] = self.vocabulary[letter + suffix]
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.any_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.forget()

    def forget(self) -> None:
        self.numbers = WordNumbers()
        # Word number n has the ids of form forms[n], which end at ends[forms[n] + 1].
        self.forms = np.zeros(0, np.int64)
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _pieces(self, word: str) -> list[str | int]:
        """A word's byte-level pieces; a special token is its id."""
        found: list[str | int] = []
        for part in self.any_special.split(word) if self.special else [word]:
            if part in self.special:
                found.append(self.special[part])
            elif part:
                text = self.normalizer.normalize_str(part)
                found += [piece for piece, _ in self.splitter.pre_tokenize_str(text)]
        return found

    def _learn(self, words: list[str]) -> None:
        """Encode words not met before, which have the next numbers."""
        odd = [w for w in words if not w.isprintable() or (self.special and self.any_special.search(w))]
        unusual = set(odd)
        plain = [word for word in words if word not in unusual]
        # Plain words hold no white space of any kind, so one call can take them all, with spaces between.
        normal = self.normalizer.normalize_str(" ".join(plain)).split(" ") if plain else []
        forms = {form: number for number, form in enumerate(dict.fromkeys(normal))}
        flat: list[str | int] = []
        rest_of_forms = iter(forms)
        while part := " ".join(islice(rest_of_forms, SPLIT_WORDS)):
            flat += [piece for piece, _ in self.splitter.pre_tokenize_str(part)]
        # A piece has one letter for every byte of its word.
        letters_upto = np.cumsum([len(piece) for piece in flat], dtype=np.int64)
        pieces_upto = np.searchsorted(letters_upto, np.cumsum([len(form.encode()) for form in forms]), "right")
        rest = [self._pieces(word) for word in odd]
        upto = np.concatenate((pieces_upto, len(flat) + np.cumsum([len(pieces) for pieces in rest]))).astype(np.int64)
        flat += [piece for pieces in rest for piece in pieces]
        tokens, token_ends = self._encode_pieces(flat)
        known = len(self.ends) - 1
        self.ends = np.concatenate((self.ends, len(self.ids) + np.concatenate(([0], token_ends))[upto]))
        self.ids = np.concatenate((self.ids, tokens))
        places = dict(zip(plain, map(forms.__getitem__, normal), strict=True))
        places.update(zip(odd, range(len(forms), len(forms) + len(odd)), strict=True))
        self.forms = np.concatenate((self.forms, known + np.fromiter(map(places.__getitem__, words), np.int64, len(words))))

    def _encode_pieces(self, pieces: list[str | int]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces one after another, and where each piece's ids end."""
        ends = np.cumsum([1 if isinstance(piece, int) else len(piece) for piece in pieces], dtype=np.int64)
        letters = "".join("\0" if isinstance(piece, int) else piece for piece in pieces)
        codes = np.frombuffer(letters.encode("utf-32-le"), np.uint32)
        symbols = self.inner[codes]
        symbols[ends - 1] = self.last[codes[ends - 1]]
        special = [place for place, piece in enumerate(pieces) if isinstance(piece, int)]
        symbols[ends[special] - 1] = [pieces[place] for place in special]
        tokens, token_ends = self.merger.merge(symbols, ends)
        return tokens.astype(np.int32), token_ends

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and how many each text has."""
        if len(self.numbers) > KEPT_WORDS:
            self.forget()
        known, found = len(self.numbers), [np.zeros(0, np.int32)]
        for text in texts:
            # Words are numbered at once, so that only new ones are kept as strings.
            words = (WORD if self.special and self.any_special.search(text) else PART).findall(text)
            found.append(np.fromiter(map(self.numbers.__getitem__, words), np.int32, len(words)))
        if len(self.numbers) > known:
            self._learn(list(islice(self.numbers, known, None)))
        forms = self.forms[np.concatenate(found)]
        starts, lengths = self.ends[forms], self.ends[forms + 1] - self.ends[forms]
        upto = np.concatenate(([0], np.cumsum(lengths)))
        ids = self.ids[np.repeat(starts - upto[:-1], lengths) + np.arange(upto[-1])]
        return ids, np.diff(upto[np.cumsum([len(words) for words in found])])


@lru_cache(maxsize=1)
def encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


@lru_cache(maxsize=1)
def token_texts(path: str) -> pa.Array:
    """The text of each token id."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    texts = {number: token for token, number in spec["model"]["vocab"].items()}
    texts |= {token["id"]: token["content"] for token in spec["added_tokens"]}
    return pa.array([texts.get(number) for number in range(max(texts) + 1)])


def _slices(texts: Iterable[str]) -> Iterator[list[str]]:
    """Consecutive texts of about SLICE_CHARS together, and one text at least."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size >= SLICE_CHARS:
            yield part
            part, size = [], 0
    if part:
        yield part


def _with_column(
    rows: DataFrame, name: str, kind: T.DataType, source: str, compute, finish: Callable[[], None] = lambda: None
) -> DataFrame:
    """The rows with a column computed from `source`, one Arrow batch at a time; a column of that name is replaced.

    finish: called at the end of every task.
    """
    kept = [column for column in rows.columns if column.lower() != name.lower()]
    sent = kept if source in kept else [*kept, source]
    given = rows.select(*(F.col(f"`{column}`") for column in sent))
    schema = T.StructType([*given.schema.fields[: len(kept)], T.StructField(name, kind)])

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for values, at in compute(part.column(sent.index(source))):
                piece = part.slice(at, len(values))
                yield pa.RecordBatch.from_arrays([*piece.columns[: len(kept)], values], names=schema.names)
            # Arrow and the C library keep what was freed otherwise, beside all that the texts need.
            give_back()
        finish()

    return given.mapInArrow(giving_back(batches), schema)


def encode_texts(rows: DataFrame, text: str, vocabulary: str, ids: str = "token_ids") -> DataFrame:
    """Add the token ids of whole texts, as array<int>.

    vocabulary: path of a tokenizers JSON file that every executor can read. A
    null text counts as empty and gives no ids. Special tokens written out in a
    text are recognised, none are added.
    """

    def compute(texts: pa.Array) -> Iterator[tuple[pa.Array, int]]:
        at = 0
        for part in _slices(text.as_py() or "" for text in texts):
            found, counts = encoder(vocabulary).encode(part)
            offsets = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
            yield pa.ListArray.from_arrays(offsets, pa.array(found, pa.int32())), at
            at += len(part)

    def finish() -> None:
        # Python workers live on for other tasks, which need the memory of the words.
        if encoder.cache_info().currsize:
            encoder(vocabulary).forget()

    return _with_column(rows, ids, T.ArrayType(T.IntegerType()), text, compute, finish)


def decode_tokens(rows: DataFrame, ids: str, vocabulary: str, text: str = "decoded") -> DataFrame:
    """Add the text of token ids: their tokens joined by spaces, special ones included. Null ids give an empty text."""

    def compute(lists: pa.Array) -> Iterator[tuple[pa.Array, int]]:
        for at in range(0, len(lists), 200):
            part = pc.fill_null(lists.slice(at, 200), [])
            tokens = token_texts(vocabulary).take(part.flatten())
            ends = np.cumsum(pc.list_value_length(part).to_numpy(zero_copy_only=False))
            offsets = pa.array(np.concatenate(([0], ends)), pa.int32())
            yield pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), " "), at

    return _with_column(rows, text, T.StringType(), ids, compute)
