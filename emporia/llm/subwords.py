"""Byte-level BPE encoding by speculation and verification.

A word is first cut greedily into the longest vocabulary entries.  That guess equals
the result of the merge rules exactly when no rule would ever have merged across one
of its cuts, which :meth:`BytePairVocabulary.compatible` tests for all adjacent pairs of
many words at once.  Only words that fail the test are merged rule by rule, short ones
side by side.

Null texts give null; the empty text gives no ids.  A text may have any length.  Texts are
taken in slices of ``SLICE_BYTES`` and words remembered up to ``CACHED_WORDS`` per task,
which bounds what a task holds besides its longest text and changes no result.
"""

from __future__ import annotations

import heapq
import json
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# Contractions, words, numbers and other signs with the space before them, then white space.
WORDS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
CACHED_WORDS = 100_000
SLICE_BYTES = 1_000_000
SHORT_WORD = 40
SIDE_BY_SIDE = 2_000
NEVER = 1 << 40


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _added_tokens(spec: dict) -> dict[str, int]:
    return {t["content"]: t["id"] for t in spec.get("added_tokens") or []}


def _token_bytes(spec: dict) -> dict[int, bytes]:
    """What each id of a tokenizer file stands for."""
    letters = _byte_letters()
    plain = {i: bytes(letters[c] for c in t) for t, i in spec["model"]["vocab"].items()}
    return plain | {i: t.encode() for t, i in _added_tokens(spec).items()}


class BytePairVocabulary:
    """Tokens, merge rules and added tokens of one tokenizer file."""

    def __init__(self, spec: dict):
        model = spec["model"]
        ids = model["vocab"]
        self.added, bytes_of = _added_tokens(spec), _token_bytes(spec)
        self.id_of = {b: i for i, b in bytes_of.items() if i not in self.added.values()}
        self.reach: dict[bytes, int] = {}
        for b in self.id_of:
            self.reach[b[:4]] = max(len(b), self.reach.get(b[:4], 3))
        self.byte_ids = [self.id_of[bytes([b])] for b in range(256)]
        self.size = max(bytes_of) + 2  # the last number is no token: it fills up rows of words
        self.rule: dict[tuple[int, int], tuple[int, int]] = {}
        self.left = np.full(self.size, -1, np.int64)
        self.right, self.made = self.left.copy(), self.left.copy()
        self.result = np.zeros(len(model["merges"]), np.int64)
        made_twice = set()
        for rank, pair in enumerate(model["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            a, b, whole = ids[a], ids[b], ids[a + b]
            self.rule.setdefault((a, b), (rank, whole))
            self.result[rank] = whole
            if self.made[whole] >= 0:
                made_twice.add(whole)
            else:
                self.left[whole], self.right[whole], self.made[whole] = a, b, rank
        keys = np.array([a * self.size + b for a, b in self.rule], np.int64)
        order = np.argsort(keys)
        self.pair_keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.pair_ranks = np.append(np.array([r for r, _ in self.rule.values()], np.int64)[order], NEVER)
        self.sound = self._sound_tokens(made_twice)
        self.added_pattern = regex.compile("|".join(map(regex.escape, sorted(self.added, key=len, reverse=True)))) if self.added else None
        self.words = regex.compile(WORDS)
        self.cache: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def forget(self) -> None:
        self.cache, self.pieces = {}, {}

    def _ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        keys = a * self.size + b
        at = np.searchsorted(self.pair_keys, keys)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NEVER)

    def compatible(self, a: np.ndarray, b: np.ndarray, joined: bool = False) -> np.ndarray:
        """Whether the merge rules leave the cut between tokens ``a[i]`` and ``b[i]`` alone.

        Walks both tokens' merge histories backwards in time.  At each moment the two
        pieces at the cut would merge if a rule for them came before the merges that
        used them up; of equal merges the left one goes first.  With ``joined``, the
        last moment is left out: it is the merge of the two whole tokens.
        """
        a, b = a.astype(np.int64), b.astype(np.int64)
        good = np.ones(len(a), bool)
        live = np.arange(len(a))
        used_a, used_b = np.full(len(a), NEVER), np.full(len(a), NEVER)
        while len(live):
            x, y = a[live], b[live]
            if not joined:
                rank = self._ranks(x, y)
                crossed = (rank < used_a[live]) & (rank <= used_b[live])
                good[live[crossed]] = False
                live, x, y = live[~crossed], x[~crossed], y[~crossed]
            joined = False
            made_x, made_y = self.made[x], self.made[y]
            undo_x = made_x > made_y
            undo_y = ~undo_x & (made_y >= 0)
            i, j = live[undo_x], live[undo_y]
            used_a[i], a[i] = made_x[undo_x], self.right[x[undo_x]]
            used_b[j], b[j] = made_y[undo_y], self.left[y[undo_y]]
            live = live[undo_x | undo_y]
        return good

    def _sound_tokens(self, made_twice: set[int]) -> np.ndarray:
        """Tokens that the merge rules do build from their own bytes."""
        merged = np.flatnonzero(self.made >= 0)
        sound = np.zeros(self.size, bool)
        sound[self.byte_ids] = True
        whole = dict(zip(merged.tolist(), self.compatible(self.left[merged], self.right[merged], joined=True).tolist()))
        for token in merged[np.argsort(self.made[merged])].tolist():
            sound[token] = whole[token] and token not in made_twice and sound[self.left[token]] and sound[self.right[token]]
        return sound

    def guess(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The longest token at each point of all words, and how many tokens each word has.

        ``reach`` has the length of the longest token for the next four bytes.
        """
        tokens, ends, find, reach = array("q"), array("q"), self.id_of.get, self.reach.get
        for word in words:
            at, n = 0, len(word)
            while at < n:
                end = at + reach(word[at:at + 4], 3)
                if end > n:
                    end = n
                while (token := find(word[at:end])) is None:
                    end -= 1
                tokens.append(token)
                at = end
            ends.append(len(tokens))
        return np.array(tokens, np.int64), np.diff(np.array(ends, np.int64), prepend=0)

    def merge(self, word: bytes) -> list[int]:
        """The ids the merge rules give, lowest rank first and leftmost of equals."""
        rule, tokens = self.rule, [self.byte_ids[b] for b in word]
        if len(tokens) <= SHORT_WORD:  # a scan beats a queue on few tokens
            none = (NEVER, -1)
            found = [rule.get(pair, none) for pair in zip(tokens, tokens[1:])]
            while found and (first := min(found)) is not none:
                i = found.index(first)
                tokens[i:i + 2] = [first[1]]
                del found[i]
                if i < len(found):
                    found[i] = rule.get((tokens[i], tokens[i + 1]), none)
                if i:
                    found[i - 1] = rule.get((tokens[i - 1], tokens[i]), none)
            return tokens
        after, before = list(range(1, len(tokens) + 1)), list(range(-1, len(tokens) - 1))
        queue = [(r[0], i, r[1], t, u) for i, (t, u) in enumerate(zip(tokens, tokens[1:])) if (r := rule.get((t, u)))]
        heapq.heapify(queue)
        while queue:
            _, i, whole, t, u = heapq.heappop(queue)
            j = after[i]
            if tokens[i] != t or j >= len(tokens) or tokens[j] != u:
                continue
            tokens[i], tokens[j], after[i] = whole, -1, after[j]
            if after[i] < len(tokens):
                before[after[i]] = i
                if r := rule.get((whole, tokens[after[i]])):
                    heapq.heappush(queue, (r[0], i, r[1], whole, tokens[after[i]]))
            if before[i] >= 0 and (r := rule.get((tokens[before[i]], whole))):
                heapq.heappush(queue, (r[0], before[i], r[1], tokens[before[i]], whole))
        return [t for t in tokens if t >= 0]

    def merge_side_by_side(self, words: list[bytes]) -> list[bytes]:
        """What :meth:`merge` gives for each word, packed; each step does one merge in every word."""
        lengths, filler = np.fromiter(map(len, words), np.int64, len(words)), self.size - 1
        place = np.arange(lengths.max())
        inside = place < lengths[:, None]
        tokens = np.full(inside.shape, filler)
        tokens[inside] = np.array(self.byte_ids)[np.frombuffer(b"".join(words), np.uint8)]
        done, live = np.full(inside.shape, filler), np.arange(len(words))
        ranks = self._ranks(tokens[:, :-1], tokens[:, 1:])
        while ranks.size:
            at = ranks.argmin(1)
            first = ranks[np.arange(len(live)), at]
            ended = first == NEVER
            done[live[ended], :tokens.shape[1]] = tokens[ended]
            live, tokens, ranks, at, first = (x[~ended] for x in (live, tokens, ranks, at, first))
            row, column = np.arange(len(live)), at[:, None]
            tokens = np.where(place[:tokens.shape[1] - 1] <= column, tokens[:, :-1], tokens[:, 1:])
            tokens[row, at] = self.result[first]
            ranks = np.where(place[:ranks.shape[1] - 1] < column, ranks[:, :-1], ranks[:, 1:])
            i = np.flatnonzero(at < ranks.shape[1])
            ranks[i, at[i]] = self._ranks(tokens[i, at[i]], tokens[i, at[i] + 1])
            i = np.flatnonzero(at)
            ranks[i, at[i] - 1] = self._ranks(tokens[i, at[i] - 1], tokens[i, at[i]])
        done[live, :tokens.shape[1]] = tokens
        used = done != filler
        data, ends = done[used].astype("<u4").tobytes(), (np.cumsum(used.sum(1)) * 4).tolist()
        return [data[start:end] for start, end in zip([0, *ends], ends)]

    def learn(self, words: list[str]) -> None:
        """Encode new words into the cache: guess all, verify all cuts, merge the failures."""
        raw = [w.encode() for w in words]
        flat, lengths = self.guess(raw)
        owner = np.repeat(np.arange(len(raw)), lengths)
        failed = np.zeros(len(raw), bool)
        failed[owner[~self.sound[flat]]] = True
        cut = np.flatnonzero(owner[1:] == owner[:-1])
        cut = cut[~failed[owner[cut]]]
        failed[owner[cut[~self.compatible(flat[cut], flat[cut + 1])]]] = True
        data, ends = flat.astype("<u4").tobytes(), (np.cumsum(lengths) * 4).tolist()
        self.cache |= zip(words, [data[start:end] for start, end in zip([0, *ends], ends)])
        again = sorted(np.flatnonzero(failed).tolist(), key=lambda i: len(raw[i]))
        short = sum(len(raw[i]) <= SHORT_WORD for i in again)
        for start in range(0, short, SIDE_BY_SIDE):  # words of like lengths together
            some = again[start:min(short, start + SIDE_BY_SIDE)]
            self.cache |= zip([words[i] for i in some], self.merge_side_by_side([raw[i] for i in some]))
        for i in again[short:]:
            self.cache[words[i]] = np.array(self.merge(raw[i]), "<u4").tobytes()

    def encode(self, texts: list[str | None]) -> list[bytes | None]:
        """Ids of each text as little-endian unsigned 32-bit integers.

        Most texts are looked up by the pieces between single spaces; a word never
        reaches across such a space.  A text in which white space meets a space has
        pieces that are not in the table and is cut into words instead.
        """
        marked = {i for i, text in enumerate(texts) if text and any(mark in text for mark in self.added)}
        cut = [text.split(" ") if text and i not in marked else [] for i, text in enumerate(texts)]
        if len(self.pieces) > 2 * CACHED_WORDS:
            self.pieces.clear()
        new = {p for parts in cut for p in parts[1:]} - self.pieces.keys()
        new = [p for p in new if p and not p[0].isspace() and not p[-1].isspace()]
        self.pieces |= zip(new, self._join_words([self.words.findall(" " + p) for p in new]))
        out, slow = [], []
        for i, (text, parts) in enumerate(zip(texts, cut)):
            try:
                if i in marked or parts and parts[0][-1:].isspace():
                    raise KeyError
                out.append(None if text is None else b"".join(map(self.pieces.__getitem__, parts[1:])))
            except KeyError:
                slow.append(i)
                out.append(b"")
        whole = set(slow)
        heads = self._join_words([self._parts(text or "") if i in whole else self.words.findall(parts[0]) if parts else []
                                  for i, (text, parts) in enumerate(zip(texts, cut))])
        return [None if ids is None else head + ids for head, ids in zip(heads, out)]

    def _join_words(self, texts: list[list[str]]) -> list[bytes]:
        if len(self.cache) > CACHED_WORDS:
            self.cache.clear()
        self.cache |= {t: np.array([i], "<u4").tobytes() for t, i in self.added.items()}
        self.learn(list({w for words in texts for w in words} - self.cache.keys()))
        return [b"".join(map(self.cache.__getitem__, words)) for words in texts]

    def _parts(self, text: str) -> list[str]:
        if not self.added_pattern:
            return self.words.findall(text)
        parts, at = [], 0
        for mark in self.added_pattern.finditer(text):
            parts += self.words.findall(text[at:mark.start()])
            parts.append(mark.group())
            at = mark.end()
        return parts + self.words.findall(text[at:])


@lru_cache(maxsize=2)
def _vocabulary(spec: str) -> BytePairVocabulary:
    return BytePairVocabulary(json.loads(spec))


def _slices(column: pa.Array) -> Iterator[pa.Array]:
    """Consecutive parts of a text or binary column: at most ``SLICE_BYTES`` and one value each."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    starts = [0, *(np.flatnonzero(np.diff(ends // SLICE_BYTES)) + 1).tolist(), len(column)]
    return (column.slice(start, end - start) for start, end in zip(starts, starts[1:]))


def load_vocabulary(path: str) -> str:
    """The tokenizer file's text, read once where the job starts and sent with its tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_column(text: Column, spec) -> Column:
    """Token ids of a text column, as binary little-endian unsigned 32-bit integers.

    ``spec`` is a broadcast of what :func:`load_vocabulary` returned.
    """
    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = _vocabulary(spec.value)
        for batch in batches:
            for part in _slices(batch):
                yield pa.array(vocabulary.encode(part.to_pylist()), pa.binary())
        vocabulary.forget()  # the worker may serve other jobs next

    return encode(text)


def decode_column(ids: Column, spec) -> Column:
    """The text of a column of token ids; null ids give null."""
    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token = _token_bytes(json.loads(spec.value)).__getitem__  # decoding needs no merge rules
        for batch in batches:
            for part in _slices(batch):
                yield pa.array([None if ids is None else b"".join(map(token, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")
                                for ids in part.to_pylist()], pa.string())

    return decode(ids)


def token_count(ids: Column) -> Column:
    return (F.octet_length(ids) / 4).cast("long")
