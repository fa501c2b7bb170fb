"""Alignment of two tokenizers: which of their tokens cover the same bytes of a text.

``A`` is a byte-level BPE from a ``tokenizers`` file, ``B`` a BPE model read by
``sentencepiece``.  Both cut the text, with a space before it, into tokens.  Where tokens of
both end at the same byte, a *group* ends; tokens whose bytes overlap are *linked*.

Both follow from merging the two lists of token ends.  The merge is divided into pieces of
equal work: for every ``PIECE``-th step of the merge, a binary search along a diagonal finds
how many ends of each list come before it.  The pieces then need nothing from each other and
advance side by side, one vectorised step for all of them; each emits its overlaps and counts
the groups it closes.  Groups that cross pieces are stitched by adding up these counts.

A text has no tokens if it is null or empty, or if the tokens of one side do not give back its
bytes (some models cannot write every character).  Strings of special tokens are plain text.
Texts are encoded whole; batches of ``BATCH_CHARS`` bound what a task holds besides its longest text.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.llm.subwords import _byte_letters
from emporia.llm.tables import lookup_side, stage, unused

PIECE = 256
BATCH_CHARS = 250_000
REMEMBERED = 200_000
PAIR = 1 << 32
# A table of at most this many different links, of about 60 bytes each, is broadcast.
BROADCAST_LINKS = 1_000_000
RESULT = ("struct<n_a:bigint,n_b:bigint,n_groups:bigint,n_links:bigint,groups:string,"
          "links:array<struct<link:bigint,times:int>>>")


def merge_pieces(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping tokens of two rising lists of token ends, and the group of each overlap.

    Both lists must close with the same end.  Equal ends are merged ``a`` first.
    """
    starts = np.arange(0, len(a) + len(b), piece)
    low, high = np.maximum(0, starts - len(b)), np.minimum(starts, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        first = np.zeros(len(starts), bool)
        first[open_] = a[middle[open_]] <= b[starts[open_] - middle[open_] - 1]
        low, high = np.where(first, middle + 1, low), np.where(open_ & ~first, middle, high)
    i, j = low.copy(), starts - low
    a_end, b_end = np.append(a, np.iinfo(np.int64).max), np.append(b, np.iinfo(np.int64).max)
    last = np.where(i > 0, a_end[i - 1], -1)  # end of the last token of ``a`` merged so far
    shape = (piece, len(starts))
    left, right, overlap, closed = np.empty(shape, np.int64), np.empty(shape, np.int64), np.zeros(shape, bool), np.zeros(shape, np.int64)
    for step in range(piece):
        x, y = a_end[i], b_end[j]
        left[step], right[step] = i, j
        overlap[step] = (last < y) & (i < len(a)) & (j < len(b))
        take = x <= y
        closed[step] = ~take & (y == last)
        last = np.where(take & (i < len(a)), x, last)
        i, j = np.minimum(i + take, len(a)), np.minimum(j + ~take, len(b))
    before = np.cumsum(closed, 0) - closed
    carried = np.cumsum(closed.sum(0))
    group = before + np.concatenate([[0], carried[:-1]])
    keep = overlap.T
    return left.T[keep], right.T[keep], group.T[keep]


def token_bytes(vocabulary: dict[str, int]) -> list[bytes]:
    """What each id of a byte-level vocabulary stands for."""
    letters, out = _byte_letters(), [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        out[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
    return out


class TokenizerPair:
    """Both tokenizers, and what each token covers and is called."""

    def __init__(self, a_file: str, b_file: bytes):
        self.a = tokenizers.Tokenizer.from_str(a_file)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        self.b = sentencepiece.SentencePieceProcessor(model_proto=b_file)
        self.a_bytes = token_bytes(self.a.get_vocab())
        pieces = [(i, self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in side]) for side in (self.a_bytes, self.b_bytes))
        # No token of ``A`` crosses a single space between other characters.  If no piece of ``B``
        # does, words between such spaces are encoded the same alone as in a text.
        self.by_word = all("▁" not in p.lstrip("▁") for _, p in pieces)
        self.a_words: dict[str, bytes] = {}
        self.b_words: dict[str, bytes] = {}
        # Each token's name with the sign after it, inside a list and at its end.
        self.names = [f"{i}{sign}" for side, signs in ((self.a_bytes, ",|"), (self.b_bytes, ",;")) for i in range(len(side)) for sign in signs]

    def _encode(self, texts: list[str]) -> list[tuple[bytes, bytes]]:
        """Ids of both sides as 32-bit integers; empty where one side does not give the text back."""
        spaced = [" " + text for text in texts]
        out = []
        for text, a, b in zip(spaced, self.a.encode_batch_fast(spaced, add_special_tokens=False), self.b.encode(texts, num_threads=1)):
            a, data = a.ids, text.encode()
            same = b"".join([self.a_bytes[i] for i in a]) == data == b"".join([self.b_bytes[i] for i in b])
            out.append((array("I", a).tobytes(), array("I", b).tobytes()) if same else (b"", b""))
        return out

    def encode(self, texts: list[str]) -> tuple[list[bytes], list[bytes]]:
        """Ids of each text for ``A`` and for ``B``; different words are encoded once and remembered."""
        cut = [text.split(" ") for text in texts]
        new = {w for words in cut for w in words if w not in self.a_words}
        plain = [w for w in new if self.by_word and w and not w[0].isspace() and not w[-1].isspace()]
        for word, (a, b) in zip(plain, self._encode(plain)):
            if a:
                self.a_words[word], self.b_words[word] = a, b
        other = {w for w in new if w not in self.a_words}
        whole = [k for k, words in enumerate(cut) if texts[k] and not other.isdisjoint(words)]
        slow = dict(zip(whole, self._encode([texts[k] for k in whole])))
        sides = [[slow[k][side] if k in slow else b"".join(map(known.__getitem__, words)) if texts[k] else b"" for k, words in enumerate(cut)]
                 for side, known in enumerate((self.a_words, self.b_words))]
        if len(self.a_words) > REMEMBERED:
            self.a_words, self.b_words = {}, {}
        return tuple(sides)

    def align(self, texts: list[str | None]) -> pa.Array:
        """The :data:`RESULT` struct of each text."""
        ids = self.encode([text or "" for text in texts])
        n_a, n_b = (np.array([len(i) // 4 for i in side], np.int64) for side in ids)
        a, b = (np.frombuffer(b"".join(side), np.uint32).astype(np.int64) for side in ids)
        i, j, group = merge_pieces(np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b]))
        text_of_a, numbers = np.repeat(np.arange(len(texts)), n_a), np.arange(len(texts) + 1)
        owner = text_of_a[i]
        a_group, b_group = np.empty(len(a), np.int64), np.empty(len(b), np.int64)
        a_group[i], b_group[j] = group, group
        # One number for text and link at once: links are equal within a text only.
        width = len(self.b_bytes)
        keys, times = np.unique((owner * len(self.a_bytes) + a[i]) * width + b[j], return_counts=True)
        link_owner, link = np.divmod(keys, len(self.a_bytes) * width)
        links = pa.StructArray.from_arrays([pa.array(link // width * PAIR + link % width), pa.array(times, pa.int32())], names=["link", "times"])
        offsets = pa.array(np.searchsorted(link_owner, numbers), pa.int32())
        closes = np.diff(a_group, append=-1) != 0
        n_groups = np.bincount(text_of_a[closes], minlength=len(texts))
        columns = [n_a, n_b, n_groups, np.bincount(owner, minlength=len(texts))]
        return pa.StructArray.from_arrays(
            [*(pa.array(c, pa.int64()) for c in columns), pa.array(self._groups(a, b, a_group, b_group, n_a + n_b), pa.string()),
             pa.ListArray.from_arrays(offsets, links)], names=["n_a", "n_b", "n_groups", "n_links", "groups", "links"])

    def _groups(self, a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray, lengths: np.ndarray) -> list[str]:
        """``a1,a2|b1;a3|b2,b3``: the ids of each group, ``A`` before ``B``."""
        a_count, b_count = np.bincount(a_group), np.bincount(b_group)
        names = np.empty(len(a) + len(b), np.int64)
        names[np.arange(len(a)) + (np.cumsum(b_count) - b_count)[a_group]] = 2 * a + (np.diff(a_group, append=-1) != 0)
        names[np.arange(len(b)) + np.cumsum(a_count)[b_group]] = 2 * (len(self.a_bytes) + b) + (np.diff(b_group, append=-1) != 0)
        ends = np.cumsum(lengths).tolist()
        return ["".join(map(self.names.__getitem__, names[end - n:end].tolist()))[:-1] for end, n in zip(ends, lengths.tolist())]


@lru_cache(maxsize=1)
def _pair(a_file: str, b_file: bytes) -> TokenizerPair:
    return TokenizerPair(a_file, b_file)


def _batches(texts: list[str | None]) -> Iterator[list[str | None]]:
    batch, size = [], 0
    for text in texts:
        batch.append(text)
        size += len(text or "")
        if size > BATCH_CHARS:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def align_tokens(rows: DataFrame, text: str, a_path: str, b_path: str, into: str = "aligned") -> DataFrame:
    """Add struct ``into``: numbers of tokens, groups and links, the groups, and each different link with its ``times``.

    A link is ``a * 2**32 + b`` for token ids ``a`` and ``b``.
    """
    files = rows.sparkSession.sparkContext.broadcast((Path(a_path).read_text(encoding="utf-8"), Path(b_path).read_bytes()))

    @F.arrow_udf(RESULT)
    def align(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pair = _pair(*files.value)
        for column in batches:
            yield from map(pair.align, _batches(column.to_pylist()))

    return rows.withColumn(into, align(F.col(text)))


def link_scores(aligned: DataFrame, links: str = "links") -> DataFrame:
    """Replace ``links`` by ``count_sum`` and ``n_best``, which tell how usual a row's links are.

    A link's count is the number of rows that hold it; ``count_sum`` adds it up over all
    occurrences, and ``n_best`` are the occurrences whose count is the highest of their ``A`` token.
    Counting and looking up are ordinary aggregations and joins of the stored links; rows of
    copies or a very long text only add to sums that are built where the links are read.
    """
    row = unused(aligned, "row")
    stored = stage(aligned.withColumn(row, F.monotonically_increasing_id()), "token_links")
    each = stored.select(row, F.inline(links))
    counts = each.groupBy("link").agg(F.count(F.lit(1)).alias("count"))
    counts = stage(counts, "token_link_counts")
    token = F.shiftright("link", 32)
    highest = counts.groupBy(token.alias("token")).agg(F.max("count").alias("highest"))
    known = counts.withColumn("token", token).join(highest, "token").select("link", "count", (F.col("count") == F.col("highest")).alias("best"))
    scored = each.join(lookup_side(known, counts.count(), BROADCAST_LINKS), "link").groupBy(row).agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return stored.drop(links).join(scored, row, "left").select(*[c for c in aligned.columns if c != links], zero("n_best"), zero("count_sum"))
