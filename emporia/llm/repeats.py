"""Repeated passages: every byte inside a string of ``length`` bytes that occurs twice.

Documents are packed into segments.  Each possible start of a long string is keyed by
the smallest hash of the short strings inside it, so equal strings have equal keys, and
neighbouring starts mostly share one; such a run of starts is handled as a whole.

1. Segments send the keys and hashes of their runs.  Runs that occur once and share no key
   with others are unique.  Runs that occur again are repeated from end to end.
2. Different runs with one key may still share strings.  One copy of each such run goes
   to its key's task, which puts all suffixes in order.  In suffix order, a start has an
   earlier match of at least ``length`` bytes exactly when a smaller position stands before
   or after it within the stretch that agrees on so many bytes.
3. A passage that very many documents share has a different run in nearly each of them, as
   the runs at its edges hold text of the document.  A key with more than ``CROWD`` different
   runs is crowded: its starts are matched one by one, by 128-bit hashes of their long
   strings.  These are dealt out by hash, and a segment sends each once.
4. Segments mark the bytes to remove and cut them out.

With ``keep_first`` the first copy in reading order stays and later ones go; without it
all copies go.  A segment sends each run or string once however often it holds it, so neither
many copies of a text nor a passage that most documents share fills a task.

Null texts are empty; texts shorter than ``length`` are kept whole.  Each row of the
documents gives one row, also where ids repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.llm.tables import stage

SEGMENT_BYTES = 2_000_000
GRAM = 48
SEGMENTS_PER_PART = 8
CROWD = 256
SEGMENT = pa.schema([("segment", pa.int64()), ("ids", pa.binary()), ("ends", pa.binary()), ("size", pa.int64()), ("data", pa.binary())])
LETTER = pa.schema([("part", pa.int32()), ("segment", pa.int64()), ("data", pa.binary())])
RUN = np.dtype([("key", "<u8"), ("run", "<u8"), ("again", "u1"), ("inner", "u1")])
VERDICT = np.dtype([("run", "<u8"), ("repeated", "u1"), ("first", "u1"), ("send", "u1")])
PIECE = np.dtype([("run", "<u8"), ("start", "<u4"), ("bytes", "<u4"), ("repeated", "u1")])
STRETCH = np.dtype([("run", "<u8"), ("start", "<u4"), ("starts", "<u4")])
START = np.dtype([("hash", "<u8"), ("check", "<u8"), ("start", "<u4"), ("again", "u1")])
FOUND = np.dtype([("start", "<u4"), ("first", "u1")])
VERDICTS, STRETCHES, CROWDED, STARTS = range(4)  # what a letter to a segment holds

_random = np.random.default_rng(17)
BYTE_VALUES = _random.integers(1, 2**63, 256, np.uint64)
CHECK_VALUES = _random.integers(1, 2**63, 256, np.uint64)
STEP = 0x9E3779B97F4A7C15
BACK = pow(STEP, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def squeeze(data: bytes) -> bytes:
    return pa.compress(data, "zstd", asbytes=True)


def expand(data: bytes, size: int) -> bytes:
    return pa.decompress(data, size, "zstd", asbytes=True) if size else b""


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers.get(base, ())) < n:
        _powers[base] = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, base, np.uint64)]))
    return _powers[base][:n]


def _smallest(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    done = 1
    while 2 * done <= width:
        x = np.minimum(x[:-done], x[done:])
        done *= 2
    return np.minimum(x[:len(x) - (width - done)], x[width - done:]) if done < width else x


def runs_of(raw: np.ndarray, ends: np.ndarray, length: int, inner: bool = False) -> tuple[np.ndarray, ...]:
    """First start, number of starts, key and hash of each run in a segment's bytes.

    With ``inner``, also whether the key's short string occurs twice in the run, without
    which a run can't repeat a long string within itself.
    """
    none = tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64, bool)[:5 if inner else 4])
    if len(raw) < length:
        return none
    gram = min(GRAM, length)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[raw] * _power(STEP, len(raw)))])
    back = _power(BACK, len(raw))
    grams = (sums[gram:] - sums[:-gram]) * back[:len(raw) - gram + 1]
    grams ^= grams >> np.uint64(29)
    grams *= np.uint64(STEP)
    grams ^= grams >> np.uint64(32)
    keys = _smallest(grams, length - gram + 1)
    fits = np.zeros(len(keys) + 1, np.int32)  # starts whose string ends in the same document
    begins = np.concatenate([[0], ends[:-1]])
    long = ends - begins >= length
    np.add.at(fits, begins[long], 1)
    np.add.at(fits, ends[long] - length + 1, -1)
    fits = np.cumsum(fits[:-1]) > 0
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (fits[1:] != fits[:-1])
    new[begins[long]] = True
    edges = np.flatnonzero(new)
    sizes = np.diff(np.append(edges, len(keys)))
    edges, sizes = edges[fits[edges]], sizes[fits[edges]]
    if not len(edges):
        return none
    own = (sums[edges + sizes + length - 1] - sums[edges]) * back[edges]
    out = edges, sizes, keys[edges], own ^ (sizes.astype(np.uint64) * np.uint64(BACK))
    if not inner:
        return out
    spread = sizes + length - gram
    at = np.cumsum(spread) - spread
    same = grams[np.arange(spread.sum()) + np.repeat(edges - at, spread)] == np.repeat(keys[edges], spread)
    return *out, np.add.reduceat(same, at, dtype=np.int64) > 1


def single_starts(raw: np.ndarray, starts: np.ndarray, sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every start in the given runs, the first start of an equal string, and one ``START`` per different string."""
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, START)
    at = np.cumsum(sizes) - sizes
    position = np.arange(sizes.sum()) + np.repeat(starts - at, sizes)
    back, hashes = _power(BACK, len(raw))[position], []
    for values in (BYTE_VALUES, CHECK_VALUES):
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values[raw] * _power(STEP, len(raw)))])
        own = (sums[position + length] - sums[position]) * back
        own ^= own >> np.uint64(29)
        own *= np.uint64(STEP)
        hashes.append(own ^ (own >> np.uint64(32)))
    order = np.lexsort((position, hashes[1], hashes[0]))
    position, own, check = position[order], hashes[0][order], hashes[1][order]
    head = np.flatnonzero(np.concatenate([[True], (own[1:] != own[:-1]) | (check[1:] != check[:-1])]))
    copies = np.diff(np.append(head, len(position)))
    rows = np.zeros(len(head), START)
    rows["hash"], rows["check"], rows["start"], rows["again"] = own[head], check[head], position[head], copies > 1
    return position, np.repeat(position[head], copies), rows


def _unpack(segment: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    raw = np.frombuffer(expand(segment["data"], segment["size"]), np.uint8)
    return np.frombuffer(segment["ids"], "<i8"), np.frombuffer(segment["ends"], "<i8"), raw


def _letters(part: np.ndarray | list, segment: np.ndarray | list, data: list[bytes]) -> pa.Table:
    return pa.Table.from_arrays([pa.array(part, pa.int32()), pa.array(segment, pa.int64()), pa.array(data, pa.binary())], schema=LETTER)


def _split(by: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(by, kind="stable")
    values, at = np.unique(by[order], return_index=True)
    return zip(values.tolist(), np.split(rows[order], at[1:])) if len(by) else iter(())


def pack_segments(docs: DataFrame, key: str, text: str) -> DataFrame:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, ids, texts, held = TaskContext.get().partitionId() << 33, [], [], 0

        def flush() -> pa.RecordBatch:
            data = b"".join(texts)
            ends = np.cumsum([len(t) for t in texts]).astype("<i8")
            row = [number, np.array(ids, "<i8").tobytes(), ends.tobytes(), len(data), squeeze(data)]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, SEGMENT)], schema=SEGMENT)

        for batch in batches:
            for doc, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(doc)
                texts.append((body.as_py() or "").encode())
                held += len(texts[-1])
                if held >= SEGMENT_BYTES:
                    yield flush()
                    number, ids, texts, held = number + 1, [], [], 0
        if ids:
            yield flush()

    rows = docs.select(F.col(key).cast("long"), F.col(text)).where(F.col(key).isNotNull())
    return rows.mapInArrow(pack, "segment long, ids binary, ends binary, size long, data binary")


def suffix_classes(raw: np.ndarray, length: int) -> np.ndarray:
    """The rank of each suffix by its first ``length`` bytes; suffixes that agree on them are equal."""
    padded = np.concatenate([raw, np.zeros(8, np.uint8)]).astype(np.uint64)
    for shift in (1, 2, 4):  # eight bytes as one number keep their order
        padded = (padded[:-shift] << np.uint64(8 * shift)) | padded[shift:]
    rank, done = np.unique(padded[:len(raw)], return_inverse=True)[1].astype(np.int64), 8
    while done < length:
        step = min(done, length - done)
        after = np.zeros_like(rank)
        after[:len(rank) - step] = rank[step:] + 1
        rank = np.unique(rank * (len(rank) + 1) + after, return_inverse=True)[1].astype(np.int64)
        done += step
    return rank


def matched_starts(classes: np.ndarray, position: np.ndarray, keep_first: bool) -> np.ndarray:
    """Which starts have another match, or an earlier one with ``keep_first``.

    ``classes`` are ranks in suffix order.  Within a stretch of equal rank, every start but
    the one with the smallest position has a smaller one before or after it.
    """
    order = np.lexsort((position, classes))
    ordered = classes[order]
    head = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    alone = head & np.append(head[1:], True)
    out = np.zeros(len(classes), bool)
    out[order] = ~head if keep_first else ~alone
    return out


def remove_repeats(docs: DataFrame, length: int = 200, keep_first: bool = True, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its size, the removed spans (byte offsets) and the bytes kept."""
    if length < 8:
        raise ValueError("length must be at least 8 bytes")
    segments = stage(pack_segments(docs, key, text), "repeats")
    parts = segments.count() // SEGMENTS_PER_PART + 1

    def announce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment in batch.to_pylist():
                _, ends, raw = _unpack(segment)
                _, _, keys, own, inner = runs_of(raw, ends, length, inner=True)
                pairs = np.stack([keys, own], 1).view([("key", "<u8"), ("run", "<u8")]).ravel() if len(keys) else np.zeros(0, [("key", "<u8"), ("run", "<u8")])
                order = np.lexsort((own, keys))
                pairs, inner = pairs[order], inner[order]
                head = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]])) if len(pairs) else np.zeros(0, np.int64)
                rows = np.zeros(len(head), RUN)
                rows["key"], rows["run"] = pairs["key"][head], pairs["run"][head]
                rows["again"] = np.diff(np.append(head, len(pairs))) > 1
                rows["inner"] = inner[head]
                if len(rows):  # more runs than make a key crowded say nothing new
                    first = np.flatnonzero(np.concatenate([[True], rows["key"][1:] != rows["key"][:-1]]))
                    rows = rows[np.arange(len(rows)) - np.repeat(first, np.diff(np.append(first, len(rows)))) <= CROWD]
                sent = [(p, r.tobytes()) for p, r in _split((rows["key"] % np.uint64(parts)).astype(np.int32), rows)]
                yield from _letters([p for p, _ in sent], [segment["segment"]] * len(sent), [d for _, d in sent]).to_batches()

    def compare(letters: pa.Table) -> pa.Table:
        """Tell each segment which of its runs are repeated, who sends one for closer comparison, and which keys are crowded."""
        data, segments_ = letters["data"].to_pylist(), letters["segment"].to_numpy()
        rows = np.frombuffer(b"".join(data), RUN)
        sender = np.repeat(segments_, [len(d) // RUN.itemsize for d in data])
        order = np.lexsort((sender, rows["run"], rows["key"]))
        rows, sender = rows[order], sender[order]
        new_key = np.concatenate([[True], rows["key"][1:] != rows["key"][:-1]])
        new_run = new_key | np.concatenate([[True], rows["run"][1:] != rows["run"][:-1]])
        run, of_key = np.cumsum(new_run) - 1, np.cumsum(new_key) - 1
        different = np.bincount(of_key[new_run])[of_key]
        many, crowded = (different > 1) | (rows["inner"] > 0), different > CROWD
        verdict = np.zeros(len(rows), VERDICT)
        verdict["run"], verdict["first"] = rows["run"], new_run
        verdict["repeated"] = (np.bincount(run) + np.maximum.reduceat(rows["again"], np.flatnonzero(new_run)) > 1)[run]
        verdict["send"] = many & new_run
        told = ((verdict["repeated"] > 0) | many) & ~crowded
        sent = [(VERDICTS, s, v.tobytes()) for s, v in _split(sender[told], verdict[told])]
        sent += [(CROWDED, s, np.unique(k).tobytes()) for s, k in _split(sender[crowded], rows["key"][crowded])]
        return _letters(*map(list, zip(*sent))) if sent else _letters([], [], [])

    def told_to(letters: pa.Table, kind: int, dtype: np.dtype | str) -> np.ndarray:
        data = [d for p, d in zip(letters["part"].to_pylist(), letters["data"].to_pylist()) if p == kind]
        return np.frombuffer(b"".join(data), dtype)

    def verdicts_for(letters: pa.Table, kind: int, dtype: np.dtype) -> np.ndarray:
        rows = told_to(letters, kind, dtype)
        return rows[np.argsort(rows["run"], kind="stable")]

    def look_up(rows: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(rows):
            return np.zeros(len(own), np.int64), np.zeros(len(own), bool)
        at = np.minimum(np.searchsorted(rows["run"], own), len(rows) - 1)
        return at, rows["run"][at] == own

    def first_here(own: np.ndarray) -> np.ndarray:
        out = np.zeros(len(own), bool)
        out[np.unique(own, return_index=True)[1]] = True
        return out

    def send(segment: pa.Table, letters: pa.Table) -> pa.Table:
        """One copy of each run that shares its key with other runs; of crowded keys, the hashes of single starts."""
        sent = []
        for row in segment.to_pylist():
            _, ends, raw = _unpack(row)
            starts, sizes, keys, own = runs_of(raw, ends, length)
            rows = verdicts_for(letters, VERDICTS, VERDICT)
            at, known = look_up(rows, own)
            picked = np.flatnonzero(known & first_here(own))
            picked = picked[rows["send"][at[picked]] > 0] if len(rows) else picked
            for part, some in _split((keys[picked] % np.uint64(parts)).astype(np.int32), picked):
                pieces = np.zeros(len(some), PIECE)
                pieces["run"], pieces["start"], pieces["bytes"] = own[some], starts[some], sizes[some] + length - 1
                pieces["repeated"] = rows["repeated"][at[some]]
                body = b"".join(raw[s:s + n].tobytes() for s, n in zip(starts[some].tolist(), pieces["bytes"].tolist()))
                head = np.array([len(some), len(body)], "<i8").tobytes()
                sent.append((part, row["segment"], head + pieces.tobytes() + squeeze(body)))
            crowded = np.isin(keys, told_to(letters, CROWDED, "<u8"))
            _, _, single = single_starts(raw, starts[crowded], sizes[crowded], length)
            for part, some in _split((single["hash"] % np.uint64(parts)).astype(np.int32), single):
                sent.append((parts + part, row["segment"], some.tobytes()))
        return _letters(*map(list, zip(*sent))) if sent else _letters([], [], [])

    def match_single(letters: pa.Table) -> pa.Table:
        """Report the strings of crowded keys that occur again, and to whom the first belongs."""
        data = letters["data"].to_pylist()
        rows = np.frombuffer(b"".join(data), START)
        sender = np.repeat(letters["segment"].to_numpy(), [len(d) // START.itemsize for d in data])
        order = np.lexsort((sender, rows["check"], rows["hash"]))
        rows, sender = rows[order], sender[order]
        first = np.concatenate([[True], (rows["hash"][1:] != rows["hash"][:-1]) | (rows["check"][1:] != rows["check"][:-1])])
        alone = first & np.append(first[1:], True)
        told = (rows["again"] > 0) | ~(first if keep_first else alone)
        found = np.zeros(len(rows), FOUND)
        found["start"], found["first"] = rows["start"], first
        sent = list(_split(sender[told], found[told]))
        return _letters([STARTS] * len(sent), [s for s, _ in sent], [f.tobytes() for _, f in sent])

    def match(letters: pa.Table) -> pa.Table:
        """Put the suffixes of all runs sent here in order and report the starts that match."""
        if letters["part"][0].as_py() >= parts:
            return match_single(letters)
        order = np.argsort(letters["segment"].to_numpy(), kind="stable")
        data, sender = letters["data"].to_pylist(), letters["segment"].to_numpy()[order]
        pieces, bodies = [], []
        for i in order.tolist():
            n, size = np.frombuffer(data[i], "<i8", 2).tolist()
            pieces.append(np.frombuffer(data[i], PIECE, n, 16))
            bodies.append(expand(data[i][16 + n * PIECE.itemsize:], size))
        of = np.repeat(sender, [len(p) for p in pieces])
        pieces = np.concatenate(pieces)
        begins = np.cumsum(pieces["bytes"], dtype=np.int64) - pieces["bytes"]
        classes = suffix_classes(np.frombuffer(b"".join(bodies), np.uint8), length)
        count = pieces["bytes"].astype(np.int64) - length + 1
        piece = np.repeat(np.arange(len(pieces)), count)
        offset = np.arange(len(piece)) - np.repeat(np.cumsum(count) - count, count)
        position = begins[piece] + offset  # pieces stand in reading order
        found = matched_starts(classes[position], position, keep_first)
        if not keep_first:
            found &= pieces["repeated"][piece] == 0  # those are known to go whole
        edge = found & ~np.concatenate([[False], found[:-1] & (piece[1:] == piece[:-1])])
        head = np.flatnonzero(edge)
        stretches = np.zeros(len(head), STRETCH)
        stretches["run"], stretches["start"] = pieces["run"][piece[head]], offset[head]
        stretches["starts"] = np.add.reduceat(found, head) if len(head) else 0
        sent = list(_split(of[piece[head]], stretches))
        return _letters([STRETCHES] * len(sent), [s for s, _ in sent], [v.tobytes() for _, v in sent])

    def cut(segment: pa.Table, letters: pa.Table) -> pa.Table:
        out = {"doc_id": [], "n_bytes": [], "removed": [], "kept": []}
        for row in segment.to_pylist():
            ids, ends, raw = _unpack(row)
            starts, sizes, keys, own = runs_of(raw, ends, length)
            rows = verdicts_for(letters, VERDICTS, VERDICT)
            at, known = look_up(rows, own)
            first = first_here(own)
            whole = known & (rows["repeated"][at] > 0) if len(rows) else known
            if keep_first and len(rows):
                whole &= ~(first & (rows["first"][at] > 0))
            marks = np.zeros(len(raw) + 1, np.int32)
            np.add.at(marks, starts[whole], 1)
            np.add.at(marks, starts[whole] + sizes[whole] + length - 1, -1)
            stretches = verdicts_for(letters, STRETCHES, STRETCH)
            here = np.flatnonzero(first)
            here = here[np.argsort(own[here])]
            if len(stretches):
                begin = starts[here[np.searchsorted(own[here], stretches["run"])]] + stretches["start"]
                np.add.at(marks, begin, 1)
                np.add.at(marks, begin + stretches["starts"] + length - 1, -1)
            found = np.sort(told_to(letters, STARTS, FOUND), order="start")
            if len(found):
                crowded = np.isin(keys, told_to(letters, CROWDED, "<u8"))
                position, origin, _ = single_starts(raw, starts[crowded], sizes[crowded], length)
                at = np.minimum(np.searchsorted(found["start"], origin), len(found) - 1)
                again = found["start"][at] == origin
                if keep_first:
                    again &= (position != origin) | (found["first"][at] == 0)
                np.add.at(marks, position[again], 1)
                np.add.at(marks, position[again] + length, -1)
            gone = np.cumsum(marks[:-1]) > 0
            for doc, begin, end in zip(ids.tolist(), [0, *ends[:-1].tolist()], ends.tolist()):
                mine = gone[begin:end]
                out["doc_id"].append(doc)
                out["n_bytes"].append(end - begin)
                if not mine.any():
                    out["removed"].append([])
                    out["kept"].append(raw[begin:end].tobytes())
                    continue
                edges = np.flatnonzero(np.diff(np.concatenate([[0], mine, [0]]).astype(np.int8)))
                out["removed"].append([{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()])
                out["kept"].append(raw[begin:end][~mine].tobytes())
        return pa.Table.from_pydict(out, schema=pa.schema([
            ("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("kept", pa.binary())]))

    letter = "part int, segment long, data binary"
    verdicts = stage(segments.mapInArrow(announce, letter).groupBy("part").applyInArrow(compare, letter), "repeats")
    pieces = segments.groupBy("segment").cogroup(verdicts.groupBy("segment")).applyInArrow(send, letter)
    answers = verdicts.unionAll(pieces.groupBy("part").applyInArrow(match, letter))
    return segments.groupBy("segment").cogroup(answers.groupBy("segment")).applyInArrow(
        cut, "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")
