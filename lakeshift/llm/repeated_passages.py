"""Passages of a minimum length that an earlier document holds as well, and texts without them.

Every stretch of ``reach`` bytes has an anchor, its ``SEED`` bytes of least hash, so equal
stretches have equal anchors. A piece is what the neighbouring stretches with one anchor
span. Pieces that equal one of an earlier document are settled by their hashes. Where one
anchor has unlike pieces, these may still share a stretch. Those alike on one side of it are indexed: a run-length
Burrows-Wheeler transform, with the suffixes sampled at both ends of each run and the first
document of every stretch, streams the pieces backwards and gives the longest match at each
byte. A match of ``reach`` bytes first held by an earlier document is marked.

Bytes common to very many texts make no anchors unless a stretch has no others. What
borders on a very common passage therefore doesn't gather around it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.workspace import read_table

SEED = 16
#: Bytes of text whose anchors are sought together, unless a single text is longer.
BYTES_EACH = 1 << 22
#: Groups of anchors that are dealt out together hold about as many.
GROUP = 1_000_000
#: Bytes of pieces in one index, about.
INDEXED = 1 << 19
#: Cells in which the corpus's seeds are counted, and how many times their mean is very common.
CELLS, COMMON = 1 << 20, 8
_VALUE = np.random.default_rng(9).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_U = np.uint64


def _powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.append(_U(1), np.full(n, base, np.uint64)))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _U(32))) * _U(0xD6E8FEB86659FD93)
    return x ^ (x >> _U(29))


class _Hashes:
    """Hashes of any stretches of ``data``, from those of its prefixes."""

    def __init__(self, data: np.ndarray):
        self.powers = _powers(pow(_BASE, -1, 1 << 64), len(data))
        self.sums = np.append(_U(0), np.cumsum(_VALUE[data] * _powers(_BASE, len(data))[:-1]))

    def seeds(self, size: int = SEED) -> np.ndarray:
        return _mixed((self.sums[size:] - self.sums[:-size]) * self.powers[:len(self.sums) - size])

    def of(self, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[ends] - self.sums[begins]) * self.powers[begins] + (ends - begins).astype(np.uint64))


def _some_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Some rows at a time with the bytes of their second column and each one's bounds there."""
    for batch in batches:
        sizes = np.array([len(x) if x else 0 for x in (v.as_buffer() for v in batch.column(1).cast(pa.binary()))])
        lo = 0
        while lo < batch.num_rows:
            n = max(1, int(np.searchsorted(np.cumsum(sizes[lo:]), BYTES_EACH, "right")))
            part = batch.slice(lo, n)
            joined = b"".join(x or b"" for x in part.column(1).cast(pa.binary()).to_pylist())
            yield part, np.frombuffer(joined, np.uint8), np.append(0, np.cumsum(sizes[lo:lo + n]))
            lo += n


def _pieces(data: np.ndarray, bounds: np.ndarray, reach: int, common: np.ndarray) -> tuple[np.ndarray, ...]:
    """The anchor, hash, text number, begin in the text and size of every piece of a text.

    The last two bytes of the hash stand for the bytes before and behind the anchor, half of
    those that a stretch has beside it, or are 0 where the piece has fewer.
    """
    if len(data) < reach:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64))
    hashes = _Hashes(data)
    seeds = hashes.seeds()
    places = 1 << max(1, int(len(data)).bit_length())
    order = (seeds >> _U(1)) & ~_U(places - 1)
    order |= common[(seeds % _U(CELLS)).astype(np.int64)].astype(np.uint64) << _U(63)
    least = order | np.arange(len(seeds), dtype=np.uint64)
    width, spans = reach - SEED + 1, 1
    while spans * 2 <= width:
        least, spans = np.minimum(least[:-spans], least[spans:]), spans * 2
    if spans < width:
        least = np.minimum(least[:spans - width], least[width - spans:])
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:len(least)]
    begin = np.flatnonzero(np.arange(len(least)) + reach <= bounds[1:][text])
    anchor = (least[begin] & _U(places - 1)).astype(np.int64)
    opens = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (np.diff(begin) > 1))[:len(begin)])
    last = np.append(opens[1:], len(begin))[:len(opens)] - 1
    first, end, of = begin[opens], begin[last] + reach, text[begin[opens]]
    at, half = anchor[opens], (reach - SEED + 1) // 2
    before, behind = np.maximum(at - half, first), np.minimum(at + SEED + half, end)
    sides = [np.where(whole, hashes.of(*side) % _U(255) + _U(1), _U(0)) for side, whole in (
        ((before, at), before == at - half), ((at, behind), behind == at + SEED + half))]
    hashed = (hashes.of(first, end) & ~_U(0xFFFF)) | (sides[0] << _U(8)) | sides[1]
    return seeds[at], hashed, of, first - bounds[of], end - first


def _common_seeds(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Which cells hold very common seeds, and the number of all seeds.

    What is common in the corpus is common in some task, so tasks name only such cells. How
    rows are dealt to tasks may change the anchors, never a result.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(CELLS, np.int64)
        for _, data, _ in _some_texts(batches):
            if len(data) >= SEED:
                counts += np.bincount((_Hashes(data).seeds() % _U(CELLS)).astype(np.int64), minlength=CELLS)
        total = int(counts.sum())
        cells = np.flatnonzero(counts > COMMON * total / CELLS + 1000)
        yield pa.RecordBatch.from_arrays([pa.array([-1, *cells], pa.int32()), pa.array([total, *counts[cells]], pa.int64())], ["cell", "n"])

    counts = {r["cell"]: r["n"] for r in texts.mapInArrow(count, "cell int, n long").groupBy("cell").agg(
        F.sum("n").alias("n")).collect()}
    total = counts.pop(-1, 0)
    common = np.zeros(CELLS, bool)
    common[[cell for cell, n in counts.items() if n > COMMON * total / CELLS]] = True
    return common, total


class RunLengthIndex:
    """Longest matches in ``pieces`` of text, and the first document that holds a match of ``reach`` bytes."""

    def __init__(self, pieces: list[bytes], documents: np.ndarray, reach: int):
        self.reach = reach
        sizes = np.array([len(p) for p in pieces]) + 1
        # Bytes are 1 to 256; each piece ends with a 0.
        self.text = np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8).astype(np.int64) + 1
        ends = np.cumsum(sizes) - 1
        self.text[ends] = 0
        suffixes, stretch = self._sort(ends, sizes)
        self._label(suffixes, stretch, np.repeat(ends, sizes), np.repeat(documents, sizes))

        before = self.text[suffixes - 1]
        self.starts = np.flatnonzero(np.append(True, before[1:] != before[:-1]))
        self.symbols = before[self.starts]
        stops = np.append(self.starts[1:], len(before)) - 1
        self.samples = suffixes[self.starts], suffixes[stops]
        self.stops = stops
        # Rows of a symbol follow those of all smaller ones, in the order of the runs.
        by_symbol = np.argsort(self.symbols, kind="stable")
        lengths = (stops - self.starts + 1)[by_symbol]
        self.target = np.empty(len(stops), np.int64)
        self.target[by_symbol] = np.cumsum(lengths) - lengths
        self.by_symbol, self.keys = by_symbol, self.symbols[by_symbol] * len(stops) + by_symbol

    def _sort(self, ends: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All suffixes in order, and a number for each place's next 28 symbols. Ends of pieces go by their place."""
        n, stop = len(self.text), np.repeat(ends, sizes)
        place = np.arange(n)
        padded = np.append(self.text, np.zeros(7, np.int64))
        key = np.zeros(n, np.int64)
        for k in range(7):
            key = (key << 9) | np.where(place + k <= stop, padded[k:k + n], 0)
        key += len(ends)
        key[ends] = np.arange(len(ends))
        width, stretch = 7, None
        while True:
            order = np.argsort(key)
            rank = np.empty(n, np.int64)
            rank[order] = np.cumsum(np.append(False, key[order][1:] != key[order][:-1]))
            stretch = rank if width == 28 or stretch is None and rank[order[-1]] == n - 1 else stretch
            if rank[order[-1]] == n - 1:
                return order, stretch
            key = rank * n + rank[np.minimum(place + width, stop)]
            width *= 2

    def _label(self, suffixes: np.ndarray, stretch: np.ndarray, stop: np.ndarray, documents: np.ndarray) -> None:
        """Keep the first document of every stretch, by runs of places in the text that have the same."""
        whole = suffixes[suffixes + self.reach <= stop[suffixes]]
        first = np.full(len(self.text), np.iinfo(np.int64).max)
        if len(whole):
            x, y = stretch[whole], stretch[whole + self.reach - 28]
            groups = np.flatnonzero(np.append(True, (x[1:] != x[:-1]) | (y[1:] != y[:-1])))
            first[whole] = np.repeat(np.minimum.reduceat(documents[whole], groups), np.diff(np.append(groups, len(whole))))
        self.first_starts = np.flatnonzero(np.append(True, first[1:] != first[:-1]))
        self.firsts = first[self.first_starts]

    def _shared(self, x: np.ndarray, y: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many symbols from ``x`` and ``y`` on are equal, up to ``most`` or the end of a piece."""
        shared, live = np.zeros(len(x), np.int64), np.flatnonzero(most)
        while len(live):
            i, j = x[live] + shared[live], y[live] + shared[live]
            live = live[(self.text[i] == self.text[j]) & (self.text[i] > 0)]
            shared[live] += 1
            live = live[shared[live] < most[live]]
        return shared

    def first_documents(self, patterns: list[bytes]) -> list[np.ndarray]:
        """For each pattern and byte the first document with the ``reach`` bytes from there on, or the largest number.

        Patterns are read backwards. While the byte before a match goes on with it, the match
        grows. Otherwise the nearest runs of that byte, above and below, offer their samples,
        and the one that has more in common with the match goes on.
        """
        sizes = np.array([len(p) for p in patterns])
        longest = int(sizes.max(initial=0))
        symbols = np.zeros((len(patterns), longest), np.int64)
        symbols[np.arange(longest) >= longest - sizes[:, None]] = np.frombuffer(b"".join(patterns), np.uint8).astype(np.int64) + 1
        found = np.full(symbols.shape, np.iinfo(np.int64).max)
        row, at, length = (np.zeros(len(patterns), np.int64) for _ in range(3))
        at[:] = self.samples[0][0]
        for k in range(longest - 1, -1, -1):
            live = np.flatnonzero(symbols[:, k])
            symbol, run = symbols[live, k], np.searchsorted(self.starts, row[live], "right") - 1
            jump = np.flatnonzero(self.symbols[run] != symbol)
            if len(jump):
                who, want = live[jump], symbol[jump]
                below = np.searchsorted(self.keys, want * len(self.stops) + run[jump])
                best = np.full(len(who), -1)
                place, target, to = at[who], row[who], run[jump]
                for side, near in ((1, below - 1), (0, below)):
                    near = np.clip(near, 0, len(self.keys) - 1)
                    other = self.by_symbol[near]
                    sample = self.samples[side][other]
                    shared = np.where(self.symbols[other] == want, self._shared(sample, at[who], np.minimum(length[who], self.reach)), -1)
                    better = shared > best
                    best = np.where(better, shared, best)
                    place, to = np.where(better, sample, place), np.where(better, other, to)
                    target = np.where(better, (self.stops if side else self.starts)[other], target)
                at[who], row[who], run[jump] = place, target, to
                length[who] = best
            known = length[live] >= 0
            row[live] = np.where(known, self.target[run] + row[live] - self.starts[run], row[live])
            at[live] = np.where(known, at[live] - 1, at[live])
            length[live] += 1
            long = live[length[live] >= self.reach]
            found[long, k] = self.firsts[np.searchsorted(self.first_starts, at[long], "right") - 1]
        shift = longest - sizes
        return [found[i, shift[i]:] for i in range(len(patterns))]


#: What is known of a piece, next to its text: the document's id and the hash of its text, and its place there.
PIECE = {"anchor": np.uint32, "hash": np.uint64, "doc_id": np.int64, "text_key": np.uint32, "begin": np.int32, "size": np.int32}
_PACKED = "group int, " + ", ".join(f"{name} binary" for name in PIECE)
#: Where a piece to be removed or indexed is; only the latter have an anchor.
PLACE = {"doc_id": np.int64, "text_key": np.uint32, "begin": np.int32, "size": np.int32, "anchor": np.int64}
_PLACES = "bucket int, open boolean, " + ", ".join(f"{name} binary" for name in PLACE)


def _pack(values: np.ndarray) -> bytes:
    """All first bytes, then all second ones and so on, which compresses well."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unpack(table: pa.Table, kinds: dict[str, type]) -> dict[str, np.ndarray]:
    def values(name: str, kind: type) -> np.ndarray:
        size = np.dtype(kind).itemsize
        some = [np.frombuffer(packed, np.uint8).reshape(size, -1).T for packed in table.column(name).to_pylist()]
        return np.ascontiguousarray(np.concatenate([np.zeros((0, size), np.uint8), *some])).view(kind).reshape(-1)

    return {name: values(name, kind) for name, kind in kinds.items()}


def _by_group(pieces: dict[str, np.ndarray], group: np.ndarray) -> Iterator[tuple[int, dict[str, np.ndarray], np.ndarray]]:
    order = np.argsort(group, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(group[order])) + 1) if len(order) else []:
        yield int(group[part[0]]), {name: values[part] for name, values in pieces.items()}, part


def merge_spans(begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of spans as spans that neither overlap nor touch."""
    order = np.argsort(begins, kind="stable")
    begins, reached = begins[order], np.maximum.accumulate(ends[order])
    opens = np.append(True, begins[1:] > reached[:-1])[:len(begins)]
    return begins[opens], reached[np.append(opens[1:], True)[:len(begins)]]


def _numbered(places: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The number of each place's text, and for each text one of its places."""
    order = np.lexsort((places["text_key"], places["doc_id"]))
    heads = np.append(True, (np.diff(places["doc_id"][order]) != 0) | (np.diff(places["text_key"][order]) != 0))[:len(order)]
    number = np.empty(len(order), np.int64)
    number[order] = np.cumsum(heads) - 1
    return number, order[heads]


def _merged(places: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """The bytes that ``places`` cover, as places that neither overlap nor touch."""
    number, some = _numbered(places)
    begins = (number << 32) + places["begin"]  # texts lie far apart
    begins, ends = merge_spans(begins, begins + places["size"])
    of = some[begins >> 32]
    return {"doc_id": places["doc_id"][of], "text_key": places["text_key"][of],
            "begin": (begins & 0xFFFFFFFF).astype(np.int32), "size": (ends - begins).astype(np.int32)}


def _by_bucket(places: dict[str, np.ndarray], buckets: int) -> list[dict]:
    """``places`` in one row for each bucket of texts, rather than for each text."""
    bucket = (_mixed(places["doc_id"].astype(np.uint64)) % _U(buckets)).astype(np.int64)
    return [{"bucket": number, "open": "anchor" in some, "anchor": b""} | {n: _pack(v) for n, v in some.items()}
            for number, some, _ in _by_group(places, bucket)]


def _place_table(rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, pa.schema(
        [("bucket", pa.int32()), ("open", pa.bool_()), *((name, pa.binary()) for name in PLACE)]))


def _by_text(places: DataFrame) -> DataFrame:
    """One row for each text, with its places as lists."""
    def gather(table: pa.Table) -> pa.Table:
        held = _unpack(table, PLACE)
        anchored = len(held["anchor"]) > 0
        held = held if anchored else _merged(held)
        number, some = _numbered(held)
        order = np.lexsort((held["begin"], number))
        offsets = pa.array(np.append(0, np.cumsum(np.bincount(number))), pa.int32())
        begins, ends = (pa.ListArray.from_arrays(offsets, pa.array(v[order], pa.int32()))
                        for v in (held["begin"], held["begin"] + held["size"]))
        anchors = pa.ListArray.from_arrays(offsets, pa.array(held["anchor"][order])) if anchored else pa.nulls(
            len(some), pa.list_(pa.int64()))
        return pa.table({"doc_id": held["doc_id"][some], "text_key": held["text_key"][some].astype(np.int64),
                         "begins": begins, "ends": ends, "anchors": anchors})

    return places.groupBy("bucket").applyInArrow(
        gather, "doc_id long, text_key long, begins array<int>, ends array<int>, anchors array<long>")


def _deal(texts: DataFrame, reach: int, common: np.ndarray, groups: int) -> DataFrame:
    """All pieces by groups of anchors. Those that some text before them in the task also has are marked by no hash."""
    shared = texts.sparkSession.sparkContext.broadcast(common)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, bounds in _some_texts(batches):
            anchor, hashed, text, begin, size = _pieces(data, bounds, reach, shared.value)
            ids, keys = (part.column(k).to_numpy()[text] for k in (0, 2))
            order = np.lexsort((ids, hashed, anchor))
            heads = np.append(True, (np.diff(hashed[order]) != 0) | (np.diff(anchor[order]) != 0))[:len(order)]
            first = np.empty(len(order), np.int64)
            first[order] = ids[order][heads][np.cumsum(heads) - 1]
            group = (anchor % _U(groups)).astype(np.int64)
            every = {"anchor": (anchor >> _U(32)).astype(np.uint32), "hash": hashed, "doc_id": ids, "text_key": keys.astype(np.uint32),
                     "begin": begin.astype(np.int32), "size": size.astype(np.int32)}
            settled = ids > first
            rows = []
            for known in (False, True):
                kept = settled == known
                for number, some, _ in _by_group({n: v[kept] for n, v in every.items()}, group[kept]):
                    packed = {n: _pack(v) for n, v in some.items()}
                    rows.append({"group": number, **packed} | ({"hash": b"", "anchor": b""} if known else {}))
            yield pa.RecordBatch.from_pylist(rows, pa.schema(
                [("group", pa.int32()), *((name, pa.binary()) for name in PIECE)]))

    return texts.mapInArrow(deal, _PACKED)


def _shares_side(pieces: dict[str, np.ndarray], shift: np.uint64) -> np.ndarray:
    """Which pieces have an anchor, and a hash of the bytes on one side of it, in common with an unlike piece."""
    side = (pieces["hash"] >> shift) & _U(0xFF)
    key = (pieces["anchor"].astype(np.uint64) << _U(8)) | side
    order = np.lexsort((pieces["hash"], key))
    heads = np.flatnonzero(np.append(True, np.diff(key[order]) != 0)[:len(order)])
    last = np.append(heads[1:], len(order))[:len(heads)] - 1
    unlike = pieces["hash"][order[heads]] != pieces["hash"][order[last]]
    shares = np.zeros(len(order), bool)
    shares[order] = np.repeat(unlike, last - heads + 1)
    return shares & (side > 0)


def _settle(buckets: int):
    """Find a group's pieces that an earlier document has and, with their anchors, those to be indexed."""
    def settle(table: pa.Table) -> pa.Table:
        whole = np.array([len(h) > 0 for h in table.column("hash").to_pylist()])
        known, new = (_unpack(table.filter(pa.array(some)), PIECE) for some in (~whole, whole))
        order = np.lexsort((new["doc_id"], new["hash"], new["anchor"]))
        new = {name: values[order] for name, values in new.items()}
        anchors = np.append(True, np.diff(new["anchor"]) != 0)[:len(order)]
        hashes = anchors | np.append(True, np.diff(new["hash"]) != 0)[:len(order)]
        settled = new["doc_id"] > new["doc_id"][hashes][np.cumsum(hashes) - 1]
        open_ = ~settled & (_shares_side(new, _U(8)) | _shares_side(new, _U(0)))
        names = ("doc_id", "text_key", "begin", "size")
        gone = {n: np.append(known[n], new[n][settled]) for n in names}
        left = {n: new[n][open_] for n in names}
        left["anchor"] = (new["anchor"][open_].astype(np.int64) << 31) | table.column("group")[0].as_py()
        return _place_table(_by_bucket(gone, buckets) + _by_bucket(left, buckets))

    return settle


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The open pieces of each text with their bytes, by group."""
    for batch in batches:
        rows: dict[int, list] = {}
        for doc_id, text_key, text, begins, ends, anchors in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            data = text.encode()
            for begin, end, anchor in zip(begins, ends, anchors, strict=True):
                rows.setdefault(anchor & 0x7FFFFFFF, []).append((anchor >> 31, doc_id, text_key, begin, data[begin:end]))
        columns = [list(zip(*some, strict=True)) for some in rows.values()]
        yield pa.RecordBatch.from_pydict(
            {"group": list(rows)} | {name: [c[k] for c in columns] for k, name in enumerate(
                ("anchor", "doc_id", "text_key", "begin", "piece"))},
            pa.schema([("group", pa.int32()), *((n, pa.list_(pa.int64())) for n in ("anchor", "doc_id", "text_key", "begin")),
                       ("piece", pa.list_(pa.binary()))]))


def _worth_indexing(pieces: list[bytes], doc_id: np.ndarray, reach: int) -> np.ndarray:
    """Which pieces share half of what is sought, and an anchor's part, with another document.

    A stretch of ``reach`` bytes around an anchor has at least half of the others on one side of it.
    """
    size = (reach + SEED) // 2
    sizes = np.array([len(p) for p in pieces])
    ends = np.cumsum(sizes)
    seeds = _Hashes(np.frombuffer(b"".join(pieces), np.uint8)).seeds(size)
    piece = np.repeat(np.arange(len(pieces)), sizes)[:len(seeds)]
    inside = np.flatnonzero(np.arange(len(seeds)) + size <= ends[piece])
    order = inside[np.argsort(seeds[inside])]
    heads = np.flatnonzero(np.append(True, np.diff(seeds[order]) != 0))
    documents = doc_id[piece[order]]
    shared = np.minimum.reduceat(documents, heads) < np.maximum.reduceat(documents, heads)
    worth = np.zeros(len(pieces), bool)
    worth[piece[order[np.repeat(shared, np.diff(np.append(heads, len(order))))]]] = True
    return worth


def _match(reach: int, buckets: int):
    """Index a group's open pieces, some anchors at a time, and mark what an earlier document holds."""
    def match(table: pa.Table) -> pa.Table:
        anchor, doc_id, text_key, begin = (
            table.column(n).combine_chunks().flatten().to_numpy() for n in ("anchor", "doc_id", "text_key", "begin"))
        pieces = [piece for some in table.column("piece").to_pylist() for piece in some]
        worth = _worth_indexing(pieces, doc_id, reach)
        order = np.argsort(anchor, kind="stable")
        order = order[worth[order]]
        filled = np.cumsum([len(pieces[k]) for k in order]) // INDEXED
        heads = np.append(True, np.diff(anchor[order]) != 0)[:len(order)]
        block = filled[heads][np.cumsum(heads) - 1]
        out = []
        for part in np.split(order, np.flatnonzero(np.diff(block)) + 1) if len(order) else []:
            some = [pieces[k] for k in part]
            firsts = RunLengthIndex(some, doc_id[part], reach).first_documents(some)
            owner = np.repeat(part, [len(f) for f in firsts])
            place = np.concatenate([begin[k] + np.arange(len(f)) for k, f in zip(part, firsts, strict=True)])
            marked = np.concatenate(firsts) < doc_id[owner]
            owner, place = owner[marked], place[marked]
            out.append(_merged({"doc_id": doc_id[owner], "text_key": text_key[owner].astype(np.uint32), "begin": place,
                                "size": np.full(len(place), reach)}))
        found = {name: np.concatenate([some[name] for some in out]) for name in out[0]} if out else None
        return _place_table(_by_bucket(found, buckets) if found else [])

    return match


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        begins, ends, kept = [], [], []
        for text, some, others in zip(*(batch.column(k).to_pylist() for k in (1, 2, 3)), strict=True):
            data = (text or "").encode()
            b, e = merge_spans(np.array(some or [], np.int64), np.array(others or [], np.int64))
            begins.append(b)
            ends.append(e)
            kept.append(b"".join(data[x:y] for x, y in zip([0, *e], [*b, len(data)], strict=True)))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([len(t or b"") for t in batch.column(1).cast(pa.binary()).to_pylist()], pa.int64()),
             pa.array(begins, pa.list_(pa.int64())), pa.array(ends, pa.list_(pa.int64())), pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "begins", "ends", "kept"])


def remove_repeats(docs: DataFrame, *, reach: int = 50) -> DataFrame:
    """``doc_id``, ``n_bytes``, the spans removed (``begins``, ``ends``) and the bytes ``kept`` of every row.

    ``doc_id`` is a bigint. Removed is every byte covered by ``reach`` (28 or more) bytes that also start in a text
    with a smaller ``doc_id``. Texts are UTF-8 bytes; what is kept of them may begin or end
    within a character. A NULL text is an empty one. Rows that share a ``doc_id`` remove
    nothing from each other. A row without one stays whole and removes nothing. Other columns
    are ignored. An empty table gives none.
    """
    rows = docs.select("doc_id", "text", F.crc32("text").alias("text_key"))
    texts = rows.where("doc_id IS NOT NULL AND text IS NOT NULL")
    common, seeds = _common_seeds(texts)
    groups = seeds // (GROUP * 16) + 1
    found = _deal(texts, reach, common, groups).groupBy("group").applyInArrow(_settle(groups), _PLACES).checkpoint()
    pieces = texts.join(_by_text(found.where("open")), ["doc_id", "text_key"]).select(
        "doc_id", "text_key", "text", "begins", "ends", "anchors").mapInArrow(
        _cut, "group int, anchor array<long>, doc_id array<long>, text_key array<long>, begin array<long>, piece array<binary>")
    matched = pieces.groupBy("group").applyInArrow(_match(reach, groups), _PLACES)
    spans = _by_text(found.where("NOT open").unionByName(matched)).drop("anchors")
    none = F.lit(None).cast("array<int>")
    others = rows.where("doc_id IS NULL OR text IS NULL").select("doc_id", "text", none.alias("begins"), none.alias("ends"))
    return texts.join(spans, ["doc_id", "text_key"], "left").select("doc_id", "text", "begins", "ends").union(others).mapInArrow(
        _without, "doc_id long, n_bytes long, begins array<long>, ends array<long>, kept binary")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once the passages of 50 bytes that earlier ones hold are gone."""
    found = remove_repeats(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
                        F.size("begins").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
