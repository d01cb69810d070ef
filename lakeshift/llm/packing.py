"""Pack tokenised documents into sequences of a fixed length, leaving little room unused.

Only the number of pieces of each length matters for packing, and there are no more
lengths than tokens in a sequence. That small table is solved once by branch and bound;
its solution, a list of fillings with the number of times each is used, then gives
every piece its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import islice
from operator import neg

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.operators.positions import group_positions
from lakeshift.workspace import read_table, shared_root

#: Marks that may follow a word; an apostrophe is not among them, as it can begin a token of its own with letters.
MARKS = ".,!?;:%$#*&|<>)"
#: How the tokenizer marks a token that closes a word.
WORD_END = "</w>"
#: Words that are encoded as one text.
WORDS_EACH = 200
#: Texts whose words are looked up together.
TEXTS_EACH = 500
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _parts(run: str) -> tuple[str, str]:
    """A run of text without a space as its word and the marks behind it."""
    word = run.rstrip(MARKS)
    if not word.isalpha():
        return run, ""
    return word.lower() if word.isascii() else word, run[len(word):]


class _RunIds:
    """Token ids, as little-endian 32-bit numbers, of runs of text without a space.

    The tokenizer never joins characters across white space, nor letters with
    the marks behind them, so a text's ids are those of its runs in order, and a
    run's are those of its word and its marks. Words recur, hence the memory,
    which is emptied when full.
    """

    def __init__(self, tokenizer, most: int = 1_000_000):
        self.tokenizer, self.most, self.known = tokenizer, most, {"": b""}
        vocabulary = tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[number for token, number in vocabulary.items() if token.endswith(WORD_END)]] = True

    def _learn(self, parts: list[str], each: int) -> None:
        """Encode ``parts``, so many to a text, and remember the ids of every one.

        A word of letters is split into tokens of which only the last closes a word. Where
        the number of closing tokens differs (a letter may become two characters in lower
        case), the parts are encoded one by one.
        """
        groups = [parts[k:k + each] for k in range(0, len(parts), each)]
        codes = self.tokenizer.encode_batch_fast([" ".join(g) for g in groups], add_special_tokens=False)
        for group, code in zip(groups, codes, strict=True):
            ids = np.array(code.ids, "<u4")
            ends = [len(ids)] if each == 1 else (np.flatnonzero(self.closes[ids]) + 1).tolist()
            if len(ends) != len(group):
                self._learn(group, 1)
                continue
            held, begin = ids.tobytes(), 0
            for part, end in zip(group, ends, strict=True):
                self.known[part] = held[begin:4 * end]
                begin = 4 * end

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; a NULL text has none."""
        if len(self.known) >= self.most:
            self.known = {"": b""}
        known = self.known
        split = [(text or "").replace("\n", " ").split(" ") for text in texts]
        parts = {run: _parts(run) for run in set().union(*split) if run not in known}
        new = {part for pair in parts.values() for part in pair if part not in known}
        words = [part for part in new if part.isalpha()]
        self._learn(words, WORDS_EACH)
        self._learn(list(new.difference(words)), 1)
        known.update({run: known[word] + known[marks] for run, (word, marks) in parts.items()})
        return [b"".join(map(known.__getitem__, runs)) for runs in split]


def tokenize(docs: DataFrame, tokenizer_file: str, sequence_tokens: int, end_id: int) -> DataFrame:
    """Every document as pieces of at most ``sequence_tokens`` ids, closed by ``end_id``.

    A NULL or empty text is the closing id alone. Only documents longer than a
    sequence are cut. ``ids_crc32`` is the checksum of the piece's ids as 32-bit numbers.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())
    end, width = end_id.to_bytes(4, "little"), 4 * sequence_tokens

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        ids_of = _RunIds(Tokenizer.from_str(model.value))
        for batch in batches:
            for lo in range(0, batch.num_rows, TEXTS_EACH):
                part = batch.slice(lo, TEXTS_EACH)
                rows = []
                for doc_id, ids in zip(part["doc_id"].to_pylist(), ids_of(part["text"].to_pylist()), strict=True):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), width)):
                        held = ids[at:at + width]
                        rows.append((doc_id, piece, at // 4, len(held) // 4, zlib.crc32(held)))
                columns = zip(*rows, strict=True)
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                                 ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


Filling = tuple[int, ...]
#: Fillings looked at for one sequence before the best of them is taken.
FILLINGS_EACH = 500


def _fillings(counts: dict[int, int], room: int) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Each way to fill ``room``, as the room left and the lengths taken with their numbers.

    ``counts`` has its lengths in falling order. As many of the longest pieces are taken
    as fit, then of the next, which makes the first filling. Every further one gives back
    a piece of the shortest length that shorter ones can replace.
    """
    lengths, taken, at = list(counts), [], 0
    while True:
        while (at := bisect_left(lengths, -room, at, key=neg)) < len(lengths):
            n = min(counts[lengths[at]], room // lengths[at])
            taken.append((at, n))
            room -= n * lengths[at]
            at += 1
        yield room, [(lengths[k], n) for k, n in taken]
        while taken and taken[-1][0] == len(lengths) - 1:
            at, n = taken.pop()
            room += n * lengths[at]
        if not taken:
            return
        at, n = taken.pop()
        room += lengths[at]
        if n > 1:
            taken.append((at, n - 1))
        at += 1


def _dominated(counts: dict[int, int], room: int, need: dict[int, int]) -> bool:
    """Whether a piece left over fits as well, or fits in place of a shorter one."""
    return any(counts.get(longer, 0) > need.get(longer, 0)
               for size in (0, *need) for longer in range(size + 1, size + room + 1))


def _choices(counts: dict[int, int], capacity: int, rank: int) -> tuple[list[tuple[dict[int, int], int]], int]:
    """Fillings around the longest piece left with how often to use them, and how many were looked at.

    Those of least waste come first, each used as often as its pieces allow; then half as
    often, and so on down to once. For ``rank`` 0 only the first is given.
    """
    longest = next(iter(counts))
    rest = dict(counts)
    _take(rest, {longest: 1}, 1)
    found = []
    for room, taken in islice(_fillings(rest, capacity - longest), FILLINGS_EACH):
        found.append((room, len(found), taken))
        if not room and not rank:
            break
    out = []
    for room, place, taken in sorted(found) if rank else [min(found)]:
        need = dict(taken)
        need[longest] = need.get(longest, 0) + 1
        if out and _dominated(counts, room, need):
            continue
        times = min(counts[size] // n for size, n in need.items())
        out += [(halved, room, place, need, times >> halved) for halved in range(times.bit_length() if rank else 1)]
    return [(need, times) for *_, need, times in sorted(out, key=lambda x: x[:3])], len(found)


def _take(counts: dict[int, int], need: dict[int, int], times: int) -> None:
    for size, n in need.items():
        counts[size] -= n * times
        if not counts[size]:
            del counts[size]


def _best_fit(counts: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Fill each sequence with the longest piece that fits, again and again."""
    counts, out = dict(counts), []
    while counts:
        _, taken = next(_fillings(counts, capacity))
        need = dict(taken)
        out.append((need, min(counts[size] // n for size, n in taken)))
        _take(counts, *out[-1])
    return out


def solve(counts: dict[int, int], capacity: int, effort: int = 500_000) -> list[tuple[Filling, int]]:
    """Fillings and how often each is used, holding every piece in as few bins as found.

    Best fit gives the first solution. Branch and bound then looks for better ones: it
    branches on the undominated fillings around the longest piece left, and leaves a branch
    whose waste so far rules out fewer bins. Solutions that depart least often from the
    filling of least waste are tried first. The search ends at the lower bound, when
    nothing is left to try, or after looking at about ``effort`` fillings.
    """
    counts = dict(sorted(counts.items(), reverse=True))
    total = sum(size * n for size, n in counts.items())
    best = _best_fit(counts, capacity)
    bins = sum(n for _, n in best)
    # Departures, age, the steps taken as a linked list, and which choice to take next.
    waiting, age, reached = [(0, 0, None, 0)], 0, {}
    while waiting and effort > 0 and bins > -(-total // capacity):
        departures, _, path, rank = heappop(waiting)
        steps = _steps(path)
        left, used = dict(counts), sum(times for _, times in steps)
        for step in steps:
            _take(left, *step)
        size = sum(length * n for length, n in left.items())
        effort -= len(steps)  # going over known steps and reading the table of lengths take time too
        while left and used - (-size // capacity) < bins:
            if not rank:
                state = hash((*left, *left.values()))
                if reached.get(state, bins) <= used:
                    break
                reached[state] = used
            choices, looked = _choices(left, capacity, rank)
            effort -= looked + len(left) // 16 + 8
            if rank >= len(choices):
                break
            age += 1
            heappush(waiting, (departures + 1, age, path, rank + 1))
            need, times = choices[rank]
            rank = 0
            _take(left, need, times)
            used += times
            size -= times * sum(length * n for length, n in need.items())
            path = (path, need, times)
        if not left and used < bins:
            best, bins = _steps(path), used
    return [(tuple(size for size in sorted(need, reverse=True) for _ in range(need[size])), n) for need, n in best]


def _steps(path: tuple | None) -> list[tuple[dict[int, int], int]]:
    out = []
    while path:
        path, need, times = path
        out.append((need, times))
    return out[::-1]


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: gapless places in sequences of at most ``capacity``."""
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most capacity rows
    plan, sequence, used = [], 0, Counter()
    for filling, times in solve(counts, capacity):
        offset = 0
        for size, each in Counter(filling).items():
            plan.append((size, used[size], used[size] + each * times, each, sequence, offset))
            used[size] += each * times
            offset += size * each
        sequence += times
    plan = spark.createDataFrame(
        plan, "plan_length long, first long, last long, each long, first_sequence long, first_offset long")
    ranked = group_positions(pieces, ["length"], ["doc_id", "piece"], "rank")
    ordinal = F.col("rank") - F.col("first")
    # The plan's size depends on the capacity alone.
    return ranked.join(F.broadcast(plan), (F.col("length") == F.col("plan_length")) & (
        F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("last"))).select(
        *pieces.columns, (F.col("first_sequence") + F.floor(ordinal / F.col("each"))).alias("sequence_id"),
        (F.col("first_offset") + ordinal % F.col("each") * F.col("length")).alias("offset"))


def pack_documents(docs: DataFrame, *, tokenizer_file: str | None = None, sequence_tokens: int = 4096,
                   end_id: int = 1) -> DataFrame:
    """Tokenise and pack documents; the tokenizer defaults to the word BPE in ``$TOKENIZER_DIR``."""
    shared_root(docs.sparkSession)
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(tokenize(docs, file, sequence_tokens, end_id).checkpoint(), sequence_tokens)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))
