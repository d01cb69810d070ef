"""Near-duplicate documents by weighted Jaccard similarity of their word shingles.

Equal texts are collapsed first. Each remaining text becomes a weighted set of
five-word shingles: how often a shingle occurs in the text, times how rare it is in
the corpus. Improved consistent weighted sampling draws samples that two sets share
with a probability equal to their weighted Jaccard similarity. Bands of samples bring
similar texts together, the similarity of each link is then computed from the texts,
and linked texts form a class.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshift.workspace import read_table, shared_root

WORDS = 5
BANDS, ROWS = 12, 3
#: Texts of a band's largest class that are compared with its other texts in one turn.
PIVOTS = 32
#: Texts of a band that travel as one value when all of them are compared with each other.
BLOCK = 256
#: What is known of a text in a band, next to the text: enough to rule out most others.
MEMBER = ("id", "class", "weight", "share", "marks", "bands")
#: Document frequencies are counted for this many groups of shingles, whatever the corpus size.
GROUPS = 1 << 16
#: The weight of a shingle that every text holds, next to 1 for the rarest, in steps of ``WEIGHT_STEP``.
COMMON_WEIGHT, WEIGHT_STEP = 0.9, 0.02
_ODD = np.random.default_rng(5).integers(1, 1 << 63, BANDS * ROWS, dtype=np.uint64) | np.uint64(1)
_HASH_BITS = 48
_DRAWS = 1 << 16
#: For each byte, whether it belongs to a word, and its random number; 0 for those between words.
_IN_WORD = np.array([b > 127 or chr(b).isalnum() for b in range(256)])
_BYTE = np.where(_IN_WORD, np.random.default_rng(3).integers(1, 1 << 63, 256, dtype=np.uint64), np.uint64(0))
_POWER = np.multiply.accumulate(np.full(1 << 16, 0x9E3779B97F4A7C15, np.uint64))
#: So many short rows at most are sent to every task, where their texts would have to move otherwise.
SENT_ROWS = 500_000
#: Texts whose shingles are made at a time.
_TEXTS = 32


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of ``texts``, one text after another, and each text's number of words.

    Words are runs of ASCII letters, digits and characters beyond ASCII. A word's hash
    is the sum of a random number for each byte, times a power for its place in the word.
    """
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    if not len(ends) or ends[0] == ends[-1]:
        return np.zeros(0, np.int64), np.zeros(len(texts), np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[ends[0]:ends[-1]]
    ends = ends.astype(np.int64) - ends[0]
    inside = _IN_WORD[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    edges = ends[:-1][ends[:-1] < len(data)]
    opens[edges] = inside[edges]
    begins = np.flatnonzero(opens)
    if not len(begins):
        return np.zeros(0, np.int64), np.zeros(len(texts), np.int64)
    place = np.arange(len(data)) - np.repeat(np.append(0, begins), np.diff(begins, prepend=0, append=len(data)))
    value = _BYTE[data] * _POWER[place & (len(_POWER) - 1)]
    return np.add.reduceat(value, begins).view(np.int64), np.diff(np.searchsorted(begins, ends))


def shingles(words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of up to 65,536 texts, given their words' hashes, and how often each occurs.

    A shingle's upper 16 bits number its text, the others are its hash. A text of fewer
    than five words has one shingle of all its words, one without words has none.
    """
    flat = np.concatenate([words, np.zeros(WORDS, np.int64)]).view(np.uint64)
    text = np.repeat(np.arange(len(sizes)), sizes)
    ends, begins = np.repeat(np.cumsum(sizes), sizes), np.repeat(np.cumsum(sizes) - sizes, sizes)
    at = np.arange(len(words))
    mixed = np.zeros(len(words), np.uint64)
    for k in range(WORDS):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + np.where(at + k < ends, flat[k:k + len(words)], np.uint64(0))
        mixed ^= mixed >> np.uint64(29)
    whole = (at + WORDS <= ends) | (at == begins)
    mixed = (mixed[whole] * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - _HASH_BITS)
    return np.unique((text[whole].astype(np.uint64) << np.uint64(_HASH_BITS)) | mixed, return_counts=True)


def _text_number(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(_HASH_BITS)).astype(np.int64)


def _weigh(keys: np.ndarray, counts: np.ndarray, table: np.ndarray) -> np.ndarray:
    return counts * table[(keys % np.uint64(GROUPS)).astype(np.int64)]


def _few(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches small enough for their shingles to be sorted in the processor's cache."""
    for batch in batches:
        for lo in range(0, batch.num_rows, _TEXTS):
            yield batch.slice(lo, _TEXTS)


def shingle_weights(texts: DataFrame) -> np.ndarray:
    """The corpus weight of each group of shingles, from the number of texts that hold it.

    Sharing a group with others blurs rare shingles alike and leaves common ones in
    view. The table has the same size for every corpus.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(GROUPS + 1, np.int64)
        for b in _few(batches):
            keys, _ = shingles(*word_hashes(b.column(0)))
            np.add.at(total, (keys % np.uint64(GROUPS)).astype(np.int64), 1)
            total[-1] += b.num_rows
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held.astype("int32")), pa.array(total[held])], ["bucket", "texts"])

    counts = texts.select("text").mapInArrow(
        count, "bucket int, texts long").groupBy("bucket").agg(F.sum("texts").alias("texts")).collect()
    held = np.zeros(GROUPS + 1)
    for row in counts:
        held[row["bucket"]] = row["texts"]
    n = max(1.0, held[-1])
    held = np.clip(held[:-1] - np.median(held[:-1]), 0, n)
    rarity = np.log((n + 1) / (held + 1)) / np.log(n + 1)
    return np.round((COMMON_WEIGHT + (1 - COMMON_WEIGHT) * rarity) / WEIGHT_STEP) * WEIGHT_STEP


class Sampler:
    """Improved consistent weighted sampling.

    For a shingle of weight w, r and c are drawn from Gamma(2, 1) and beta from U(0, 1),
    all fixed by its hash. The level t = floor(log w / r + beta) gives the value
    log c - r (t - beta) - r, and the least value of a text is its sample. Equal
    values mean the same shingle at the same level. The part that depends on r, beta
    and w is tabled for each weight, of which there are few.
    """

    def __init__(self):
        rng = np.random.default_rng(7)
        self.r, self.beta = rng.gamma(2, 1, _DRAWS), rng.random(_DRAWS)
        self.log_c = np.log(rng.gamma(2, 1, _DRAWS)).astype("float32")
        self.tables: dict[float, np.ndarray] = {}

    def _table(self, weight: float) -> np.ndarray:
        if weight not in self.tables:
            if len(self.tables) > 200:
                self.tables.clear()
            level = np.floor(np.log(weight) / self.r + self.beta)
            self.tables[weight] = (self.r * (level - self.beta) + self.r).astype("float32")
        return self.tables[weight]

    def draw(self, keys: np.ndarray, weights: np.ndarray, texts: int) -> np.ndarray:
        """``BANDS * ROWS`` samples of each text, as the bits of their values."""
        out = np.zeros((texts, BANDS * ROWS), np.int32)
        if not len(keys):
            return out
        number = _text_number(keys)
        first = np.flatnonzero(np.diff(number, prepend=-1))
        shingle = keys & np.uint64((1 << _HASH_BITS) - 1)
        shingle ^= shingle >> np.uint64(23)
        levels, which = np.unique(weights.round(4), return_inverse=True)
        table = np.concatenate([self._table(float(w)) for w in levels])
        offset = which.astype(np.int64) * _DRAWS
        for k, odd in enumerate(_ODD):
            mixed = shingle * odd
            value = self.log_c[(mixed >> np.uint64(48)).view(np.int64)]
            value -= table[((mixed >> np.uint64(32)) & np.uint64(0xFFFF)).view(np.int64) + offset]
            out[number[first], k] = np.minimum.reduceat(value, first).view(np.int32)
        return out


def _signatures(texts: DataFrame, weights: np.ndarray) -> DataFrame:
    """The samples of every text with a word, their last bytes as ``marks``, enough to tell samples apart, and its weight."""
    table = texts.sparkSession.sparkContext.broadcast(weights)

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = Sampler()
        for b in _few(batches):
            words, sizes = word_hashes(b.column(1))
            keys, counts = shingles(words, sizes)
            weighed = _weigh(keys, counts, table.value)
            drawn = sampler.draw(keys, weighed, b.num_rows)[sizes > 0]
            total = np.bincount(_text_number(keys), weighed, b.num_rows)[sizes > 0]
            lists = pa.ListArray.from_arrays(
                np.arange(0, drawn.size + 1, BANDS * ROWS, dtype="int32"), drawn.reshape(-1))
            marks = pa.ListArray.from_arrays(lists.offsets, drawn.astype(np.int8).reshape(-1))
            yield pa.RecordBatch.from_arrays(
                [b.column(0).filter(pa.array(sizes > 0)), lists, marks, pa.array(total)], ["id", "samples", "marks", "weight"])

    return texts.select("id", "text").mapInArrow(draw, "id long, samples array<int>, marks array<tinyint>, weight double")


def _linkable(marks: DataFrame, texts: DataFrame, weights: np.ndarray, least: float) -> DataFrame:
    """``marks`` of those ``texts`` that can be similar to another of them, with the weight that they ``share``.

    What a text has in common with any other consists of shingles that at least two of the
    texts hold. If these make up less than ``least`` of its weight, it has no link.
    """
    table = texts.sparkSession.sparkContext.broadcast(weights)

    def list_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in _few(batches):
            keys, counts = shingles(*word_hashes(b.column(1)))
            held = (keys & np.uint64((1 << _HASH_BITS) - 1)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(held), b.column(0).take(pa.array(_text_number(keys))),
                 pa.array(_weigh(keys, counts, table.value).astype("float32"))], ["shingle", "id", "alone"])

    alone = texts.select("id", "text").mapInArrow(list_shingles, "shingle long, id long, alone float").groupBy("shingle").agg(
        F.count("*").alias("texts"), F.min("id").alias("id"), F.min("alone").alias("alone")).where("texts = 1").groupBy(
        "id").agg(F.sum("alone").alias("alone"))
    # A little more, as the sums are rounded.
    share = F.col("weight") * (1 + 1e-6) - F.coalesce("alone", F.lit(0))
    return marks.join(texts.select("id"), "id", "left_semi").join(alone, "id", "left").select(
        "id", "marks", "bands", "weight", share.alias("share")).where(F.col("share") >= least * F.col("weight"))


def _stored(rows: DataFrame) -> DataFrame:
    """``rows`` from a file of their own, so that Spark knows their size and sends few of them to the texts, not the reverse."""
    path = f"{shared_root(rows.sparkSession)}/rows-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    stored = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return F.broadcast(stored) if stored.count() <= SENT_ROWS else stored


def _likely(pairs: DataFrame, marks: DataFrame, least: float) -> DataFrame:
    """The pairs whose samples agree often enough for a similarity of ``least``, so that few texts are compared."""
    own, other = (marks.select(F.col("id").alias(i), F.col("marks").alias(m)) for i, m in (("a", "x"), ("b", "y")))
    equal = F.zip_with("x", "y", lambda x, y: (x == y).cast("int"))
    agree = F.aggregate(equal, F.lit(0), lambda total, one: total + one)
    return pairs.join(own, "a").join(other, "b").where(agree >= _enough(least)).select("a", "b")


def _enough(least: float) -> float:
    """Two texts with a similarity of ``least`` agree in that share of their samples, less four standard deviations."""
    samples = BANDS * ROWS
    return samples * least - 4 * (samples * least * (1 - least)) ** 0.5


def _similar(pairs: DataFrame, texts: DataFrame, weights: np.ndarray, least: float) -> DataFrame:
    """The pairs ``a``, ``b`` whose texts have a weighted Jaccard similarity of ``least`` or more."""
    table = texts.sparkSession.sparkContext.broadcast(weights)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in _few(batches):
            (x, nx), (y, ny) = (shingles(*word_hashes(b.column(k))) for k in (2, 3))
            wx, wy = _weigh(x, nx, table.value), _weigh(y, ny, table.value)
            both, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
            common = np.bincount(_text_number(both), np.minimum(wx[i], wy[j]), b.num_rows)
            total = np.bincount(_text_number(x), wx, b.num_rows) + np.bincount(_text_number(y), wy, b.num_rows)
            yield b.select([0, 1]).filter(pa.array(common >= least * (total - common)))

    x, y = (texts.select(F.col("id").alias(i), F.col("text").alias(t)) for i, t in (("a", "x"), ("b", "y")))
    pairs = _stored(pairs)
    both = pairs.join(y, "b").join(x.join(pairs.select("a").distinct(), "a", "left_semi"), "a")
    return both.select("a", "b", "x", "y").mapInArrow(verify, "a long, b long")


def connect(links: DataFrame) -> DataFrame:
    """``id`` and ``class`` (the least id) of everything that the links ``a``, ``b`` join together.

    Each round points every node to the least class among its neighbours and then to
    that node's own class, which halves the remaining distance.
    """
    edges = links.unionByName(links.select(F.col("a").alias("b"), F.col("b").alias("a"))).distinct().checkpoint()
    classes = edges.groupBy(F.col("a").alias("id")).agg(F.least("a", F.min("b")).alias("class")).checkpoint()
    while True:
        near = edges.join(classes, F.col("b") == F.col("id")).groupBy("a").agg(F.min("class").alias("near"))
        stepped = classes.join(near, F.col("id") == F.col("a")).select(
            "id", "class", F.least("class", "near").alias("next"))
        far = stepped.select(F.col("id").alias("next"), F.col("next").alias("jump"))
        new = stepped.join(far, "next").select("id", F.col("jump").alias("class"), (F.col("jump") != F.col("class")).alias(
            "changed")).checkpoint()
        classes = new.select("id", "class")
        if not new.where("changed").limit(1).count():
            return classes


def _joined(classes: DataFrame, links: DataFrame) -> DataFrame:
    """``classes`` after further ``links``, of which only those between two classes matter."""
    ends = links
    for end in ("a", "b"):
        ends = ends.join(classes.select(F.col("id").alias(end), F.col("class").alias(f"{end}_class")), end, "left")
    between = ends.select(*(F.coalesce(f"{end}_class", end).alias(end) for end in ("a", "b"))).where("a != b").distinct()
    merged = _stored(connect(between)).withColumnRenamed("class", "least")
    # A text that was alone until now is a class of its own.
    moved = classes.join(merged.withColumnRenamed("id", "class"), "class", "left").select(
        "id", F.coalesce("least", "class").alias("class"))
    return moved.unionByName(merged.join(classes, "id", "left_anti").select("id", F.col("least").alias("class")))


def _can_be_similar(x: dict[str, np.ndarray], y: dict[str, np.ndarray], least: float) -> tuple[np.ndarray, ...]:
    """Places in ``x`` and ``y`` of texts of two classes that can have a similarity of ``least``, and how many samples agree.

    Their samples agree often enough, and what each shares with any text is enough as well.
    """
    found = []
    for lo in range(0, len(x["id"]), _TEXTS):
        own = {name: values[lo:lo + _TEXTS] for name, values in x.items()}
        common = np.minimum(own["share"][:, None], y["share"])
        can = (common >= least * (own["weight"][:, None] + y["weight"] - common)) & (own["class"][:, None] != y["class"])
        at, to = np.nonzero(can)
        agree = (own["marks"][at] == y["marks"][to]).sum(1)
        kept = agree >= _enough(least)
        found.append((at[kept] + lo, to[kept], agree[kept]))
    return tuple(np.concatenate(parts) for parts in zip(*found, strict=True))


def _fields(held: pa.StructArray) -> dict[str, np.ndarray]:
    """The columns of ``MEMBER`` of some texts; those of several values for each text have a row for it."""
    columns = {name: held.field(name) for name in MEMBER}
    return {name: c.flatten().to_numpy().reshape(len(c), -1) if pa.types.is_list(c.type) else c.to_numpy()
            for name, c in columns.items()}


def _blocks(members: DataFrame) -> DataFrame:
    """The texts of each band in ``blocks`` of about ``BLOCK``, each as one value."""
    size = members.groupBy("band").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    return members.join(size, "band").groupBy("band", "blocks", F.pmod(F.xxhash64("id"), "blocks").alias("block")).agg(
        F.collect_list(F.struct(*MEMBER)).alias("held"))


def _near_largest(members: DataFrame, texts: DataFrame, weights: np.ndarray, least: float) -> DataFrame:
    """Links of texts outside their band's largest class, each compared with the likest of ``PIVOTS`` texts inside it.

    Those inside that share most of their weight are taken, as they are nearest to what the class has in common.
    """
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pivots, others in zip(*batch.columns, strict=True):
                x, y = _fields(pivots.values), _fields(others.values)
                at, to, agree = _can_be_similar(x, y, least)
                order = np.lexsort((x["id"][at], agree, to))
                last = order[np.append(np.diff(to[order]) != 0, True)[:len(order)]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x["id"][at[last]]), pa.array(y["id"][to[last]]), pa.array(agree[last])], ["a", "b", "agree"])

    order = Window.partitionBy("band").orderBy(F.desc(F.col("share") / F.col("weight")), "id")
    pivots = members.where("class = largest").withColumn("place", F.row_number().over(order)).where(
        F.col("place") <= PIVOTS).groupBy("band").agg(F.collect_list(F.struct(*MEMBER)).alias("pivots"))
    likest = _blocks(members.where("class != largest")).join(pivots, "band").select("pivots", "held").mapInArrow(
        choose, "a long, b long, agree long").groupBy("b").agg(F.max_by("a", F.struct("agree", "a")).alias("a"))
    return _similar(likest, texts, weights, least)


def _first_shared(x: dict[str, np.ndarray], y: dict[str, np.ndarray], band: int, same: bool, least: float) -> tuple[np.ndarray, ...]:
    """Places in two blocks of texts that can be similar and have ``band`` as the first in common, so each pair is found once."""
    at, to, _ = _can_be_similar(x, y, least)
    first = (x["bands"][at] == y["bands"][to]).argmax(1)
    kept = x["bands"][at, first] == band
    if same:
        kept &= x["id"][at] < y["id"][to]
    return at[kept], to[kept]


def _between_classes(members: DataFrame, texts: DataFrame, weights: np.ndarray, least: float) -> DataFrame:
    """Links that join all texts of one band but two classes that are similar, directly or through each other.

    Each two blocks of a band meet at a place of their own. Only texts that can be similar to another one there
    move to it, once each, and only links between texts that no other link of the place joins leave it.
    """
    table = texts.sparkSession.sparkContext.broadcast(weights)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for band, low, high, first, second in zip(*batch.columns, strict=True):
                x, y = _fields(first.values), _fields(second.values)
                at, to = _first_shared(x, y, band.as_py(), low == high, least)
                ids = np.unique(np.append(x["id"][at], y["id"][to]))
                yield pa.RecordBatch.from_arrays(
                    [*(pa.repeat(v, len(ids)) for v in (band, low, high)), pa.array(ids)], ["band", "low", "high", "id"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for band, low, high, held in zip(*batch.columns, strict=True):
                known, block = _fields(held.values), held.values.field("block").to_numpy()
                sides = [np.flatnonzero(block == side.as_py()) for side in (low, high)]
                at, to = _first_shared(*({n: v[side] for n, v in known.items()} for side in sides), band.as_py(), low == high, least)
                a, b = _joining(held.values.field("text"), known["class"], sides[0][at], sides[1][to], table.value, least)
                yield pa.RecordBatch.from_arrays([pa.array(known["id"][a]), pa.array(known["id"][b])], ["a", "b"])

    blocks = _blocks(members).checkpoint()
    first = blocks.select("band", F.col("block").alias("low"), F.explode(F.sequence("block", F.col("blocks") - 1)).alias("high"),
                          F.col("held").alias("x"))
    second = blocks.select("band", F.explode(F.sequence(F.lit(0).cast("long"), "block")).alias("low"),
                           F.col("block").alias("high"), F.col("held").alias("y"))
    place = ["band", "low", "high"]
    wanted = _stored(first.join(second, place).select(*place, "x", "y").mapInArrow(
        choose, "band long, low long, high long, id long"))
    known = blocks.select("band", "block", F.explode("held").alias("known")).select("band", "block", "known.*")
    held = texts.select("id", "text").join(wanted, "id").join(known, ["band", "id"]).groupBy(*place).agg(
        F.collect_list(F.struct("block", "text", *MEMBER)).alias("held"))
    return held.mapInArrow(verify, "a long, b long")


def _joining(texts: pa.Array, classes: np.ndarray, a: np.ndarray, b: np.ndarray, table: np.ndarray,
             least: float) -> tuple[np.ndarray, np.ndarray]:
    """Those of the pairs ``a``, ``b`` of ``texts`` that are similar and join two classes that no earlier pair joined."""
    keys, counts = shingles(*word_hashes(texts))
    weighed, number = _weigh(keys, counts, table), _text_number(keys)
    total = np.bincount(number, weighed, len(texts))
    terms, term = np.unique(keys & np.uint64((1 << _HASH_BITS) - 1), return_inverse=True)
    begins = np.searchsorted(number, np.arange(len(texts) + 1))
    sizes, classes, weight, found = np.diff(begins), classes.copy(), np.zeros(len(terms)), []
    order = np.argsort(a, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(a[order])) + 1) if len(order) else []:
        one, others = a[part[0]], b[part]
        others = others[classes[others] != classes[one]]
        own = slice(begins[one], begins[one + 1])
        weight[term[own]] = weighed[own]
        n = sizes[others]
        at = np.repeat(begins[others] - np.cumsum(n) + n, n) + np.arange(n.sum())
        common = np.bincount(np.repeat(np.arange(len(others)), n), np.minimum(weighed[at], weight[term[at]]), len(others))
        weight[term[own]] = 0
        alike = others[common >= least * (total[one] + total[others] - common)]
        joined, first = np.unique(classes[alike], return_index=True)
        found += [(one, other) for other in alike[first]]
        classes[np.isin(classes, joined)] = classes[one]
    return tuple(np.array(found, np.int64).reshape(-1, 2).T)


def _search(banded: DataFrame, marks: DataFrame, texts: DataFrame, weights: np.ndarray, least: float) -> DataFrame:
    """The classes of all texts with a link to another of their ``band``.

    A first turn compares each band's texts with that of the least id, which settles
    groups of copies however large. Of the bands that still hold several classes, texts
    that share too little with all the others are left out. The next turn compares the texts
    outside a band's largest class with the likest of some texts inside it, which settles
    groups of near copies. The last one compares all that are still in different classes.
    In the end any two texts of a band were compared, by their samples or by what they
    share at least, or are in one class.
    """
    size = banded.groupBy("band").agg(F.count("*").alias("n"), F.min("id").alias("a")).where("n > 1")
    left = banded.join(size.select("band", "a"), "band").checkpoint()
    pairs = left.where("a != id").select("a", F.col("id").alias("b")).distinct()
    links = _similar(_likely(pairs, marks, least), texts, weights, least).checkpoint()
    classes = _stored(connect(links))
    left = _unsettled(left.select("band", "id"), classes).checkpoint()
    members = _stored(left.select("id").distinct())
    able = _linkable(marks, texts.join(members, "id", "left_semi"), weights, least).checkpoint()
    left = left.select("band", "id").join(able, "id")
    for links_of in (_near_largest, _between_classes):
        left = _unsettled(left, classes).checkpoint()
        new = links_of(left, texts, weights, least).checkpoint()
        if not new.isEmpty():
            classes = _stored(_joined(classes, new))
        left = left.drop("class", "largest")
    return classes


def _unsettled(left: DataFrame, classes: DataFrame) -> DataFrame:
    """The texts of bands that hold several classes, with their ``class`` and their band's ``largest``."""
    known = left.join(classes, "id", "left").withColumn("class", F.coalesce("class", "id"))
    held = known.groupBy("band", "class").agg(F.count("*").alias("n")).groupBy("band").agg(
        F.max_by("class", F.struct("n", "class")).alias("largest"), F.count("*").alias("classes")).where("classes > 1")
    return known.join(held.select("band", "largest"), "band")


def _text_key() -> Column:
    """Equal for equal texts only."""
    return F.struct(F.xxhash64("text").alias("h"), F.md5("text").alias("m"))


def _text_classes(docs: DataFrame, least: float) -> DataFrame:
    """Every distinct text by its ``key``, with its least ``doc_id``, its number of ``rows`` and its ``class``.

    Texts have ids of their own here, as a ``doc_id`` may be missing or stand for several texts.
    """
    path = f"{shared_root(docs.sparkSession)}/texts-{uuid.uuid4().hex}"
    known = docs.where(F.col("text").isNotNull()).select("doc_id", "text", _text_key().alias("key"))
    firsts = _stored(known.groupBy(F.col("key").alias("first_key")).agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("rows")))
    known.join(firsts, (F.col("key") == F.col("first_key")) & F.col("doc_id").eqNullSafe(F.col("first_id"))).select(
        "key", "doc_id", "rows", F.lower("text").alias("text")).withColumn(
        "id", F.monotonically_increasing_id()).write.parquet(path)  # fixes the ids; the texts are read several times
    texts = docs.sparkSession.read.parquet(path)
    once = texts.groupBy("key").agg(F.min("id").alias("id"), F.count("*").alias("n")).checkpoint()
    if not once.where("n > 1").isEmpty():  # rows repeated with their doc_id
        texts.join(once.select("id"), "id", "left_semi").write.parquet(f"{path}-once")
        texts = docs.sparkSession.read.parquet(f"{path}-once")
    weights = shingle_weights(texts)
    signatures = _signatures(texts, weights).checkpoint()
    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda k: F.xxhash64(
        k, F.slice("samples", k * ROWS + 1, F.lit(ROWS)))).alias("bands")
    classes = _search(signatures.select("id", F.explode(bands).alias("band")),
                      signatures.select("id", "marks", bands, "weight"), texts, weights, least)
    return texts.join(classes, "id", "left").select(
        "key", "doc_id", "rows", F.coalesce("class", "id").alias("class")).checkpoint()


def classify(docs: DataFrame, *, least: float = 0.8) -> DataFrame:
    """``doc_id``, ``class_id`` (the least ``doc_id`` of its class) and ``class_size`` of every row.

    Equal texts share a class, empty ones too. A NULL text is in a class of its own.
    Texts without words are compared by equality only. Classes never share a ``class_id``:
    where several have the same least ``doc_id``, or one has none, each gets a number about 2^62.
    """
    texts = _text_classes(docs, least)
    alone = docs.where(F.col("text").isNull()).select(
        "doc_id", (-1 - F.monotonically_increasing_id()).alias("class"), F.lit(1).cast("long").alias("class_size"))
    classes = texts.groupBy("class").agg(F.min("doc_id").alias("doc_id"), F.sum("rows").alias("class_size")).unionByName(
        alone).checkpoint()
    single = classes.groupBy("doc_id").count().where("count = 1").select("doc_id", F.col("doc_id").alias("single"))
    named = classes.join(single, "doc_id", "left").select(
        "doc_id", "class", F.coalesce("single", F.lit(1 << 62) + F.col("class")).alias("class_id"), "class_size")
    by_text = texts.select("key", "class").join(named.drop("doc_id"), "class")
    return docs.where(F.col("text").isNotNull()).select("doc_id", _text_key().alias("key")).join(by_text, "key").select(
        "doc_id", "class_id", "class_size").unionByName(named.where("class < 0").select("doc_id", "class_id", "class_size"))


def keep_one(docs: DataFrame, *, least: float = 0.8) -> DataFrame:
    """One row of each class, that with the least ``doc_id``, with all its columns; every row with a NULL text stays."""
    first = _stored(_text_classes(docs, least).groupBy("class").agg(F.min(F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")).alias("first")).select(
        F.col("first.doc_id").alias("first_id"), F.col("first.key").alias("first_key")))
    kept = docs.where(F.col("text").isNotNull()).withColumn("text_key", _text_key()).join(
        first, F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("text_key") == F.col("first_key")), "left_semi")
    return kept.dropDuplicates(["text_key"]).drop("text_key").unionByName(docs.where(F.col("text").isNull()))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return classify(read_table(spark, data_dir, "documents"))
