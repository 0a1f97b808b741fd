"""Exact Jaccard self-join of documents on word shingles, with relations between sets used to skip work.

Two documents are linked when the Jaccard similarity of their shingle sets
reaches the threshold.  Equal sets are one set from the start.  The rest is an
inverted index over the part of each set that any linked partner must meet
(its first elements in one global order, frequent shingles last):

* Every set is compared with the sets that lead most of its lists: the one with
  the least id, and the one whose shingles are the most frequent, which stands in
  the middle of its near copies.  The links found give first components, and
  what holds for a lead then holds for all sets beside it: they need no answers
  of their own to each other.
* Every entry knows from its position in its set how large a partner may still
  be.  Index lists are read in blocks of one component and similar sizes, and a
  block whose partners are all too small or too large, or in the same component,
  is skipped whole.  Only what remains is compared pair by pair.

So a group of n near copies costs about n comparisons, not n squared, and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm import hashing
from sluice.llm.tables import components, written

#: Shingles beyond this frequency and one part in a million of all index entries are ordered last; at most a million are.
FREQUENT, FREQUENT_PARTS = 32, 1 << 20
#: The list of a frequent shingle is dealt over so many tasks; other lists of more sets are long as well.
PARTS = 64
_MARKS = [f"m{k}" for k in range(8)]


def _sets(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray]]:
    """(row, set id, sorted distinct shingles) of every text with words."""
    for row, offsets, data in hashing.chunks(column):
        values, ends = hashing.shingles(*hashing.words(offsets, data))
        for i in range(len(ends) - 1):
            if ends[i] < ends[i + 1]:
                own = np.sort(values[ends[i] : ends[i + 1]])
                own = own[np.concatenate([[True], own[1:] != own[:-1]])]
                yield row + i, int(hashing.mix(np.sum(own * own, keepdims=True) + own[:1])[0].view(np.int64)), own


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, set id and a parity bitmap of each text's set."""
    for batch in batches:
        n, ids, marks = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64), np.zeros((len(batch), 64), np.uint8)
        for row, sid, own in _sets(batch.column(1)):
            n[row], ids[row] = len(own), sid
            marks[row] = _parities(own, 512)
        words = marks.view(np.int64)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n), pa.array(ids, mask=n == 0), *(pa.array(words[:, k]) for k in range(8))], ["id", "n", "sid", *_MARKS])


def _needed(n: int, percent: int) -> int:
    """The least overlap that a set of ``n`` must have with any linked set."""
    return (percent * n + 99) // 100


def _late(own: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Which shingles are among the sorted ``frequent`` ones."""
    if not len(frequent):
        return np.zeros(len(own), bool)
    return frequent[np.minimum(np.searchsorted(frequent, own), len(frequent) - 1)] == own


def _counted(percent: int, frequent: object = None):
    """Mapper to the shingles to count: the first ones of each set by hash, or with ``frequent`` all those of sets that mostly consist of these."""

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            found = []
            for _, sid, own in _sets(batch.column(0)):
                first = own[: len(own) - _needed(len(own), percent) + 1]
                if sid in seen or frequent and 2 * np.count_nonzero(_late(first, frequent.value)) < len(first):
                    continue
                seen.add(sid)
                found.append(own if frequent else first)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64))], ["token"])

    return tokens


def _index(percent: int, frequent: object):
    """Mapper to index entries: the first shingles of each set with their ``place``, behind ``rare`` others the frequent ones."""

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            tokens, ids, places, sizes = [], [], [], []
            for _, sid, own in _sets(batch.column(0)):
                if sid in seen:
                    continue
                seen.add(sid)
                n, late = len(own), _late(own, frequent.value)
                tokens.append(np.concatenate([own[~late], own[late]])[: n - _needed(n, percent) + 1])
                ids.append(sid), places.append(np.arange(len(tokens[-1]), dtype=np.int32)), sizes.append((n, n - np.count_nonzero(late)))
            if tokens:
                counts, sizes = [len(t) for t in tokens], np.array(sizes, np.int32)
                columns = {"token": np.concatenate(tokens).view(np.int64), "sid": np.repeat(ids, counts), "place": np.concatenate(places), "n": np.repeat(sizes[:, 0], counts), "rare": np.repeat(sizes[:, 1], counts)}
                yield pa.RecordBatch.from_pydict({k: pa.array(v) for k, v in columns.items()})

    return entries


def _parities(own: np.ndarray, bits: int) -> np.ndarray:
    """For each of ``bits`` classes of shingles, whether the set has an odd number of them."""
    return np.packbits(np.bincount((own & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1)


def _elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(sid, parities, elements): whole sets as packed 64-bit values, and bitmaps of two to four bits a value."""
    for batch in batches:
        found = [(sid, _parities(own, max(64, 1 << (2 * len(own) - 1).bit_length())).tobytes(), own.tobytes()) for _, sid, own in _sets(batch.column(0))]
        for k in range(0, len(found), 2000):
            ids, marks, blobs = zip(*found[k : k + 2000])
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(marks, pa.binary()), pa.array(blobs, pa.binary())], ["sid", "parities", "elements"])


def _not_apart(percent: int):
    """Mapper to those pairs (a, b, total size) that their bitmaps do not show to be too different."""

    def not_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            differ = []
            for one, other in zip(batch.column(3), batch.column(4)):
                x, y = sorted((np.frombuffer(v.as_buffer(), np.uint8) for v in (one, other)), key=len)
                # A longer bitmap folds to the length of the shorter one.
                y = np.bitwise_xor.reduce(y.reshape(-1, len(x)), axis=0)
                differ.append(int(np.bitwise_count(x ^ y).sum()))
            near = (100 + percent) * np.array(differ, np.int64) <= (100 - percent) * batch.column(2).to_numpy()
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(near))

    return not_apart


def _overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shared = []
        for one, other in zip(batch.column(2), batch.column(3)):
            x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (one, other))
            at = np.searchsorted(x, y)
            shared.append(np.count_nonzero(x[np.minimum(at, len(x) - 1)] == y))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(shared, pa.int64())], ["a", "b", "shared"])


class _Corpus:
    """The texts with their written profiles; compares given pairs of sets."""

    def __init__(self, docs: DataFrame, percent: int):
        self.docs, self.percent = docs, percent
        kind = docs.schema["id"].dataType.simpleString()
        self.profiles = written(docs.mapInArrow(_profile, f"id {kind}, n long, sid long, {', '.join(f'{m} long' for m in _MARKS)}"), "profiles")
        self.sets = self.profiles.where("n > 0").groupBy("sid").agg(F.min("id").alias("id"), F.first("n").alias("n"), *(F.first(m).alias(m) for m in _MARKS))

    def compared(self, pairs: DataFrame) -> DataFrame:
        """Those of the pairs (a, b, ...) that are linked."""
        side = lambda s: self.sets.select(F.col("sid").alias(s), F.col("n").alias(f"n{s}"), *(F.col(m).alias(f"{m}{s}") for m in _MARKS))
        least = sum((F.bit_count(F.col(f"{m}a").bitwiseXOR(F.col(f"{m}b"))) for m in _MARKS), F.lit(0))
        total, apart = F.col("na") + F.col("nb"), F.greatest(least, F.abs(F.col("na") - F.col("nb")))
        # Linked sets differ in few elements, and sizes and bitmaps show some of the differences.
        near = pairs.join(side("a"), "a").join(side("b"), "b").where((100 + self.percent) * apart <= (100 - self.percent) * total)
        near = written(near.select(*pairs.columns, "na", "nb"), "pairs")
        wanted = near.select(F.col("a").alias("sid")).unionByName(near.select(F.col("b").alias("sid"))).distinct()
        rows = self.sets.join(wanted, "sid").select(F.col("id").alias("of")).distinct()
        texts = self.docs.join(rows, F.col("id").eqNullSafe(F.col("of")), "left_semi").select("text")
        sets = written(texts.mapInArrow(_elements, "sid long, parities binary, elements binary"), "sets")
        # Whole sets are only brought together where longer bitmaps leave a pair open, too.
        of = lambda s, column: sets.select(F.col("sid").alias(s), F.col(column).alias(f"_{s}"))
        pairs_of = near.select("a", "b", (F.col("na") + F.col("nb")).cast("long").alias("total")).distinct()
        both = pairs_of.join(of("a", "parities"), "a").join(of("b", "parities"), "b").select("a", "b", "total", "_a", "_b")
        both = written(both.mapInArrow(_not_apart(self.percent), "a long, b long").distinct(), "near")
        both = both.join(of("a", "elements"), "a").join(of("b", "elements"), "b").select("a", "b", "_a", "_b")
        shared = both.mapInArrow(_overlaps, "a long, b long, shared long").distinct()
        linked = 100 * F.col("shared") >= self.percent * (F.col("na") + F.col("nb") - F.col("shared"))
        return near.join(shared, ["a", "b"]).where(linked).select(*pairs.columns)


def _stars(corpus: _Corpus, lists: DataFrame) -> DataFrame:
    """Links (a, b) of each set with the sets that lead most of its lists."""
    # The parts of a long list have the leads of the whole list.
    leads = lists.where("long").groupBy("token").agg(F.min("least").alias("least"), F.max_by("sid", _central()).alias("central"))
    lists = lists.where("NOT long").select("sid", "least", "central").unionByName(lists.where("long").select("token", "sid").join(leads, "token").drop("token"))
    leads = []
    for lead in ("least", "central"):
        votes = lists.where(F.col(lead) != F.col("sid")).groupBy("sid", F.col(lead).alias("lead")).count()
        leads.append(votes.groupBy("sid").agg(F.max_by("lead", F.struct("count", "lead")).alias("lead")))
    pairs = leads[0].unionByName(leads[1]).select(F.least("sid", "lead").alias("a"), F.greatest("sid", "lead").alias("b")).distinct()
    return written(corpus.compared(pairs), "stars")


_FITS = "label_a != label_b AND n_b <= n_a AND n_b <= reach_a AND n_a <= reach_b"


def _near_in_long_lists(lists: DataFrame) -> DataFrame:
    """Pairs of entries of long lists, read in blocks of one component and similar sizes."""
    sizes = lambda n: F.floor(10 * F.log(n)).cast("int")
    # A larger set meets a smaller one in the block of its own size, up to which the smaller one must reach.
    role = lambda sizes, s: ("token", sizes.alias("sizes"), *(F.col(c).alias(f"{c}_{s}") for c in ("label", "sid", "n", "reach")))
    larger = lists.select(*role(sizes("n"), "a"))
    smaller = lists.where("reach >= n").select(*role(F.explode(F.sequence(sizes("n"), sizes("reach"))), "b"))
    block = lambda side, s: side.groupBy("token", "sizes", f"label_{s}").agg(F.min(f"n_{s}").alias(f"n_{s}"), F.max(f"reach_{s}").alias(f"reach_{s}"))
    blocks = block(larger, "a").join(block(smaller, "b"), ["token", "sizes"]).where("label_a != label_b AND n_b <= reach_a AND n_a <= reach_b")
    blocks = written(blocks.select("token", "sizes", "label_a", "label_b"), "blocks")
    return blocks.join(larger, ["token", "sizes", "label_a"]).join(smaller, ["token", "sizes", "label_b"]).where(_FITS)


def _open_pairs(lists: DataFrame, labels: DataFrame) -> DataFrame:
    """Pairs (a, b) of sets in different components that may be linked by their sizes and the places of a shared shingle."""
    known = labels.withColumnRenamed("node", "sid")
    placed = lists.join(known, "sid", "left").withColumn("label", F.coalesce("label", "sid")).select("token", "label", "sid", "n", "reach", "long")
    short = placed.where("NOT long").drop("long").repartition("token")
    one, other = (short.select("token", *(F.col(c).alias(f"{c}_{s}") for c in ("label", "sid", "n", "reach"))) for s in "ab")
    pairs = [one.join(other, "token").where(_FITS), _near_in_long_lists(placed.where("long"))]
    pairs = [p.select(F.least("sid_a", "sid_b").alias("a"), F.greatest("sid_a", "sid_b").alias("b")) for p in pairs]
    return pairs[0].unionByName(pairs[1]).distinct()


def _frequent(corpus: _Corpus) -> np.ndarray:
    """The frequent shingles, sorted; at most two million.

    A set's first shingles by hash are a fair part of it.  Where they are mostly
    frequent, the others may be as well, so these sets are counted whole.
    """
    texts, percent = corpus.docs.select("text"), corpus.percent
    entries = corpus.profiles.agg(F.sum(F.col("n") * (100 - percent) / 100 + 1)).first()[0] or 0
    found = np.zeros(0, np.uint64)
    for share in (1, 100 / (100 - percent)):
        known = corpus.docs.sparkSession.sparkContext.broadcast(found) if share > 1 else None
        counts = texts.mapInArrow(_counted(percent, known), "token long").groupBy("token").count()
        more = counts.where(F.col("count") > FREQUENT + share * entries / FREQUENT_PARTS).select("token").toArrow()["token"].to_numpy()
        found = np.union1d(found, more.astype(np.int64).view(np.uint64))
    return found


def _central() -> Column:
    """Orders the sets of a list by how many of their shingles are frequent: the middle of a group of near copies comes last."""
    return F.struct(-F.col("rare") / F.col("n"), "n", "sid")


def _lists(corpus: _Corpus) -> DataFrame:
    """Index entries whose shingle occurs in two sets at least, with the sets that lead the list.

    ``reach`` is the greatest size of a linked set that shares no earlier
    shingle; entries that none of the list is small enough for are left out.
    """
    frequent = corpus.docs.sparkSession.sparkContext.broadcast(_frequent(corpus))
    index = corpus.docs.select("text").mapInArrow(_index(corpus.percent, frequent), "token long, sid long, place int, n int, rare int")
    # Lists of frequent shingles are kept whole, so their parts may lie in different tasks.
    often = F.col("place") >= F.col("rare")
    index = index.withColumn("part", F.when(often, F.pmod("sid", F.lit(PARTS))).otherwise(0))
    part = Window.partitionBy("token", "part")
    shared = index.withColumn("least", F.min("sid").over(part)).withColumn("most", F.max("sid").over(part)).where(often | F.expr("least < most")).distinct()
    reach = F.floor((F.col("n") - F.col("place")) * (100 + corpus.percent) / corpus.percent + 1e-9) - F.col("n")
    lists = shared.withColumn("reach", reach.cast("int")).withColumns(
        {"central": F.max_by("sid", _central()).over(part), "long": often | (F.count("*").over(part) > PARTS), "_n": F.min("n").over(part), "_reach": F.max("reach").over(part)}
    )
    return written(lists.where("long OR (_n <= reach AND n <= _reach)").select("token", "sid", "n", "rare", "reach", "long", "least", "central"), "lists")


def link_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75) -> DataFrame:
    """(id, n_shingles, component_id) for every row of ``docs``.

    ``component_id`` is the least id that the row reaches over links, itself
    included.  A null or blank text has no shingles and no links; a text of
    fewer than five words is one shingle.  Repeated rows stay, and a row with a
    null id takes part: its component has the least id that is not null, if any.
    """
    corpus = _Corpus(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), percent)
    lists = _lists(corpus)

    links = _stars(corpus, lists)
    found = corpus.compared(_open_pairs(lists, components(links)))
    labels = components(written(links.unionByName(found), "links"))

    of_set = corpus.sets.select("sid", "id").join(labels.withColumnRenamed("node", "sid"), "sid", "left").withColumn("label", F.coalesce("label", "sid"))
    least = of_set.groupBy("label").agg(F.min("id").alias("component_id"))
    named = of_set.join(least, "label").select("sid", "component_id")
    return corpus.profiles.join(named, "sid", "left").select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))
