"""Near-duplicate documents by improved consistent weighted sampling of TF-IDF shingles.

A sample of a weighted set is equal for two sets with a chance that is their weighted Jaccard
similarity. In a large family of near copies the shared shingles are frequent and so weigh
little, which hides that its texts are alike. Plain minimum hashes are therefore drawn as well,
and a pair counts if its weighted or its plain similarity is high enough. Bands of samples
propose pairs, whole texts decide on them, and linked documents form classes. Samples can miss a
pair, so the rest is found without them: when all shingles are put in one order, two similar
texts share one of those that come first in each. Equal texts are one node throughout, so large
groups of copies cost no pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from devpulse.llm.components import components
from devpulse.llm.contamination import ALPHANUMERIC
from devpulse.llm.marks import marker
from devpulse.llm.staging import intermediates, outlasting, staged
from devpulse.llm.words import grams, hash_words, mixed, slices, text_of_word
from devpulse.session import small_batches

#: Document frequencies are counted for this many bits of a shingle's hash: 2 MB as doubles.
FREQUENCY_BITS = 18
#: Each sample draws its random numbers from a table of this many bits of a shingle's hash.
DRAW_BITS = 16
#: Nodes of a band that its others are compared with in the first round; each further round takes four times as many.
PIVOTS = 2
#: Each text has a bit for each of so many groups of its shingles, which tells whether their number is
#: odd. The fewer go with the text's entry in each band; the more are looked up for the pairs left.
PARITIES, MORE_PARITIES = 256, 1024
#: Chance that two similar texts differ in more bits of their samples than ``most_unlike`` allows.
MISSED = 1e-15


@dataclass(frozen=True)
class Matching:
    """``words`` in a shingle; a pair counts from ``similarity`` on; samples are bands x rows.

    There are as many weighted samples as plain ones.
    """

    words: int = 5
    similarity: float = 0.8
    bands: int = 16
    rows: int = 4


def shingles(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different shingle hashes of each text, sorted, their counts, and where each text begins.

    A text of fewer than ``n`` words, but not none, is one shingle.
    """
    words = hash_words(texts, ALPHANUMERIC, lower=True)
    text = text_of_word(words.first)
    keys = grams(words.hashes, n)
    inside = text[: len(keys)] == text[n - 1 :] if len(keys) else np.zeros(0, bool)
    owner, keys = text[: len(keys)][inside], keys[inside]
    short = np.flatnonzero((np.diff(words.first) > 0) & (np.diff(words.first) < n))
    lone = np.array([grams(words.hashes[words.first[t] : words.first[t + 1]], words.first[t + 1] - words.first[t])[0] for t in short], np.uint64)
    owner, keys = np.concatenate([owner, short]), np.concatenate([keys, lone])
    by = np.lexsort((keys, owner))
    owner, keys = owner[by], keys[by]
    new = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])])) if len(keys) else by
    return keys[new], np.diff(np.append(new, len(keys))), np.searchsorted(owner[new], np.arange(len(texts) + 1))


def bucket(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)


def idf_weights(texts: DataFrame, n: int) -> np.ndarray:
    """Inverse document frequency for each bucket of shingles, over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, total = np.zeros(1 << FREQUENCY_BITS, np.int64), 0
        for batch in batches:
            for part in slices(batch, "_bytes"):
                keys, _, _ = shingles(part.column("_bytes"), n)
                seen += np.bincount(bucket(keys), minlength=len(seen))
                total += part.num_rows
        some = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(some, -1)), pa.array(np.append(seen[some], total))], ["bucket", "n"])

    # One row for each bucket: the result has a fixed size however many texts there are.
    rows = texts.select("_bytes").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros((1 << FREQUENCY_BITS) + 1)
    counts[rows["bucket"]] = rows["n"]
    return 1 + np.log1p(counts[-1] / np.maximum(counts[:-1], 1))


class Sampler:
    """Improved consistent weighted sampling: for each draw, the shingle with the least key."""

    def __init__(self, samples: int):
        draws = np.random.default_rng(8)
        size = (samples, 1 << DRAW_BITS)
        self.r = draws.gamma(2, 1, size).astype(np.float32)
        self.log_c = np.log(draws.gamma(2, 1, size)).astype(np.float32)
        self.beta = draws.random(size, np.float32)
        self.factors = draws.integers(0, 1 << 63, samples, np.uint64) * np.uint64(2) + np.uint64(1)

    def sample(self, keys: np.ndarray, weights: np.ndarray, first: np.ndarray) -> np.ndarray:
        """A 64-bit sample for each text (each has at least one shingle) and draw."""
        log_w, slot = np.log(weights).astype(np.float32), (keys & np.uint64((1 << DRAW_BITS) - 1)).astype(np.int64)
        out = np.empty((len(first) - 1, len(self.r)), np.uint64)
        place = np.arange(len(keys))
        for k in range(len(self.r)):
            r, beta = self.r[k][slot], self.beta[k][slot]
            t = np.floor(log_w / r + beta)
            a = self.log_c[k][slot] - r * (t - beta) - r
            # Floats as integers of the same order, with the place below them: the least one tells where it is.
            bits = a.view(np.int32)
            ordered = (bits ^ ((bits >> 31) & 0x7FFFFFFF)).astype(np.int64) << 32
            at = np.minimum.reduceat(ordered | place, first[:-1]) & 0xFFFFFFFF
            out[:, k] = mixed(keys[at] + t[at].astype(np.int64).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        return out

    def sample_plain(self, keys: np.ndarray, first: np.ndarray) -> np.ndarray:
        """As ``sample``, with equal weights: the least hash of the shingles for each draw."""
        return np.stack([np.minimum.reduceat(mixed(keys * factor), first[:-1]) for factor in self.factors], 1)


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """The greater of the weighted and the plain Jaccard similarity of two sorted sets of
    shingles with their weights."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][i], b[1][j]).sum()
    weighted = shared / (a[1].sum() + b[1].sum() - shared)
    return float(max(weighted, len(i) / (len(a[0]) + len(b[0]) - len(i))))


def leading_shingles(
    keys: np.ndarray, counts: np.ndarray, first: np.ndarray, idf: np.ndarray, similarity: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, shingle and ``before`` for the shingles that lead each text in one order of all, rare ones first.

    ``before`` is the ratio of what comes before a shingle to the rest of its text, in thousandths,
    by number or by weight, whichever is less. What comes before the first shared shingle of two
    texts is only in one of them. If they are similar, both ratios together are at most
    ``room(similarity)``, and so that shingle is listed for both.
    """
    rank = np.empty(len(idf), np.int64)
    rank[np.argsort(-idf, kind="stable")] = np.arange(len(idf))
    text = text_of_word(first)
    # The shingles of a text come sorted, so the stable order is the same in all texts within a bucket too.
    order = np.argsort(text << FREQUENCY_BITS | rank[bucket(keys)], kind="stable")
    keys, before = keys[order], np.full(len(keys), np.inf)
    for weights in (np.ones(len(keys)), counts[order] * idf[bucket(keys)]):
        sums = np.concatenate([[0], np.cumsum(weights)])
        ahead = sums[:-1] - sums[first[:-1]][text]
        before = np.minimum(before, ahead / (sums[first[1:]][text] - sums[:-1]))
    before = np.floor(before * 1000)
    some = before <= room(similarity)
    return text[some], keys[some], before[some].astype(np.int32)


def room(similarity: float) -> int:
    """Thousandths by which two texts of this similarity may differ, as a share of what is in both."""
    return int(np.ceil(1000 / similarity - 1000 - 1e-6))


def parities(keys: np.ndarray, first: np.ndarray, groups: int) -> pa.Array:
    """For each text, ``groups`` bits as 64-bit integers. Texts differ in at least as many shingles as bits."""
    group = text_of_word(first) * groups + (keys & np.uint64(groups - 1)).astype(np.int64)
    odd = np.bincount(group, minlength=(len(first) - 1) * groups) & 1
    return listed(np.packbits(odd.astype(np.uint8).reshape(-1, groups), axis=1).view(np.int64))


def sample_bits(samples: np.ndarray) -> np.ndarray:
    """The last four bits of each sample, as 64-bit integers; the rest of the last one is zero."""
    bits = (samples[:, :, None] >> np.arange(4, dtype=np.uint64) & np.uint64(1)).astype(np.uint8).reshape(len(samples), -1)
    return np.packbits(np.pad(bits, ((0, 0), (0, -bits.shape[1] % 64))), axis=1).view(np.int64)


def most_unlike(similarity: float, samples: int) -> int:
    """In how many ``sample_bits`` two texts of this similarity differ at most, but for a chance of ``MISSED``.

    Equal samples differ in no bit, others in each with a chance of one half.
    """
    one = (1 - similarity) * np.array([1, 4, 6, 4, 1]) / 16
    one[0] += similarity
    chances = np.ones(1)
    for _ in range(samples):
        chances = np.convolve(chances, one)
    more = np.cumsum(chances[::-1])[::-1]
    return int((more > MISSED).sum()) - 1


def listed(rows: np.ndarray) -> pa.Array:
    """The rows of a matrix as lists."""
    return pa.ListArray.from_arrays(pa.array(np.arange(0, rows.size + 1, rows.shape[1], np.int32)), pa.array(rows.ravel()))


def shared_bands(signed: DataFrame, room: int) -> DataFrame:
    """Rows of ``signed`` (node, band, before) that may have a similar node in their band."""
    dealt = signed.repartition("band")
    bands = dealt.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high"), F.min("before").alias("least"))
    return dealt.join(bands.where("low <> high").select("band", "least"), "band").where(F.col("before") + F.col("least") <= room).drop("least")


def linked_pairs(
    signed: DataFrame,
    alike: Callable[[DataFrame], DataFrame],
    possible: Callable[[Column, Column], Column] = lambda one, other: F.lit(True),
    known: tuple[DataFrame | None, DataFrame | None] = (None, None),
    rounds: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Links (a, b) that join similar nodes which share a band of ``signed`` (node, band), and
    the component (id, component) of each linked node, both added to those ``known``.

    ``alike`` keeps the similar ones of pairs (node, other). ``possible`` tells from two rows of
    ``signed``, as structs, whether they can be similar at all. In each round some nodes of every
    band, the pivots, meet its nodes of other components, and then leave the band. A band is done
    when the nodes left in it are one component, so any two of its nodes end up in one or have been
    compared. ``rounds`` ends the search earlier. All bands choose their pivots by one order of
    nodes, so near copies of one text, however many, meet the same few in all of them.
    """
    links, reached = known
    members = signed.select("band", F.struct(*(c for c in signed.columns if c != "band")).alias("one"), F.col("node").alias("component"))
    if reached is not None:
        members = moved(members, reached.select("id", "component"))
    pivots_of_band, turn = PIVOTS, 0
    while True:
        apart = members.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
        members = staged(members.join(apart.select("band"), "band", "left_semi"), "open-bands")
        if links is not None and members.isEmpty():
            break
        groups = members.groupBy("band", "component").agg(F.count("*").alias("n"), F.min(F.struct(F.xxhash64("one.node"), "one")).alias("pivot"))
        place = F.row_number().over(Window.partitionBy("band").orderBy("n", "pivot"))
        pivots = groups.withColumn("place", place).where(F.col("place") <= pivots_of_band)
        pivots = staged(pivots.select("band", F.col("component").alias("own"), F.col("pivot.one").alias("other")), "pivots")
        met = members.join(pivots, "band").where((F.col("component") != F.col("own")) & possible(F.col("one"), F.col("other")))
        pairs = met.select(F.greatest("one.node", "other.node").alias("node"), F.least("one.node", "other.node").alias("other")).distinct()
        links, reached, united = extended(links, reached, alike(pairs))
        turn += 1
        if turn == rounds:
            break
        left = members.withColumn("node", F.col("one.node")).join(pivots.select("band", "other.node"), ["band", "node"], "left_anti")
        members = left.drop("node") if united is None else moved(left.drop("node"), united)
        pivots_of_band *= 4
    return links.distinct(), reached


def moved(members: DataFrame, united: DataFrame) -> DataFrame:
    """``members`` with the new component of each that ``united`` (id, component) lists."""
    joined = united.select(F.col("id").alias("component"), F.col("component").alias("_joined"))
    return members.join(joined, "component", "left").select("band", "one", F.coalesce("_joined", "component").alias("component"))


def extended(links: DataFrame | None, reached: DataFrame | None, new: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame | None]:
    """All links, the component of each node, and which components ``new`` links united, if any."""
    new = staged(new, "links")
    if links is None:
        united = components(new)
        return new, united, united
    if new.isEmpty():
        return links, reached, None
    united = components(between(new, reached))
    return links.unionByName(new), staged(renamed(reached, united), "reached"), united


def between(links: DataFrame, reached: DataFrame) -> DataFrame:
    """``links`` as links between the components that their ends are in."""
    for end in ("a", "b"):
        known = reached.select(F.col("id").alias(end), F.col("component").alias("_component"))
        links = links.join(known, end, "left").withColumn(end, F.coalesce("_component", end)).drop("_component")
    return links


def renamed(reached: DataFrame, united: DataFrame) -> DataFrame:
    """``reached`` after its components were united, and the nodes that are new in ``united``."""
    joined = united.select(F.col("id").alias("component"), F.col("component").alias("_joined"))
    known = reached.join(joined, "component", "left").select("id", F.coalesce("_joined", "component").alias("component"))
    return known.unionByName(united.join(reached, "id", "left_anti").select("id", "component"))


def classes(documents: DataFrame, options: Matching = Matching()) -> DataFrame:
    """doc_id, class_id and links of each row; the class is named after its smallest doc_id.

    ``links`` counts the verified pairs of the row's text with others. Equal texts are in one
    class, null texts and those without words too if they are equal. Repeated rows are kept.
    Any two similar texts end up in one class.
    """
    small_batches(documents.sparkSession)
    rows = documents.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("node"), "text")
    with intermediates(documents.sparkSession):
        nodes = outlasting(linked_nodes(rows, options))
    names = nodes.groupBy("component").agg(F.min("low").alias("class_id"))
    return rows.select("doc_id", "node").join(nodes.join(names, "component").select("node", "class_id", "links"), "node").drop("node")


def linked_nodes(rows: DataFrame, options: Matching) -> DataFrame:
    """Smallest doc_id, component and number of links of each node of ``rows`` (doc_id, node, text)."""
    different = rows.groupBy("node").agg(F.min(F.struct("doc_id", "text")).alias("one"))
    texts = staged(different.select("node", F.coalesce("one.text", F.lit("")).cast("binary").alias("_bytes")), "different-texts")
    context = rows.sparkSession.sparkContext
    idf = context.broadcast(idf_weights(texts, options.words))
    samples = options.bands * options.rows
    unlike = most_unlike(options.similarity, samples)
    # Most shingles weigh at least this much; those of a text that don't are counted as light.
    ordinary = float(0.95 * np.median(idf.value))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = Sampler(samples)
        for batch in batches:
            for part in slices(batch, "_bytes"):
                keys, counts, first = shingles(part.column("_bytes"), options.words)
                some = np.flatnonzero(np.diff(first))
                if not len(some):
                    continue
                begins = np.append(first[some], first[-1])
                found = np.hstack([sampler.sample(keys, counts * idf.value[bucket(keys)], begins), sampler.sample_plain(keys, begins)])
                bands = [grams(found[:, b : b + options.rows].ravel(), options.rows)[:: options.rows] for b in range(0, found.shape[1], options.rows)]
                band = np.stack([mixed(h + np.uint64(b)) for b, h in enumerate(bands)], 1).view(np.int64)
                weights = counts * idf.value[bucket(keys)]
                columns = [
                    part.column("node").take(pa.array(some)),
                    parities(keys, begins, PARITIES),
                    parities(keys, begins, MORE_PARITIES),
                    pa.array(np.add.reduceat(weights, begins[:-1])),
                    pa.array(np.minimum.reduceat(weights, begins[:-1])),
                    pa.array(np.add.reduceat((weights < ordinary).astype(np.int64), begins[:-1])),
                    pa.array(np.diff(begins).astype(np.int32)),
                    listed(sample_bits(found[:, :samples])),
                    listed(sample_bits(found[:, samples:])),
                    listed(band),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["node", "bits", "more", "weight", "least", "light", "size", "weighted", "plain", "bands"])

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_bytes"):
                text, keys, before = leading_shingles(*shingles(part.column("_bytes"), options.words), idf.value, options.similarity)
                columns = [part.column("node").take(pa.array(text)), pa.array(keys.view(np.int64)), pa.array(before)]
                yield pa.RecordBatch.from_arrays(columns, ["node", "band", "before"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_bytes"):
                sides = []
                for column in ("_bytes", "_others"):
                    keys, counts, first = shingles(part.column(column), options.words)
                    weights = counts * idf.value[bucket(keys)]
                    sides.append([(keys[a:b], weights[a:b]) for a, b in zip(first, first[1:])])
                alike = pa.array([similarity(a, b) >= options.similarity for a, b in zip(*sides)], pa.bool_())
                yield pa.RecordBatch.from_arrays([part.column("node"), part.column("other")], ["a", "b"]).filter(alike)

    def differing(one: Column, other: Column, bits: str, words: int) -> Column:
        return sum((F.bit_count(one[bits][i].bitwiseXOR(other[bits][i])) for i in range(words)), F.lit(0))

    def near_in_size(one: Column, other: Column) -> Column:
        """A similarity is at most the ratio of the smaller set to the larger one, by number or by weight."""
        ratios = (F.least(one[c], other[c]) >= (options.similarity - 1e-9) * F.greatest(one[c], other[c]) for c in ("size", "weight"))
        return next(ratios) | next(ratios)

    def may_match(one: Column, other: Column, bits: str, groups: int) -> Column:
        """Whether two texts are similar if they differ in no more shingles than their parities tell."""
        differ = differing(one, other, bits, groups // 64)
        most = (1 - options.similarity) / (1 + options.similarity) * (one["weight"] + other["weight"])
        heavy = (differ - one["light"] - other["light"]) * ordinary
        return F.greatest(differ * F.least(one["least"], other["least"]), heavy) <= most + 1e-6

    def possible(one: Column, other: Column) -> Column:
        return (one["before"] + other["before"] <= room(options.similarity)) & near_in_size(one, other) & may_match(one, other, "bits", PARITIES)

    def like(one: Column, other: Column) -> Column:
        """Whether the samples agree as often as those of similar texts. Of long texts, the parities tell little."""
        words = -(-samples // 16)
        return (differing(one, other, "weighted", words) <= unlike) | (differing(one, other, "plain", words) <= unlike)

    def alike(pairs: DataFrame) -> DataFrame:
        mine, theirs = (sketches.select(F.col("node").alias(n), F.struct("more", "weight", "least", "light", "weighted", "plain").alias(s)) for n, s in (("node", "one"), ("other", "two")))
        likely = pairs.join(mine, "node").join(theirs, "other").where(may_match(F.col("one"), F.col("two"), "more", MORE_PARITIES) & like(F.col("one"), F.col("two")))
        likely = staged(likely.select("node", "other"), "likely-pairs")
        # Few texts are in such a pair; the others need not be moved.
        needed = marker(likely.select(F.explode(F.array("node", "other")).alias("node")), "node")(texts, "node").where("_marked").drop("_marked")
        others = needed.select(F.col("node").alias("other"), F.col("_bytes").alias("_others"))
        return likely.join(needed, "node").join(others, "other").mapInArrow(verify, "a long, b long")

    def search(signed: DataFrame, **how) -> tuple[DataFrame, DataFrame]:
        signed = shared_bands(signed, room(options.similarity)).join(sketches.drop("bands", "more", "weighted", "plain"), "node")
        return linked_pairs(signed, alike, possible, **how)

    sketches = staged(texts.mapInArrow(sign, "node long, bits array<long>, more array<long>, weight double, least double, light long, size int, weighted array<long>, plain array<long>, bands array<long>"), "sketches")
    # The samples find most links at once; the leading shingles then have few texts left to compare.
    sampled = search(sketches.select("node", F.explode("bands").alias("band"), F.lit(0).alias("before")), rounds=1)
    links, reached = search(texts.mapInArrow(lead, "node long not null, band long not null, before int not null"), known=sampled)
    degree = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("links"))
    linked = reached.withColumnRenamed("id", "node").join(degree, "node")
    # The names of classes come from all rows, copies included.
    smallest = rows.groupBy("node").agg(F.min("doc_id").alias("low")).join(linked, "node", "left")
    return staged(smallest.select("node", "low", F.coalesce("component", "node").alias("component"), F.coalesce("links", F.lit(0)).alias("links")), "nodes")


def keep_first(documents: DataFrame, options: Matching = Matching()) -> DataFrame:
    """The rows of ``documents`` whose id names their class; repeated rows of it become one.

    Rows without an id are kept, as nothing tells them apart.
    """
    first = classes(documents.where("doc_id is not null"), options).where("doc_id = class_id").select("doc_id").distinct()
    return documents.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(documents.where("doc_id is null"))
