"""Documents whose sets of word n-grams are similar, and the groups that these
links form.

A document's n-grams are hashed into groups; the counts of the groups are a
point, and the coordinate-wise minima of two points, added up, are no less
than what the sets share.  An R-tree over the points finds the pairs that may
reach the similarity, and their sets are then compared.

One tree over all documents would prune nothing: two long texts of a language
have nearly the same counts.  Documents therefore first meet by min-hash
bands, which similar pairs miss with a probability under MISS, and each bucket
has trees of a bounded size.  Every link that is found is exact.  Equal sets are
one point.

A bucket may hold very many near copies.  They are first linked within blocks,
dealt twice in different ways, which joins them to one group; after that only
sets of different groups are compared.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.llm.components import components
from ordertide.llm.rows import BITMAP_POWER, KEY, bitmap, bits_of, keyed, slices, written
from ordertide.llm.words import BLANK_SEPARATED, hash_grams, hash_grams_at, hash_words, mix

GROUPS = 128
#: Min-hashes in a band, and the chance that a pair at the limit shares none.
BAND_ROWS, MISS = 4, 1e-7
#: Points of a tree, and of its leaves.
BLOCK, LEAF = 2048, 32
_U = np.uint64


def bands(percent: int) -> int:
    return math.ceil(math.log(MISS) / math.log(1 - (percent / 100) ** BAND_ROWS))


def gram_sets(texts: pa.BinaryArray, k: int) -> Iterator[np.ndarray]:
    """Sorted hashes of each text's distinct ``k``-word shingles.  A shorter
    text is one shingle, one without words has none."""
    hashes, bounds = hash_words(texts, BLANK_SEPARATED)
    grams = hash_grams(hashes, k)
    for low, high in zip(bounds[:-1], bounds[1:], strict=True):
        if high - low >= k:
            yield np.unique(grams[low : high - k + 1])
        else:
            yield hash_grams_at(hashes, np.array([low] if high > low else [], np.int64), int(high - low))


def _bands(grams: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """A hash for each BAND_ROWS minima; sets with equal minima share it."""
    short = (grams >> _U(32)).astype(np.uint32)
    least = np.full(len(multipliers), 2**32 - 1, np.uint32)
    for at in range(0, len(short), 4096):
        least = np.minimum(least, (short[at : at + 4096, None] * multipliers).min(axis=0))
    rows = least.reshape(-1, BAND_ROWS).astype(_U)
    out = np.arange(len(rows), dtype=_U)
    for j in range(BAND_ROWS):
        out = mix(out * _U(0x9E3779B97F4A7C15) + rows[:, j])
    return out.view(np.int64)


def _features(k: int, n_bands: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    multipliers = np.random.default_rng(7).integers(0, 2**31, n_bands * BAND_ROWS).astype(np.uint32) * np.uint32(2) + np.uint32(1)
    for batch in batches:
        for part, texts in slices(batch):
            sizes, same, met, points = [], [], [], []
            for grams in gram_sets(texts, k):
                sizes.append(len(grams))
                same.append(int(mix(grams).sum().view(np.int64)) if len(grams) else None)
                met.append(_bands(grams, multipliers) if len(grams) else None)
                points.append(np.bincount((grams & _U(GROUPS - 1)).astype(np.int64), minlength=GROUPS).astype("<u4").tobytes() if len(grams) else None)
            columns = [*(part.column(c) for c in (*KEY, "id")), pa.array(sizes, pa.int64()), pa.array(same, pa.int64()), pa.array(met, pa.list_(pa.int64())), pa.array(points, pa.binary())]
            yield pa.record_batch(columns, [*KEY, "id", "size", "set", "bands", "point"])


def _tree(sizes: np.ndarray, points: np.ndarray) -> list[np.ndarray]:
    """Rows of each leaf: tiles by set size, then by the coordinate that
    varies most."""
    order = np.argsort(sizes, kind="stable")
    if len(order) <= LEAF:
        return [order]
    tile = LEAF * math.ceil(math.sqrt(len(order) / LEAF))
    widest = int(points.var(axis=0).argmax())
    leaves = []
    for at in range(0, len(order), tile):
        rows = order[at : at + tile]
        rows = rows[np.argsort(points[rows, widest], kind="stable")]
        leaves += [rows[i : i + LEAF] for i in range(0, len(rows), LEAF)]
    return leaves


def _margin(points: np.ndarray, sizes: np.ndarray, others: np.ndarray, other_sizes: np.ndarray, percent: int) -> np.ndarray:
    """By how much the bound on the shared n-grams exceeds what the
    similarity takes, relative to the sets' sizes; negative: too few."""
    shared = np.minimum(points[:, None, :], others[None, :, :]).sum(axis=2, dtype=np.int64)
    total = sizes[:, None] + other_sizes[None, :]
    return ((100 + percent) * shared - percent * total) / total


def _pairs_in(group: dict[str, np.ndarray], percent: int, nearest: bool) -> tuple[np.ndarray, np.ndarray]:
    """Rows (left, right) of one bucket that may be similar.  ``nearest``: for
    each row only its closest earlier one, enough to join a tight group."""
    sizes, points, side, label = (group[c] for c in ("size", "point", "side", "label"))
    leaves = _tree(sizes, points)
    tops = np.array([points[r].max(axis=0) for r in leaves])
    smallest, largest = (np.array([f(sizes[r]) for r in leaves]) for f in (np.min, np.max))
    crossed = side.min() != side.max()
    left, right = [], []
    for i, rows in enumerate(leaves):
        best = np.full(len(rows), -1.0)
        partner = np.full(len(rows), -1)
        bound = np.minimum(tops[: i + 1], tops[i]).sum(axis=1, dtype=np.int64)
        reachable = (100 + percent) * bound >= percent * (smallest[: i + 1] + smallest[i])
        reachable &= (100 * largest[: i + 1] >= percent * smallest[i]) & (100 * largest[i] >= percent * smallest[: i + 1])
        for j in np.flatnonzero(reachable):
            other = leaves[j]
            margin = _margin(points[rows], sizes[rows], points[other], sizes[other], percent)
            fits = (margin >= 0) & (label[rows][:, None] != label[other][None, :])
            if j == i:
                fits &= np.tri(len(rows), k=-1, dtype=bool)
            if crossed:
                fits &= side[rows][:, None] != side[other][None, :]
            if nearest:
                margin = np.where(fits, margin, -1.0)
                at = margin.argmax(axis=1)
                top = margin[np.arange(len(rows)), at]
                partner = np.where(top > best, other[at], partner)
                best = np.maximum(best, top)
            else:
                a, b = np.nonzero(fits)
                left.append(rows[a])
                right.append(other[b])
        if nearest:
            left.append(rows[partner >= 0])
            right.append(partner[partner >= 0])
    return np.concatenate(left), np.concatenate(right)


def _search(percent: int, nearest: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of sets from rows sorted by bucket; a bucket may span batches."""

    def found(table: pa.Table) -> pa.RecordBatch:
        column = lambda c: table.column(c).to_numpy()
        group_of = np.flatnonzero(np.concatenate([[True], (np.diff(column("band")) != 0) | (np.diff(column("low")) != 0) | (np.diff(column("high")) != 0)]))
        points = np.frombuffer(b"".join(table.column("point").to_pylist()), "<u4").reshape(-1, GROUPS)
        met = table.column("bands").combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
        size, side, label, sets, band = (column(c) for c in ("size", "side", "label", "set", "band"))
        a, b = [], []
        for low, high in zip(group_of, [*group_of[1:], table.num_rows], strict=True):
            if high - low > 1 and label[low:high].min() != label[low:high].max():
                x, y = _pairs_in({"size": size[low:high], "point": points[low:high], "side": side[low:high], "label": label[low:high]}, percent, nearest)
                if not nearest and len(x):
                    # A pair that meets in several bands is reported in the first.
                    first = (met[low + x] == met[low + y]).argmax(axis=1)
                    own = met[low + x, first] == band[low]
                    x, y = x[own], y[own]
                a.append(sets[low + x])
                b.append(sets[low + y])
        none = [np.empty(0, np.int64)]
        return pa.record_batch([pa.array(np.concatenate(a or none)), pa.array(np.concatenate(b or none))], ["a", "b"])

    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        rest = pa.concat_tables([rest, table]) if rest is not None else table
        keys = [rest.column(c).to_numpy() for c in ("band", "low", "high")]
        last = np.flatnonzero(np.any([k != k[-1] for k in keys], axis=0)) if rest.num_rows else []
        if len(last):
            cut = int(last[-1]) + 1
            yield found(rest.slice(0, cut))
            rest = rest.slice(cut)
    if rest is not None and rest.num_rows:
        yield found(rest)


def _key_bit() -> Column:
    return F.shiftrightunsigned(KEY[0], 64 - BITMAP_POWER)


def _wanted(known: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    has = bits_of(known)
    for batch in batches:
        yield batch.filter(pa.array(has[batch.column("bit").to_numpy()])).select([*KEY, "text"])


def _verified(k: int, percent: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, texts in slices(batch, "text_a"):
            keep = []
            for x, y in zip(gram_sets(texts, k), gram_sets(part.column("text_b"), k), strict=True):
                shared = len(x) + len(y) - len(np.union1d(x, y))
                keep.append((100 + percent) * shared >= percent * (len(x) + len(y)))
            yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def similar_groups(docs: DataFrame, k: int = 5, percent: int = 80, id_column: str = "doc_id") -> DataFrame:
    """For each row of ``docs`` (``text``) its id and key columns, ``size``
    (distinct ``k``-word shingles) and ``component``: the smallest id that it
    reaches over pairs whose Jaccard similarity is at least ``percent``.  Ids
    may repeat or be null, so groups can share that; ``root`` tells them apart.

    A-Z match in either case, words are divided by blanks.  A text with fewer
    than ``k`` words is one shingle; null and empty texts have none and
    are linked with nothing.  Null ids are in no component's name unless all
    are null.  Rows with equal sets belong together, however many there are.
    """
    n_bands = bands(percent)
    rows = keyed(docs, id_column).select(*KEY, F.col(id_column).alias("id"), F.col("text").cast("binary").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    features = written(rows.mapInArrow(functools.partial(_features, k, n_bands), f"{KEY[0]} bigint, {KEY[1]} int, id {kind}, size bigint, set bigint, bands array<bigint>, point binary"), "grams")
    sets = written(features.filter("size > 0").groupBy("set").agg(*(F.first(c).alias(c) for c in ("size", "bands", "point")), F.min(F.struct(*KEY)).alias("row")), "sets")

    by_band = sets.select("set", F.explode("bands").alias("band"))
    crowds = written(by_band.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1"), "bands")
    met = written(by_band.join(crowds, "band"), "buckets").withColumn("label", F.col("set"))
    labelled = lambda rows, labels: rows.drop("label").join(labels.toDF("set", "label"), "set", "left").withColumn("label", F.coalesce("label", "set"))
    block = lambda seed, n: F.pmod(F.xxhash64("set", F.lit(seed)), F.greatest(F.ceil(n / BLOCK), F.lit(1)))
    upto = lambda n: F.when(n > 0, F.sequence(F.lit(0).cast("bigint"), n - 1))

    def one_block_each(rows: DataFrame, seed: int) -> DataFrame:
        own = block(seed, F.col("n"))
        return rows.select("set", "band", "label", own.alias("side"), own.alias("low"), own.alias("high"))

    def all_blocks(rows: DataFrame) -> DataFrame:
        """Groups in which each two sets of a bucket meet, but for two of the
        component that holds most of a large bucket."""
        sizes = rows.filter(F.col("n") > BLOCK).groupBy("band", "label").agg(F.count("*").alias("size"))
        main = written(sizes.groupBy("band").agg(F.max(F.struct("size", "label")).alias("main")), "main-groups")
        rows = rows.join(main, "band", "left")
        in_main, size = F.coalesce(F.col("label") == F.col("main.label"), F.lit(False)), F.coalesce("main.size", F.lit(0))
        mains, others = F.ceil(size / BLOCK), F.ceil((F.col("n") - size) / BLOCK)
        rows = rows.select("set", "band", "label", in_main.alias("in_main"), mains.alias("mains"), others.alias("others"), F.when(in_main, block(2, size)).otherwise(block(2, F.col("n") - size)).alias("own"))
        group = lambda low, high: F.struct(low.cast("bigint").alias("low"), high.cast("bigint").alias("high"))
        with_main = F.transform(upto(F.col("others")), lambda i: group(-1 - F.col("own"), i))
        with_rest = F.transform(upto(F.col("others")), lambda i: group(F.least("own", i), F.greatest("own", i)))
        with_rest = F.concat(with_rest, F.coalesce(F.transform(upto(F.col("mains")), lambda i: group(-1 - i, F.col("own"))), F.array().cast("array<struct<low:bigint,high:bigint>>")))
        side = F.when(F.col("in_main"), F.lit(-1)).otherwise(F.col("own"))
        return rows.select("set", "band", "label", side.alias("side"), F.explode(F.when(F.col("in_main"), with_main).otherwise(with_rest)).alias("g")).select("set", "band", "label", "side", "g.*")

    def candidates(groups: DataFrame, nearest: bool) -> DataFrame:
        """Pairs of sets that may be similar: all of those between two
        components or, with ``nearest``, enough to join tight groups."""
        points = groups.join(sets.select("set", "size", "bands", "point"), "set")
        points = points.repartition("band", "low", "high").sortWithinPartitions("band", "low", "high")
        return points.mapInArrow(functools.partial(_search, percent, nearest), "a bigint, b bigint").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def verified(pairs: DataFrame) -> DataFrame:
        needed = pairs.select(F.col("a").alias("set")).union(pairs.select("b")).distinct()
        needed = written(needed.join(sets, "set").select("set", "row.*"), "needed")
        # Only texts that a pair needs are dealt out by key.
        wanted = bitmap(needed.select(_key_bit().alias("bit")), "bit")
        some = rows.select(*KEY, _key_bit().alias("bit"), "text").mapInArrow(functools.partial(_wanted, wanted), f"{KEY[0]} bigint, {KEY[1]} int, text binary")
        texts = written(some.join(needed, KEY).select("set", "text").dropDuplicates(["set"]), "texts")
        both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
        return written(both.mapInArrow(functools.partial(_verified, k, percent), "a bigint, b bigint"), "similar")

    pairs = written(candidates(one_block_each(met, 0), True), "pairs")
    near = verified(pairs)
    if crowds.filter(F.col("n") > BLOCK).count():
        crowded = labelled(met.filter(F.col("n") > BLOCK), components(near))
        more = written(candidates(one_block_each(crowded, 1), True).join(pairs, ["a", "b"], "left_anti"), "pairs")
        pairs, near = pairs.union(more), near.union(verified(more))
    others = written(candidates(all_blocks(labelled(met, components(near))), False).join(pairs, ["a", "b"], "left_anti"), "pairs")
    found = components(near.union(verified(others)))
    members = features.select(*KEY, "id", "size", "set").join(found.toDF("set", "root"), "set", "left").withColumn("root", F.coalesce("root", "set"))
    members = written(members.select(*KEY, "id", "size", "root"), "members")
    # Written first, so that the join can split a very large group.
    names = written(members.filter("root IS NOT NULL").groupBy("root").agg(F.min("id").alias("component")), "names")
    return members.join(names, "root", "left").select(*KEY, F.col("id").alias(id_column), "size", F.coalesce("component", "id").alias("component"), "root")


def one_of_each(docs: DataFrame, k: int = 5, percent: int = 80, id_column: str = "doc_id") -> DataFrame:
    """``docs`` with one row of each group of :func:`similar_groups`, that with
    the smallest id, and all rows without words.  Columns stay as they were."""
    groups = similar_groups(docs, k, percent, id_column)
    least = F.min(F.struct(F.col(id_column).isNull().alias("no_id"), F.col(id_column).alias("id"), *KEY)).alias("row")
    kept = groups.filter("size > 0").groupBy("root").agg(least).select(*(f"row.{k}" for k in KEY))
    kept = written(kept.union(groups.filter("size = 0").select(*KEY)).distinct(), "kept")
    # Rows equal in id and text share their key, and one of them is enough.
    return keyed(docs, id_column).join(kept, KEY, "left_semi").dropDuplicates(KEY).select(*docs.columns)
