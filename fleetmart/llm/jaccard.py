"""Similarity join of texts on word n-grams, by vertical partitioning.

Two texts link when the Jaccard similarity of their sets of five-word shingles
reaches a threshold.  The shingles have one global order: by hash, with the most
frequent ones last.  The join has three parts:

* Candidates.  Linked sets share a shingle among the first few of each, so only
  that prefix of every set is shuffled.  Texts with equal sets are one node.
* Overlaps.  The order is cut into fragments.  Each fragment's overlap of a pair
  is counted on its own and the counts are summed per pair, so one long text
  never has to fit one task.
* Groups.  Each node is first compared with a few nodes that share much of its
  prefix.  After that only pairs between different groups remain to be compared,
  so thousands of near copies cost thousands of comparisons and not millions, and
  no link between groups is missed.

Nodes and shingles are 64-bit hashes.  Defined results: a text that is null or
has no word has an empty set and links with nothing; one with fewer words than a
shingle has its whole word sequence as its only element; rows that repeat an id
are separate texts; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmart.llm.arrays import mix, text_slices
from fleetmart.llm.staging import stage
from fleetmart.operators.graph import connected_components

FRAGMENTS = 8  # the top three bits of the hash
#: Texts to compare are picked by a broadcast list of up to this many keys, else by a shuffle.
MAX_BROADCAST_KEYS = 2_000_000
#: Frequent shingles that the order puts last.  More of them would only save comparisons.
MAX_COMMON = 1 << 17
#: A shingle is frequent when so many texts hold it, counting batches where it repeats.
COMMON_TEXTS = 8
#: Comparisons of a node in one sampled turn.
PARTNERS = 4
#: Texts on each side of a blockwise comparison; shingles of more texts than that are compared so.
BLOCK = 128
#: All remaining pairs are compared once there are at most so many per prefix entry.
PAIRS_PER_ENTRY = 10


def _multipliers(width: int) -> np.ndarray:
    return mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    factors = _multipliers(width)
    for _, _, words in text_slices(column):
        hashes = words.hashes
        runs = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
        for k in range(width):
            runs += hashes[k: k + len(runs)] * factors[k]
        runs = mix(runs)
        for start, end in zip(words.first[:-1], words.first[1:]):
            if end - start >= width:
                yield np.unique(runs[start: end - width + 1])
            elif end > start:
                short = hashes[start:end] * factors[: end - start]
                yield mix(short.sum(dtype=np.uint64, keepdims=True) + np.uint64(end - start))
            else:
                yield np.empty(0, np.uint64)


def _node(shingles: np.ndarray) -> int:
    """One hash for the whole set."""
    return int(mix(mix(shingles + np.uint64(1)).sum(dtype=np.uint64, keepdims=True)).view(np.int64)[0])


def common_shingles(documents: DataFrame, width: int) -> np.ndarray:
    """Hashes of shingles that many texts hold, most frequent first cut, sorted."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column(0), width))
            values, counts = np.unique(np.concatenate(sets) if sets else np.empty(0, np.uint64), return_counts=True)
            often = counts > 1
            yield pa.RecordBatch.from_arrays([pa.array(values[often].view(np.int64)), pa.array(counts[often])], ["shingle", "n"])

    counts = documents.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = counts.where(F.col("n") >= COMMON_TEXTS).orderBy(F.desc("n"), "shingle").limit(MAX_COMMON).select("shingle").toArrow()
    return np.sort(top.column(0).to_numpy().view(np.uint64))


def _prefixes(documents: DataFrame, common: np.ndarray, width: int, percent: int) -> DataFrame:
    """Per text: ``n_shingles``, ``node`` and ``prefix``, the part of its ordered
    set in which it must meet any set it links with."""
    shared = documents.sparkSession.sparkContext.broadcast(common)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = shared.value
        for batch in batches:
            sizes, nodes, prefixes = [], [], []
            for shingles in shingle_sets(batch.column("text"), width):
                size = len(shingles)
                sizes.append(size)
                nodes.append(_node(shingles) if size else None)
                if len(common) and size:
                    at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
                    late = common[at] == shingles
                    shingles = np.concatenate([shingles[~late], shingles[late]])
                prefixes.append(shingles[: size - -(-percent * size // 100) + 1 if size else 0].view(np.int64))
            offsets = np.concatenate([[0], np.cumsum([len(p) for p in prefixes])]).astype(np.int32)
            flat = np.concatenate(prefixes) if prefixes else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                 pa.ListArray.from_arrays(offsets, flat)], ["doc_id", "text_key", "n_shingles", "node", "prefix"])

    keyed = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    kind = dict(documents.dtypes)["doc_id"]
    return keyed.mapInArrow(run, f"doc_id {kind}, text_key long, n_shingles long, node long, prefix array<long>")


def _fragments(documents: DataFrame, keys: DataFrame, width: int) -> DataFrame:
    """Shingles of the texts in ``keys``, one row per node and fragment of the order.

    Inside a fragment 32 more bits of the hash tell shingles apart.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cuts = np.array([(i << 64) // FRAGMENTS for i in range(1, FRAGMENTS)], np.uint64)
        for batch in batches:
            nodes, parts, pieces = [], [], []
            for shingles in shingle_sets(batch.column(0), width):
                for part, piece in enumerate(np.split(shingles, np.searchsorted(shingles, cuts))):
                    if len(piece):
                        nodes.append(_node(shingles))
                        parts.append(part)
                        pieces.append(np.unique((piece >> np.uint64(29)).astype(np.uint32)).view(np.int32))
            offsets = np.concatenate([[0], np.cumsum([len(p) for p in pieces])]).astype(np.int32)
            flat = np.concatenate(pieces) if pieces else np.empty(0, np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes, pa.int64()), pa.array(parts, pa.int32()), pa.ListArray.from_arrays(offsets, flat)],
                ["node", "part", "shingles"])

    few = keys.limit(MAX_BROADCAST_KEYS + 1).count() <= MAX_BROADCAST_KEYS
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key")).alias("t")
    keys = (F.broadcast(keys) if few else keys).alias("k")
    same = (F.col("t.text_key") == F.col("k.text_key")) & F.col("t.doc_id").eqNullSafe(F.col("k.doc_id"))
    pieces = stage(texts.join(keys, same, "left_semi").select("text").mapInArrow(run, "node long, part int, shingles array<int>"), "fragments")
    # Only rows that repeat both id and text are here twice.
    repeated = pieces.groupBy("node", "part").count().where("count > 1").limit(1).count()
    return stage(pieces.dropDuplicates(["node", "part"]), "fragments") if repeated else pieces


def linked_pairs(pairs: DataFrame, fragments: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``, sizes ``n_a``, ``n_b``) whose summed overlap reaches the threshold."""
    left = fragments.select(F.col("node").alias("a"), "part", F.col("shingles").alias("s"))
    right = fragments.select(F.col("node").alias("b"), "part", F.col("shingles").alias("t"))
    counted = pairs.join(left, "a").join(right, ["b", "part"]).select(
        "a", "b", "n_a", "n_b", F.size(F.array_intersect("s", "t")).alias("overlap")
    )
    summed = counted.groupBy("a", "b", "n_a", "n_b").agg(F.sum("overlap").alias("overlap"))
    return summed.where(F.col("overlap") * 100 >= (F.col("n_a") + F.col("n_b") - F.col("overlap")) * percent).select("a", "b")


def _members(signed: DataFrame) -> DataFrame:
    """Prefix entries (``shingle``, ``node``, size ``n``, place ``at`` in the order) of
    shingles that several nodes share."""
    entries = signed.select("node", F.col("n_shingles").cast("int").alias("n"), F.posexplode("prefix").alias("at", "shingle"))
    short = F.hash("node")
    met = entries.groupBy("shingle").agg(F.min(short).alias("low"), F.max(short).alias("high")).where("low < high")
    return stage(entries.join(met, "shingle", "left_semi").distinct(), "members")


def _can_link(percent: int) -> F.Column:
    """Whether sets of sizes ``n_a`` and ``n_b`` that first meet at places ``at_a`` and
    ``at_b`` of the order can still overlap enough."""
    rest = F.least(F.col("n_a") - F.col("at_a"), F.col("n_b") - F.col("at_b"))
    return rest * (100 + percent) >= (F.col("n_a") + F.col("n_b")) * percent


def _mixed(members: DataFrame, groups: DataFrame | None) -> DataFrame:
    """Entries of shingles that nodes of several groups share, with the node's
    ``group`` and the shingle's largest one, ``main``."""
    if groups is None:
        return members.select("*", F.col("node").alias("group"), F.lit(None).cast("long").alias("main"))
    placed = members.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node")).drop("component")
    counts = placed.groupBy("shingle", "group").count()
    main = counts.groupBy("shingle").agg(
        F.max_by("group", F.struct("count", "group")).alias("main"), F.count("*").alias("groups"),
        F.sum("count").alias("entries"), F.max("count").alias("largest"))
    return stage(placed.join(main.where("groups > 1").drop("groups"), "shingle"), "mixed")


def _sampled_pairs(mixed: DataFrame, percent: int, turn: int) -> DataFrame:
    """A few partners for each node outside the main group.

    Every shingle names two of its nodes by hash, others in each turn.  A node is
    paired with those that most of its shingles name.
    """
    rank = F.xxhash64("node", "shingle", F.lit(turn))
    named = F.struct(rank.alias("rank"), "node", "n", "at", "group")
    pool = mixed.where("main IS NULL OR group = main")
    hubs = pool.groupBy("shingle").agg(F.min(named).alias("low"), F.max(named).alias("high"))
    seekers = mixed.where("main IS NULL OR group != main").join(hubs, "shingle")
    tied = seekers.select(F.col("node").alias("a"), F.col("n").alias("n_a"), F.col("at").alias("at_a"), "group", F.explode(F.array("low", "high")).alias("hub"))
    tied = tied.where("hub.group != group").select("a", "n_a", "at_a", F.col("hub.node").alias("b"), F.col("hub.n").alias("n_b"), F.col("hub.at").alias("at_b"))
    tied = tied.where(_can_link(percent)).groupBy("a", "n_a", "b", "n_b").count()
    best = F.slice(F.sort_array(F.collect_list(F.struct("count", F.xxhash64("a", "b").alias("h"), "b", "n_b")), asc=False), 1, PARTNERS)
    return _ordered(tied.groupBy("a", "n_a").agg(best.alias("x")).select("a", "n_a", F.explode("x").alias("x")).select("a", "n_a", "x.b", "x.n_b"))


def _all_pairs(mixed: DataFrame, percent: int) -> DataFrame:
    """Every pair of different groups that shares one of these prefix shingles.

    Nodes of a shingle's main group are only paired with nodes outside it.
    """
    left = mixed.where("group != main").select("shingle", F.col("node").alias("a"), F.col("n").alias("n_a"), F.col("at").alias("at_a"), F.col("group").alias("g"))
    right = mixed.select("shingle", F.col("node").alias("b"), F.col("n").alias("n_b"), F.col("at").alias("at_b"), "group", "main")
    return _ordered(left.join(right, "shingle").where("g != group AND (group = main OR a < b)").where(_can_link(percent)))


def _links_in_blocks(mixed: DataFrame, fragments: DataFrame, percent: int) -> DataFrame:
    """Links between groups among nodes that share frequent prefix shingles.

    Nodes that such shingles connect form a cluster.  Those outside its largest
    group are compared with all of it, block by block: a task holds two blocks of
    sets, gets all overlaps from one matrix product, and returns one link for each
    node and group it reaches.
    """
    hubs = mixed.groupBy("shingle").agg(F.min("node").alias("hub"))
    clusters = connected_components(mixed.join(hubs, "shingle").select("node", "hub"), "node", "hub")
    nodes = stage(mixed.select("node", "n", "group").distinct().join(clusters.withColumnRenamed("component", "cluster"), "node"), "clusters")
    sizes = nodes.groupBy("cluster", "group").count().groupBy("cluster").agg(
        F.max_by("group", F.struct("count", "group")).alias("main"), F.sum("count").alias("all"), F.max("count").alias("largest"))
    sizes = sizes.where("all > largest")
    blocks = lambda count: F.ceil(count / BLOCK).cast("int")
    sized = nodes.join(sizes, "cluster").select(
        "cluster", "node", "n", "group", "main", blocks(F.col("all") - F.col("largest")).alias("lefts"), blocks(F.col("all")).alias("rights"))
    own = lambda count: F.pmod(F.xxhash64("node"), F.col(count)).cast("int")
    span = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    left = sized.where("group != main").select("cluster", own("lefts").alias("l"), span("rights").alias("r"), F.lit(True).alias("seeks"), "node", "n", "group")
    right = sized.select("cluster", span("lefts").alias("l"), own("rights").alias("r"), F.lit(False).alias("seeks"), "node", "n", "group")

    def compare(table: pa.Table) -> pa.Table:
        sides = []
        for seeks in (True, False):
            rows = table.filter(pc.equal(table.column("seeks"), seeks)).combine_chunks()
            node, first, place = np.unique(rows.column("node").to_numpy(), return_index=True, return_inverse=True)
            lists = rows.column("shingles").combine_chunks()
            sides.append((node, rows.column("n").to_numpy()[first], rows.column("group").to_numpy()[first],
                          np.repeat(place, lists.value_lengths().to_numpy()), lists.flatten().to_numpy().view(np.uint32)
                          + (np.repeat(rows.column("part").to_numpy(), lists.value_lengths().to_numpy()).astype(np.uint64) << np.uint64(32))))
        both = np.intersect1d(sides[0][4], sides[1][4])
        overlap = np.zeros((len(sides[0][0]), len(sides[1][0])), np.float32)
        for at in range(0, len(both), 1 << 14):
            part, present = both[at: at + (1 << 14)], []
            for node, _, _, owner, shingle in sides:
                column = np.minimum(np.searchsorted(part, shingle), len(part) - 1)
                hit = part[column] == shingle
                matrix = np.zeros((len(node), len(part)), np.float32)
                matrix[owner[hit], column[hit]] = 1
                present.append(matrix)
            overlap += present[0] @ present[1].T
        (a, n_a, group_a, _, _), (b, n_b, group_b, _, _) = sides
        linked = overlap * 100 >= (n_a[:, None] + n_b[None, :] - overlap) * percent
        i, j = np.nonzero(linked & (group_a[:, None] != group_b[None, :]))
        _, one = np.unique(np.stack([i, group_b[j]]), axis=1, return_index=True)
        return pa.table({"a": a[i[one]], "b": b[j[one]]})

    texts = left.union(right).join(fragments, "node")
    return texts.groupBy("cluster", "l", "r").applyInArrow(compare, "a long, b long")


def _ordered(pairs: DataFrame) -> DataFrame:
    """Distinct pairs with the smaller node first."""
    ends = F.array_sort(F.array(F.struct(F.col("a").alias("node"), F.col("n_a").alias("n")), F.struct(F.col("b").alias("node"), F.col("n_b").alias("n"))))
    return pairs.select(ends.alias("x")).select(
        F.col("x")[0]["node"].alias("a"), F.col("x")[1]["node"].alias("b"), F.col("x")[0]["n"].alias("n_a"), F.col("x")[1]["n"].alias("n_b")
    ).distinct()


def _link_groups(members: DataFrame, fragments: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``component`` of every node with a link.

    Turns of sampled comparisons merge most groups at a cost in proportion to the
    entries.  When few pairs between groups remain, or a turn finds few new links, all
    of them are compared, which makes the result exact.
    """
    links, groups, turn, total = None, None, 0, 0
    entries = members.count()
    while True:
        mixed = _mixed(members, groups)
        last = False
        if turn:
            left = mixed.select("shingle", "entries", "largest").distinct().agg(F.sum(F.expr("(entries - largest) * entries"))).first()[0] or 0
            last = found * 20 <= total or left <= PAIRS_PER_ENTRY * entries
        pairs = _all_pairs(mixed.where(F.col("entries") <= BLOCK), percent) if last else _sampled_pairs(mixed, percent, turn)
        new = linked_pairs(pairs, fragments, percent)
        if last:
            new = new.union(_links_in_blocks(mixed.where(F.col("entries") > BLOCK), fragments, percent))
        new = stage(new, "links")
        found = new.count()
        total += found
        links = new if links is None else links.union(new)
        if found or groups is None:
            groups = connected_components(links, "a", "b")
        if last:
            return groups
        turn += 1


def similarity_groups(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``documents``: ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest id that links reach, its own included."""
    signed = stage(_prefixes(documents, common_shingles(documents, width), width, percent), "prefixes")
    members = _members(signed)
    keys = signed.join(members.select("node").distinct(), "node", "left_semi").groupBy("node").agg(F.min(F.struct("text_key", "doc_id")).alias("k"))
    fragments = _fragments(documents, keys.select("k.*"), width)
    groups = _link_groups(members, fragments, percent)

    placed = signed.select("doc_id", "n_shingles", "node").join(groups, "node", "left").withColumn("group", F.coalesce("component", "node"))
    smallest = placed.where("group IS NOT NULL").groupBy("group").agg(F.min("doc_id").alias("smallest"))
    return placed.join(smallest, "group", "left").select(
        "doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id")
    )
