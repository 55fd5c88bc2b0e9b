"""Similar sets at scale: keys that several sets share, and links inside groups of candidates.

Sets belong to nodes, which are 64-bit hashes of the texts they come from. Groups of any size are
compared in chunks of bounded size. All tables grow with the corpus, so they are joined by sort-merge
joins; a broadcast would build its table in the driver's memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwright.operators.components import connected_components
from shopwright.session import shared_dir, store

#: Keys a task gathers before it deals them out.
DEALT_AT_ONCE = 1_500_000
#: Members of a group compared in one task.
CHUNK_MEMBERS = 256
#: As many nodes outside its largest component are compared with a whole group.
MOST_OTHERS = 4 * CHUNK_MEMBERS
#: One in so many groups is compared before the others.
FIRST_OF_GROUPS = 4
ROWS_PER_BATCH = 256
#: Hash functions of set signatures, which hold one bit for each. Of sets that are 80 % alike, one pair in a billion differs in more than MOST_DIFFERENT.
SIGNATURE_FACTORS = np.random.default_rng(11).integers(1 << 20, 1 << 32, 256, "u4") | np.uint32(1)
MOST_DIFFERENT = 58
MIX = np.uint64(0x9E3779B97F4A7C15)


def keep_freed_memory() -> None:
    """Have this worker reuse the memory of freed arrays; giving it back each time takes longer than the work on small ones.

    The C library raises its limits for doing so once a block of this size has been freed.
    """
    np.empty(31 << 20, "u1")


def shared_keys(texts: DataFrame, keys_of: Callable[[list[str]], list[tuple[np.ndarray, int]]]) -> DataFrame:
    """``token, node, size`` of the keys that at least two different nodes have; some rows repeat.

    ``texts`` has ``node, text``; ``keys_of`` gives each text's keys and the size of its set.
    Tasks deal out their keys as packed arrays, one for each range of keys. A key that a task
    itself finds in several nodes is known to be shared: it sends one of them to the key's
    range and passes on the others, so a range gets no more rows of one key than there are tasks.
    """
    ranges = 2 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    width = np.uint64((1 << 64) // ranges + 1)
    known = np.dtype([("token", "u8"), ("node", "i8"), ("size", "u4"), ("texts", "u4")])

    def planes(rows: np.ndarray) -> bytes:
        # All first bytes, then all second bytes, and so on, which compresses much better.
        return rows.view("u1").reshape(-1, known.itemsize).T.tobytes()

    def from_planes(data: bytes) -> np.ndarray:
        return np.ascontiguousarray(np.frombuffer(data, "u1").reshape(known.itemsize, -1).T).view(known).ravel()

    def deal(parts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        rows = np.concatenate(parts)
        rows = rows[np.argsort(rows["token"])]
        first = np.ones(len(rows), bool)
        first[1:] = rows["token"][1:] != rows["token"][:-1]
        starts = np.flatnonzero(first)
        rows["texts"][starts] = np.diff(np.append(starts, len(rows)))
        passed = rows[~first]
        rows = rows[first]
        ends = np.searchsorted(rows["token"] // width, np.arange(ranges), "right")
        dealt = [(i, planes(part)) for i, part in enumerate(np.split(rows, ends[:-1])) if len(part)]
        spread = int(rows["node"][0]) if len(rows) else 0
        dealt += [((spread + i) % ranges, planes(part)) for i, part in enumerate(np.array_split(passed, len(passed) // 20_000 + 1)) if len(part)]
        yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in dealt], pa.int32()), pa.array([x for _, x in dealt], pa.binary())], ["range", "rows"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep_freed_memory()
        parts, held, seen = [], 0, set()
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_PER_BATCH):
                batch = whole.slice(start, ROWS_PER_BATCH)
                # A text that repeats has its keys dealt out once.
                new = {node: row for row, node in enumerate(batch.column(0).to_pylist()) if node not in seen}
                if not new:
                    continue
                seen.update(new)
                batch = batch.take(pa.array(new.values(), pa.int64()))
                for node, (keys, size) in zip(batch.column(0).to_pylist(), keys_of(batch.column(1).to_pylist()), strict=True):
                    part = np.zeros(len(keys), known)
                    part["token"], part["node"], part["size"] = keys, node, size
                    parts.append(part)
                    held += len(part)
                if held > DEALT_AT_ONCE:
                    yield from deal(parts)
                    parts, held, seen = [], 0, set()
        if held:
            yield from deal(parts)

    def gather(dealt: pd.DataFrame) -> pd.DataFrame:
        rows = np.concatenate([from_planes(x) for x in dealt["rows"]])
        rows = rows[np.argsort(rows["token"])]
        # Shared: known to be in several texts, or next to a row of another text.
        same = rows["token"][1:] == rows["token"][:-1]
        starts = np.flatnonzero(np.append(True, ~same))
        several = (rows["texts"] > 1) | (rows["texts"] == 0)
        several[1:] |= same & (rows["node"][1:] != rows["node"][:-1])
        rows = rows[np.repeat(np.maximum.reduceat(several, starts), np.diff(np.append(starts, len(rows))))]
        return pd.DataFrame({"token": rows["token"].astype("i8"), "node": rows["node"], "size": rows["size"].astype("i8")})

    dealt = texts.select("node", "text").mapInArrow(read, "range int, rows binary")
    return dealt.groupBy("range").applyInPandas(gather, "token long, node long, size long")


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order; much faster than numpy's own function on short arrays."""
    values = np.sort(values)
    new = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    return values[new]


def with_packed_sets(batches: Iterator[pa.RecordBatch], packed: Callable[[list], list[bytes]]) -> Iterator[pa.RecordBatch]:
    """The batches in small parts, with the set of each text in place of the text, which is the last column."""
    for whole in batches:
        for start in range(0, whole.num_rows, ROWS_PER_BATCH):
            batch = whole.slice(start, ROWS_PER_BATCH)
            sets = pa.array(packed(batch.column(batch.num_columns - 1).to_pylist()), pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], sets], batch.schema.names)


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[list[pa.RecordBatch]]:
    """The rows of each group in turn, from rows sorted by their first ``keys`` columns of whole numbers."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(i).to_numpy().astype("i8") for i in range(keys)], 1)
        starts = np.flatnonzero(np.append(True, (values[1:] != values[:-1]).any(1)))
        for start, end in zip(starts, np.append(starts[1:], batch.num_rows), strict=True):
            if last is not None and (values[start] != last).any():
                yield held
                held = []
            held.append(batch.slice(start, end - start))
            last = values[start]
    if held:
        yield held


def link_groups(members: DataFrame, keys: list[str], percent: int, packed: Callable[[list], list[bytes]] | None = None) -> DataFrame:
    """``src, dst`` of enough links to connect the similar nodes in each group; ``members`` has ``keys``, ``node`` and ``tokens``."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep_freed_memory()
        pairs: list[tuple[int, int]] = []
        for group in sorted_groups(with_packed_sets(batches, packed) if packed else batches, len(keys)):
            sets = dict(zip(*([x for part in group for x in part.column(i).to_pylist()] for i in (-2, -1)), strict=True))
            if len(sets) > 1:
                pairs += links_within(np.array(list(sets), "i8"), [np.frombuffer(x, "u8") for x in sets.values()], percent)
        columns = np.array(pairs, "i8").reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([pa.array(columns[:, 0]), pa.array(columns[:, 1])], ["src", "dst"])

    return members.select(*keys, "node", "tokens").repartition(*keys).sortWithinPartitions(*keys).mapInArrow(link, "src long, dst long")


def links_within(nodes: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Enough links between the similar sets to connect them. Each set is sorted."""
    if len(sets) == 2:
        union = len(distinct(np.concatenate(sets)))
        return [(nodes[0], nodes[1])] if 100 * (len(sets[0]) + len(sets[1]) - union) >= percent * union else []
    sizes = np.array([len(x) for x in sets], "f8")
    token, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes.astype("i8"))
    order = np.argsort(token, kind="stable")
    token, owner = token[order], owner[order]
    number = np.cumsum(np.append(False, token[1:] != token[:-1]))
    several = np.bincount(number)[number] > 1
    number, owner = np.unique(number[several], return_inverse=True)[1], owner[several]
    common = np.zeros((len(sets), len(sets)))
    for start in range(0, int(number.max(initial=-1)) + 1, 4096):
        low, high = np.searchsorted(number, [start, start + 4096])
        held = np.zeros((len(sets), 4096), "f4")
        held[owner[low:high], number[low:high] - start] = 1
        common += held @ held.T
    similar = 100 * common >= percent * (sizes[:, None] + sizes - common)
    return [(nodes[a], nodes[b]) for tree in spanning_forest(similar) for a, b in tree]


def spanning_forest(linked: np.ndarray) -> Iterator[list[tuple[int, int]]]:
    """The links of a tree for every connected part of a square matrix of links, found by walking from each member not reached yet."""
    left = linked.any(1)
    for root in np.flatnonzero(left).tolist():
        stack, tree = [root] if left[root] else [], []
        left[root] = False
        while stack:
            at = stack.pop()
            reached = np.flatnonzero(linked[at] & left).tolist()
            left[reached] = False
            stack += reached
            tree += [(at, x) for x in reached]
        if tree:
            yield tree


def connected_parts(linked: np.ndarray) -> list[list[int]]:
    """The members of every connected part of a square matrix of links, but for single ones."""
    if len(linked) == 2:
        return [[0, 1]] if linked[0, 1] else []
    return [[tree[0][0], *(x for _, x in tree)] for tree in spanning_forest(linked)]


def chunk_of(node: Column, members: Column) -> Column:
    """Which of the chunks of a group with so many members a node belongs to."""
    return F.pmod(F.xxhash64(node, F.lit("chunk")), F.ceil(members / CHUNK_MEMBERS)).cast("int")


def links_in_groups(keyed: DataFrame, sets: DataFrame, percent: int, packed: Callable[[list], list[bytes]] | None = None, screened: bool = False) -> DataFrame:
    """Links between similar nodes of the same group. All chunks of a large group also hold its first chunk.

    ``keyed`` has distinct ``node, group``. ``sets`` has ``node, tokens``, the sorted
    64-bit members of its set; if they are still to be made, ``packed`` makes them. Groups with the same members are compared once.
    If ``keyed`` also has the ``component`` that each node is known to be in, groups within one component are left out.
    If ``screened``, only nodes with close signatures are compared in full, so a set isn't sent to each of the many
    groups that it is in by chance. This misses one in a billion of the pairs that are just similar enough.
    """
    component = "component" if "component" in keyed.columns else "node"
    groups = keyed.groupBy("group").agg(F.count(F.lit(1)).alias("members"), F.bit_xor(F.xxhash64("node")).alias("who"), (F.min(component) != F.max(component)).alias("open"))
    groups = groups.where("open").drop("open")
    groups = groups.groupBy("members", "who").agg(F.min("group").alias("group")).drop("who")
    own = chunk_of(F.col("node"), F.col("members"))
    chunks = F.when(own == 0, F.sequence(F.lit(0), F.ceil(F.col("members") / CHUNK_MEMBERS).cast("int") - 1)).otherwise(F.array(own))
    placed = keyed.join(groups.hint("merge"), "group").select("node", F.col(component).alias("component"), "group", F.explode(chunks).alias("chunk"))
    placed = placed.select("group", F.col("chunk").alias("low"), F.lit(0).alias("high"), "node", "component")
    if screened:
        path = shared_dir(keyed.sparkSession, "near-in-groups")
        placed = store(near_signatures(placed, sets.select("node", F.col("node").alias("component"), "tokens"), packed), path)
    return link_groups(placed.drop("component").join(sets.select("node", "tokens").hint("merge"), "node"), ["group", "low", "high"], percent, packed)


def similar_components(grouped: DataFrame, sets: DataFrame, percent: int, packed: Callable[[list], list[bytes]]) -> DataFrame:
    """``node, component`` of the nodes that are similar to another one in a group; ``grouped`` has ``node, groups``, a list of groups.

    Copies of one text share most of their groups, and any of these connects them. So the nodes of a part of all groups
    are compared first, and then only those of the groups that still hold several components.
    """
    path = shared_dir(grouped.sparkSession, "similar-components")
    early = F.pmod(F.xxhash64("group"), F.lit(FIRST_OF_GROUPS)) == 0
    first = grouped.select("node", F.explode("groups").alias("group")).where(early)
    parts = connected_components(store(links_in_groups(first, sets, percent, packed, screened=True), f"{path}/first"))
    known = grouped.join(parts.hint("merge"), "node", "left").select("node", F.coalesce("component", "node").alias("component"), F.explode("groups").alias("group"))
    links = store(links_in_groups(known.where(~early), sets, percent, packed, screened=True), f"{path}/others")
    parts = connected_components(parts.select(F.col("node").alias("src"), F.col("component").alias("dst")).union(links))
    more = store(links_across_chunks(grouped.select("node", F.explode("groups").alias("group")), sets, parts, percent, packed), f"{path}/more")
    return parts if more.isEmpty() else connected_components(parts.select(F.col("node").alias("src"), F.col("component").alias("dst")).union(more))


def links_across_chunks(keyed: DataFrame, sets: DataFrame, parts: DataFrame, percent: int, packed: Callable[[list], list[bytes]]) -> DataFrame:
    """The links that :func:`links_in_groups` can miss: between nodes in different chunks of a large group.

    ``parts`` has the ``node, component`` that these make. Most nodes of a large group are in one component by now, and the
    others are compared with all. Where too many are left for that, nodes are compared by their rarest members.
    """
    large = keyed.groupBy("group").agg(F.count(F.lit(1)).alias("members")).where(F.col("members") > CHUNK_MEMBERS).select("group")
    if large.isEmpty():
        return parts.select(F.col("node").alias("src"), F.col("component").alias("dst")).limit(0)
    path = shared_dir(keyed.sparkSession, "across-chunks")
    placed = keyed.join(large.hint("merge"), "group").join(parts.hint("merge"), "node", "left").select("group", "node", F.coalesce("component", "node").alias("component"))
    per_component = placed.groupBy("group", "component").agg(F.count(F.lit(1)).alias("members"))
    others = per_component.groupBy("group").agg((F.sum("members") - F.max("members")).alias("others")).where("others > 0")
    placed = store(placed.join(others.hint("merge"), "group"), f"{path}/placed")
    nodes = placed.groupBy("node", "component").agg(F.max("others").alias("others"))
    nodes = store(nodes.join(sets.select("node", "tokens").hint("merge"), "node"), f"{path}/nodes")
    links = links_to_largest(placed.where(F.col("others") <= MOST_OTHERS).drop("others"), nodes, percent, packed, screened=True)
    many = nodes.where(F.col("others") > MOST_OTHERS)
    return links if many.isEmpty() else links.union(links_by_rarest(many, percent, packed, screened=True))


def set_signatures(sets: list[np.ndarray]) -> np.ndarray:
    """256 bits for each set: one bit of its smallest member under every hash function. Similar sets agree in most; empty ones have none set."""
    signs = np.zeros((len(sets), len(SIGNATURE_FACTORS)), "u1")
    sizes = np.array([len(x) for x in sets], "i8")
    filled = np.flatnonzero(sizes)
    if len(filled):
        starts = np.append(0, np.cumsum(sizes[filled])[:-1])
        mixed = np.concatenate(sets).view("u8") * MIX
        mixed = (mixed ^ mixed >> np.uint64(29)) * MIX >> np.uint64(32)
        mixed = mixed.astype("u4")
        for i, factor in enumerate(SIGNATURE_FACTORS):
            signs[filled, i] = np.minimum.reduceat(mixed * factor, starts) >> np.uint32(7) & np.uint32(1)
    return np.packbits(signs, axis=1)


def links_by_rarest(nodes: DataFrame, percent: int, packed: Callable[[list], list[bytes]], screened: bool = False) -> DataFrame:
    """Links between similar nodes of different components, wherever they are; ``nodes`` has ``node, component, tokens``.

    Similar sets share one of their rarest members, whatever else they hold. So the nodes are grouped by these, and
    all of a group are compared, except for its largest component with itself. Groups with the same nodes are
    compared once. If ``screened``, only nodes whose signature is close to one of another component are
    compared in full, which misses one in a billion of the pairs that are just similar enough.
    """
    path = shared_dir(nodes.sparkSession, "by-rarest")
    nodes = store(nodes.select("node", "component", "tokens"), f"{path}/nodes")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in with_packed_sets(batches, packed):
            held = [np.frombuffer(x, "i8") for x in batch.column(2).to_pylist()]
            row = pa.array(np.repeat(np.arange(len(held)), [len(x) for x in held]))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(row), batch.column(1).take(row), pa.array(np.concatenate(held))], ["node", "component", "token"])

    tokens = nodes.mapInArrow(read, "node long, component long, token long")
    counts = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("times"), (F.min("component") != F.max("component")).alias("open"))
    ordered = tokens.join(counts.hint("merge"), "token").groupBy("node", "component").agg(F.sort_array(F.collect_list(F.struct("times", "token", "open"))).alias("all"))
    size = F.size("all")
    rarest = F.slice("all", F.lit(1), (size - F.ceil(size * percent / 100) + 1).cast("int"))
    rare = ordered.select("node", "component", F.explode(rarest).alias("one")).where("one.open").select("node", "component", F.col("one.token").alias("group"))
    return links_to_largest(store(rare, f"{path}/rarest"), nodes, percent, packed, screened)


def links_to_largest(placed: DataFrame, nodes: DataFrame, percent: int, packed: Callable[[list], list[bytes]], screened: bool = False) -> DataFrame:
    """Links between similar nodes of different components in each group; ``placed`` has distinct ``group, node, component``.

    ``nodes`` has ``node, component, tokens``. All of a group are compared, except for its largest component with itself.
    """
    # Of each group, the chunks of the largest component come after those of all others, and only meet these.
    per_component = placed.groupBy("group", "component").agg(F.count(F.lit(1)).alias("members"), F.bit_xor(F.xxhash64("node")).alias("who"))
    groups = per_component.groupBy("group").agg(F.max(F.struct("members", "component")).alias("main"), F.sum("members").alias("members"), F.bit_xor("who").alias("who"))
    groups = groups.where("members > main.members").groupBy("members", "who").agg(F.min(F.struct("group", "main")).alias("one")).select("members", "one.*")
    half = CHUNK_MEMBERS // 2
    groups = groups.select("group", F.col("main.component").alias("main"), F.ceil((F.col("members") - F.col("main.members")) / half).cast("int").alias("others"), F.ceil(F.col("main.members") / half).cast("int").alias("mains"))
    is_main, spread = F.col("component") == F.col("main"), F.xxhash64("node", F.lit("chunk"))
    own = F.when(is_main, F.col("others") + F.pmod(spread, F.col("mains"))).otherwise(F.pmod(spread, F.col("others"))).cast("int")
    met = F.sequence(F.lit(0), F.col("others") - 1 + F.when(is_main, 0).otherwise(F.col("mains")))
    pairs = placed.join(groups.hint("merge"), "group").select("group", "node", own.alias("own"), F.explode(met).alias("met")).where("own != met")
    members = pairs.select("group", F.least("own", "met").alias("low"), F.greatest("own", "met").alias("high"), "node")
    if screened:
        members = store(near_signatures(members, nodes, packed), shared_dir(nodes.sparkSession, "near-others"))
    return link_groups(members.join(nodes.select("node", "tokens").hint("merge"), "node"), ["group", "low", "high"], percent, packed)


def near_signatures(members: DataFrame, nodes: DataFrame, packed: Callable[[list], list[bytes]]) -> DataFrame:
    """The members (``group, low, high, node``) whose signature is close to one of another component in their group.

    A group falls into those parts that close signatures connect. Each is named after its nodes, so equal
    parts of several groups are equal rows. Components that ``members`` has go before those of ``nodes``.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in with_packed_sets(batches, packed):
            signs = set_signatures([np.frombuffer(x, "u8") for x in batch.column(2).to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([x.tobytes() for x in signs], pa.binary())], ["node", "component", "signature"])

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, kept = [], []
        for parts in sorted_groups(batches, 3):
            node, component = (np.concatenate([part.column(i).to_numpy() for part in parts]) for i in (3, 4))
            signs = np.frombuffer(b"".join(x for part in parts for x in part.column(5).to_pylist()), "u8").reshape(len(node), -1)
            differing = sum(np.bitwise_count(sign[:, None] ^ sign).astype("i8") for sign in signs.T)
            near = (differing <= MOST_DIFFERENT) & (component[:, None] != component)
            for part in connected_parts(near):
                kept.append(np.sort(node[part]))
                names.append(np.full(len(part), int.from_bytes(blake2b(kept[-1].tobytes(), digest_size=8).digest(), "little", signed=True)))
        none = np.zeros(0, "i8")
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([none, *names])), pa.array(np.concatenate([none, *kept]))], ["group", "node"])

    signed = nodes.select("node", "component", "tokens").mapInArrow(sign, "node long, component long, signature binary")
    keys = ["group", "low", "high"]
    if "component" in members.columns:
        signed = signed.drop("component")
    placed = members.join(signed.hint("merge"), "node").select(*keys, "node", "component", "signature").repartition(*keys).sortWithinPartitions(*keys)
    return placed.mapInArrow(screen, "group long, node long").select("group", F.lit(0).alias("low"), F.lit(0).alias("high"), "node").distinct()
