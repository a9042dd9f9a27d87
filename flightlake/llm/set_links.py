"""Classes of linked sets, by a matrix of tokens and groups.

Sets are arrays of numbers, the tokens. Two sets are linked when the weight of
their common tokens is at least a given share of the weight of all their tokens
(Jaccard similarity). The caller gives each set some keys, such that linked sets
have a key in common.

Sets that share keys are partitioned into groups around a leader. A set visits
every group in which one of its keys occurs. There it is first held against the
union of the group's tokens: what it shares with that bounds what it can share
with any member. Only if the bound leaves a link possible is the group opened
and the set compared with each member.

No pair of sets is ever a row. Groups are opened in blocks of bounded size, as a
product of matrices, and give at most one link for each set. Sets that a chain of
links already joins are not compared again, so a large group of copies of one
original costs as much as its size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.llm.storage import stored

BLOCK_SETS = 1024         # compared at once with as many others
BLOCK_TOKENS = 1 << 19    # in all of them together, unless a single set has more
COLUMNS = 1024            # tokens in one step of the product; keeps its sums exact
BUCKET_BITS = 10          # of a key; those with the same first bits are counted together
KEYS_AT_ONCE = 1 << 20    # packed for the shuffle together


def dealt_keys(keyed: DataFrame) -> DataFrame:
    """All keys with the id of their set, packed: per bucket of keys, arrays of what many rows have in it."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def packed() -> pa.RecordBatch:
            keys, ids = (np.concatenate(column) for column in zip(*waiting, strict=True))
            order = np.argsort(keys)
            keys, ids = keys[order], ids[order]
            bucket = (keys >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)
            first = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
            short = (keys >> np.uint64(32 - BUCKET_BITS)).astype(np.uint32)     # the bits after those of the bucket
            spans = list(zip(first.tolist(), [*first[1:].tolist(), len(keys)], strict=True))
            return pa.RecordBatch.from_arrays(
                [pa.array(bucket[first]), *(pa.array([column[a:b].tobytes() for a, b in spans], pa.binary())
                                            for column in (short, ids))], ["bucket", "keys", "ids"])

        for batch in batches:
            lists = batch.column("keys")
            keys = lists.flatten().to_numpy().view(np.uint64)
            if len(keys):
                times = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
                waiting.append((keys, np.repeat(pc.fill_null(batch.column("id"), 0).to_numpy(zero_copy_only=False), times)))
                size += len(keys)
            if size >= KEYS_AT_ONCE:
                yield packed()
                waiting, size = [], 0
        if waiting:
            yield packed()

    return keyed.select("id", "keys").mapInArrow(deal, "bucket int, keys binary, ids binary")


def shared_keys(keyed: DataFrame) -> DataFrame:
    """The keys that several sets have: key, id of each of them, and ``members``, the rows with that key.

    ``keyed`` has an id and ``keys``, all of them long. Rows with the same id are copies
    of one set. Most keys occur once. So they are shuffled only once, packed, and in 42
    of their bits: two that are equal in those make sets meet that need not be linked.
    """
    def meet(rows: pa.Table) -> pa.Table:
        keys = np.frombuffer(b"".join(rows["keys"].to_pylist()), np.uint32)
        ids = np.frombuffer(b"".join(rows["ids"].to_pylist()), np.int64)
        order = np.lexsort((ids, keys))
        keys, ids = keys[order], ids[order]
        new_key = np.append(True, keys[1:] != keys[:-1])
        new_set = new_key | np.append(True, ids[1:] != ids[:-1])
        key = np.cumsum(new_key) - 1
        members, sets = np.bincount(key), np.bincount(key[new_set])
        kept = new_set & (sets[key] > 1)
        bucket = rows["bucket"][0].as_py() << 32
        return pa.table({"key": keys[kept].astype(np.int64) + bucket, "id": ids[kept], "members": members[key[kept]]})

    return dealt_keys(keyed).groupBy("bucket").applyInArrow(meet, "key long, id long, members long")


def nearest_leaders(shared: DataFrame) -> DataFrame:
    """Per set, the leader with which it shares most keys; sets that only lead are left out.

    The set that meets most others leads. So the original of many copies leads
    wherever it is, even if the copies are less like each other.
    """
    reach = shared.groupBy("id").agg(F.sum("members").alias("reach"))
    leaders = (shared.join(reach, "id").groupBy("key")
               .agg(F.max_by("id", F.struct("reach", F.xxhash64("id"), "id")).alias("leader")))
    return (shared.join(leaders, "key").filter("id != leader")
            .groupBy("id", "leader").agg(F.count(F.lit(1)).alias("keys"))
            .groupBy("id").agg(F.max_by("leader", F.struct("keys", "leader")).alias("leader")))


def common_weights(visitors: pa.Table, members: pa.Table, share: Fraction, weight_mask: int) -> tuple[np.ndarray, np.ndarray]:
    """The visitors that may be linked with a member, and the weight they have in common with each."""
    def tokens(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        lists = table["tokens"].combine_chunks()
        return (np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()),
                lists.flatten().to_numpy().view(np.uint64))

    row, token = tokens(visitors)
    member, own = tokens(members)
    union, own = np.unique(own, return_inverse=True)
    if not len(union):
        return np.zeros(0, np.int64), np.zeros((0, len(members)))
    column = np.minimum(np.searchsorted(union, token), len(union) - 1)
    inside = union[column] == token
    row, column, token = row[inside], column[inside], token[inside]
    weight = (token & np.uint64(weight_mask)).astype(np.float64) if weight_mask else np.ones(len(token))
    total, least = visitors["total"].to_numpy(), members["total"].to_numpy().min()
    bound = np.bincount(row, weight, len(visitors))
    largest = np.maximum(total, total + least - bound)
    open_for = np.flatnonzero(bound * share.denominator >= largest * share.numerator)

    place = np.full(len(visitors), -1)
    place[open_for] = np.arange(len(open_for))
    kept = place[row] >= 0
    used, column = np.unique(column[kept], return_inverse=True)
    row, weight = place[row[kept]], weight[kept]
    at = np.full(len(union), -1)
    at[used] = np.arange(len(used))
    member, own = member[at[own] >= 0], at[own][at[own] >= 0]
    by_column, by_own = np.argsort(column, kind="stable"), np.argsort(own, kind="stable")
    row, column, weight, member, own = row[by_column], column[by_column], weight[by_column], member[by_own], own[by_own]
    common = np.zeros((len(open_for), len(members)))
    for first in range(0, len(used), COLUMNS):
        a = slice(*np.searchsorted(column, (first, first + COLUMNS)))
        b = slice(*np.searchsorted(own, (first, first + COLUMNS)))
        x = np.zeros((len(open_for), COLUMNS), np.float32)
        y = np.zeros((len(members), COLUMNS), np.float32)
        x[row[a], column[a] - first] = weight[a]
        y[member[b], own[b] - first] = 1
        common += x @ y.T
    return open_for, common


def joined_classes(linked: np.ndarray, of_row: np.ndarray, of_column: np.ndarray) -> np.ndarray:
    """Links between classes that follow from a matrix of links, at most one for each row and column."""
    rows, columns = of_row.copy(), of_column.copy()
    none = np.iinfo(np.int64).max
    while True:
        before = rows.sum() + columns.sum()
        rows = np.minimum(rows, np.where(linked, columns, none).min(1, initial=none))
        columns = np.minimum(columns, np.where(linked, rows[:, None], none).min(0, initial=none))
        if rows.sum() + columns.sum() == before:
            found = np.column_stack([np.append(of_row, of_column), np.append(rows, columns)])
            return np.unique(found[found[:, 0] != found[:, 1]], axis=0)


def linked_classes(visits: DataFrame, members: DataFrame, sets: DataFrame, share: Fraction, weight_mask: int,
                   read_tokens: Callable[[pa.ChunkedArray], pa.Array] | None = None) -> DataFrame:
    """Links (a, b) between the classes of visitors and of the members of the groups they visit.

    ``visits`` and ``members`` have id, class and group. Large groups are split
    into blocks, and the visitors of a group into as many as needed.
    """
    kind = sets.schema["id"].dataType.simpleString()
    sizes = sets.select("id", (F.col("total") if read_tokens else F.size("tokens")).alias("size"))

    def blocks(of: DataFrame, name: str) -> DataFrame:
        return of.join(sizes, "id").groupBy("group").agg(F.greatest(
            F.ceil(F.count(F.lit(1)) / BLOCK_SETS), F.ceil(F.sum("size") / BLOCK_TOKENS)).alias(name))

    def dealt(of: DataFrame, own: str, other: str) -> DataFrame:
        number = F.pmod(F.xxhash64("id"), F.col(f"{own}s"))
        return (of.join(plan, "group").withColumn(own, number)
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}s") - 1)))
                .join(sets, "id")
                .select(*(F.col(name).alias(name) for name in ("group", "part", "block", "class", "total", "tokens")))
                .groupBy("group", "part", "block"))

    plan = stored(blocks(visits, "parts").join(blocks(members, "blocks"), "group"), "group-sizes")

    def open_group(visitors: pa.Table, inside: pa.Table) -> pa.Table:
        found = np.zeros((0, 2), np.int64)
        classes = pa.concat_arrays([*visitors["class"].chunks, *inside["class"].chunks]).dictionary_encode()
        if len(visitors) and len(inside):
            if read_tokens:
                at = visitors.schema.get_field_index("tokens")
                visitors, inside = (side.set_column(at, "tokens", read_tokens(side["tokens"])) for side in (visitors, inside))
            rows, common = common_weights(visitors, inside, share, weight_mask)
            union = visitors["total"].to_numpy()[rows][:, None] + inside["total"].to_numpy() - common
            codes = classes.indices.to_numpy().astype(np.int64)
            found = joined_classes(common * share.denominator >= union * share.numerator,
                                   codes[:len(visitors)][rows], codes[len(visitors):])
        return pa.table({"a": classes.dictionary.take(pa.array(found[:, 0])),
                         "b": classes.dictionary.take(pa.array(found[:, 1]))})

    found = dealt(visits, "part", "block").cogroup(dealt(members, "block", "part")).applyInArrow(
        open_group, f"a {kind}, b {kind}")
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def group_visits(shared: DataFrame, nodes: DataFrame) -> DataFrame:
    """Which sets visit which groups: id, class, group.

    Two sets of different classes that share a key meet in the group of one of
    them. Keys that only one class has lead nowhere. In its own group, a set of
    the leader's class waits for the others.
    """
    placed = shared.select("key", "id").join(nodes, "id")
    mixed = placed.groupBy("key").agg(F.min("class").alias("least"), F.max("class").alias("most")).filter("least != most")
    placed = placed.join(mixed.select("key"), "key")
    groups = placed.select("key", F.col("group").alias("other")).distinct()
    return (placed.join(groups, "key")
            .filter((F.col("other") > F.col("group")) | ((F.col("other") == F.col("group")) & (F.col("class") != F.col("group"))))
            .select("id", "class", F.col("other").alias("group")).distinct())


def linked_sets(shared: DataFrame, sets: DataFrame, similarity: float, weight_mask: int = 0,
                read_tokens: Callable[[pa.ChunkedArray], pa.Array] | None = None) -> DataFrame:
    """Smallest id that a chain of links joins with each id; ids that are smallest themselves are left out.

    ``shared`` is what ``shared_keys`` gives. ``sets`` has the id, the ``total``
    weight and the ``tokens`` of each set in it. The bits of ``weight_mask`` in a
    token are its weight; without any, each token weighs 1. Such ``tokens`` can also
    be something shorter, from which ``read_tokens`` makes them where they are compared.
    """
    share = Fraction(similarity).limit_denominator(1000)
    leading = stored(nearest_leaders(shared), "nearest-leaders")
    visits = leading.select("id", F.col("id").alias("class"), F.col("leader").alias("group"))
    leaders = leading.select(*(F.col("leader").alias(name) for name in ("id", "class", "group"))).distinct()
    least = connected(linked_classes(visits, leaders, sets, share, weight_mask, read_tokens))

    of_leader = least.select(F.col("id").alias("leader"), F.col("least").alias("of_leader"))
    nodes = stored(shared.select("id").distinct().join(leading, "id", "left").join(least, "id", "left")
                   .join(of_leader, "leader", "left")
                   .select("id", F.coalesce("least", "id").alias("class"),
                           F.coalesce("of_leader", "leader", "least", "id").alias("group")), "groups")
    visits = stored(group_visits(shared, nodes), "group-visits")
    found = stored(linked_classes(visits, nodes, sets, share, weight_mask, read_tokens), "group-links")
    if found.isEmpty():
        return least
    return connected(found.unionByName(least.select(F.col("least").alias("a"), F.col("id").alias("b"))))


def connected(pairs: DataFrame) -> DataFrame:
    """Smallest id connected to each id of the pairs; ids that are smallest themselves are left out.

    Every step links the neighbours of each node to the smallest of them, first
    the larger ones, then the smaller. Each component shrinks to a star around
    its smallest id, in a number of steps like the logarithm of its size.
    """
    def smallest(edges: DataFrame) -> DataFrame:
        return edges.join(edges.groupBy("u").agg(F.min("v").alias("least")), "u").withColumn(
            "least", F.least("least", "u"))

    def content(edges: DataFrame) -> tuple:
        return edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()

    edges = stored(pairs.select(F.col("b").alias("u"), F.col("a").alias("v")).distinct(), "similar-pairs")
    before = content(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = (smallest(both).filter("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
                  .filter("u != v").distinct())
        lower = smallest(larger)
        smaller = (lower.select(F.explode(F.array("u", "v")).alias("u"), F.col("least").alias("v"))
                   .filter("u != v").distinct())
        edges = stored(smaller, "similar-links")
        after = content(edges)
        if after == before:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("least"))
        before = after
