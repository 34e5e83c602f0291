"""Grouping documents whose sets of word shingles are nearly equal, exactly.

Two sets can only be similar if they share one of their rarest shingles, so
each set is indexed under its prefix: the few shingles that come first when the
rarest lead. Shingles found in one set only link nothing, and most documents
consist of them; these leave at once. Shingles that a notable share of all
documents hold, such as those of a licence, are known beforehand from a sample, so
nobody has to gather their sets to learn that they are shared. Lists of the index tie the remaining sets
into families, and each family is searched on its own.

A family is searched through lists of its own, ordered by the position that a
shingle has in each set. All entries from some position on are skipped together,
because too little of their sets is left to match. The answers of one set serve its near copies too: by the
triangle inequality of the Jaccard distance, a copy close to a searched set has
no other partners unless some set lies just outside that set's own answers.
Only copies for which this is open are searched themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polytally.llm.blocks import bucket_count, bucket_of, by_bucket, joined, run_lengths, run_starts
from polytally.llm.memory import release
from polytally.llm.tables import few_rows, read_documents, stored, tidied
from polytally.llm.words import window_hashes, word_hashes
from polytally.operators.components import connected_components

DOCS_AT_ONCE = 2500
FAMILY_BYTES = 32_000_000
# Shingles in at least this share of about so many sampled documents are common.
SAMPLED = 20_000
COMMON = 0.005
LEAST_MET = 50
MOST_COUNTED = 60_000
NO_ID = np.iinfo(np.int64).min
BINARY = pa.binary()
SENT = {"bucket": pa.int32(), "nodes": BINARY, "sizes": BINARY, "lengths": BINARY, "hashes": BINARY, "members": BINARY}
SENT |= {"known_" + name: BINARY for name in ("nodes", "sizes", "lengths", "hashes", "counts")}
ANSWERED = {"part": pa.int32(), "nodes": BINARY, "sizes": BINARY, "lengths": BINARY, "hashes": BINARY, "counts": BINARY, "members": BINARY}


def shingles(text: bytes | None, width: int) -> np.ndarray:
    """Distinct hashes of the text's ``width``-word shingles, sorted; a shorter
    text is one shingle, an empty one has none."""
    words = word_hashes((text or b"").lower())
    return np.unique(window_hashes(words, min(width, len(words)))) if len(words) else words


def _table(rows: list[tuple], kinds: dict[str, pa.DataType]) -> pa.Table:
    columns = zip(*rows) if rows else [[]] * len(kinds)
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds.values())], names=list(kinds))


def _packed(nodes: np.ndarray, sizes: np.ndarray, hashes: np.ndarray, at: np.ndarray) -> tuple[bytes, ...]:
    """The entries at places ``at``: each run's node, set size and length, and all hashes."""
    starts = run_starts(nodes[at])
    columns = nodes[at][starts], sizes[at][starts].astype("<u4"), run_lengths(starts, len(at)).astype("<u4"), hashes[at]
    return tuple(column.tobytes() for column in columns)


def _ddl(kinds: dict[str, pa.DataType]) -> str:
    return ", ".join(f"{name} {'int' if kind == pa.int32() else 'binary'}" for name, kind in kinds.items())


def common_shingles(documents: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles in a share of at least ``COMMON`` of a sample, ascending, and ranks of
    how often they are met there. Together they are a few hundred documents' worth at most.

    The sample decides how shingles travel and in which order they count as rare,
    never which sets are found."""
    n = documents.count()
    one_in = max(1, n // SAMPLED)
    sample = documents.where(F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(one_in)) == 0).select("text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            own = [shingles(text.as_py(), width) for text in batch["text"].cast(BINARY)]
            found, counts = np.unique(np.concatenate(own), return_counts=True)
            yield pa.record_batch([pa.array(found.view(np.int64)), pa.array(counts)], names=["shingle", "n"])

    met = sample.mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    rows = met.where(F.col("n") >= max(LEAST_MET, COMMON * n / one_in)).collect()
    found = np.array([row.shingle for row in rows], np.int64).view(np.uint64)
    counts = np.array([row.n for row in rows], np.int64)
    order = np.argsort(found)
    return found[order], (MOST_COUNTED + 5000 * counts[order] // max(1, counts.max(initial=0))).astype("<u2")


def shared_shingles(documents: DataFrame, width: int) -> DataFrame:
    """Packed rows of two kinds: ``members`` (id, node and set size of every
    document) and, per ``part`` of the nodes, the shingles that several sets or
    batches hold, with how many do. A node is the hash of a set, so equal sets
    are one node."""
    n_buckets = bucket_count(documents)
    common = documents.sparkSession.sparkContext.broadcast(common_shingles(documents, width))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        for batch in (b.slice(at, DOCS_AT_ONCE) for b in batches for at in range(0, b.num_rows, DOCS_AT_ONCE)):
            sets, members = {}, []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].cast(BINARY)):
                own = shingles(text.as_py(), width)
                node = xxhash.xxh3_64_intdigest(own.tobytes()) >> 1
                members.append((NO_ID if doc_id is None else doc_id, node, len(own)))
                if len(own):
                    sets[node] = own
            if not members:
                continue
            lengths = [len(s) for s in sets.values()]
            nodes, sizes = np.repeat(np.array(list(sets), np.int64), lengths), np.repeat(lengths, lengths)
            hashes = np.concatenate([np.empty(0, np.uint64), *sets.values()])
            known, ranks = common.value
            place = np.searchsorted(known, hashes)
            place[place == len(known)] = 0
            is_known = known[place] == hashes if len(known) else np.zeros(len(hashes), bool)
            asked = np.flatnonzero(~is_known)
            rows = [
                (bucket, *_packed(nodes, sizes, hashes, asked[at]), b"", *[b""] * 5)
                for bucket, at in by_bucket(bucket_of(hashes[asked], n_buckets))
            ]
            # Common shingles go to their set's part with what is known of them.
            told = np.flatnonzero(is_known)
            for part, at in by_bucket((nodes[told] % n_buckets).astype(np.uint32)):
                at = told[at]
                rows.append((part, *[b""] * 5, *_packed(nodes, sizes, hashes, at), ranks[place[at]].tobytes()))
            home = members[0][1] % n_buckets
            rows.append((home, *[b""] * 4, np.array(members, np.int64).tobytes(), *[b""] * 5))
            yield from _table(rows, SENT).to_batches()

    def answer(table: pa.Table) -> pa.Table:
        lengths, hashes = joined(table["lengths"], "<u4"), joined(table["hashes"], "<u8")
        _, back, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        counts = counts[back]
        shared = np.flatnonzero(counts > 1)
        nodes = np.repeat(joined(table["nodes"], "<i8"), lengths)[shared]
        sizes = np.repeat(joined(table["sizes"], "<u4"), lengths)[shared]
        hashes, counts = hashes[shared], np.minimum(counts[shared], MOST_COUNTED).astype("<u2")
        nodes = np.concatenate([nodes, np.repeat(joined(table["known_nodes"], "<i8"), joined(table["known_lengths"], "<u4"))])
        sizes = np.concatenate([sizes, np.repeat(joined(table["known_sizes"], "<u4"), joined(table["known_lengths"], "<u4"))])
        hashes = np.concatenate([hashes, joined(table["known_hashes"], "<u8")])
        counts = np.concatenate([counts, joined(table["known_counts"], "<u2")])
        rows = [(None, *[None] * 5, m) for m in table["members"].to_pylist() if m]
        for part, at in by_bucket((nodes % n_buckets).astype(np.uint32)):
            rows.append((part, *_packed(nodes, sizes, hashes, at), counts[at].tobytes(), None))
        return _table(rows, ANSWERED)

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(send, _ddl(SENT)).groupBy("bucket").applyInArrow(answer, _ddl(ANSWERED))


def candidate_sets(answers: DataFrame, percent: int) -> DataFrame:
    """Sets with shared shingles in their prefix: ``node``, ``size``, ``shared``
    (all their shared shingles) and ``prefix``, the rarest of them."""

    def gather(table: pa.Table) -> pa.Table:
        lengths = joined(table["lengths"], "<u4")
        nodes = np.repeat(joined(table["nodes"], "<i8"), lengths)
        sizes = np.repeat(joined(table["sizes"], "<u4"), lengths)
        hashes, counts = joined(table["hashes"], "<u8"), joined(table["counts"], "<u2")
        order = np.argsort(nodes, kind="stable")
        nodes, sizes, hashes, counts = nodes[order], sizes[order], hashes[order], counts[order]
        starts = run_starts(nodes)
        rows = []
        for low, high in zip(starts.tolist(), [*starts[1:].tolist(), len(nodes)]):
            size = int(sizes[low])
            # A partner shares at least this many; all but so many may be missed.
            prefix = size - -(-percent * size // 100) + 1
            if prefix <= size - (high - low):
                continue
            own, first = np.unique(hashes[low:high], return_index=True)
            k = prefix - (size - len(own))
            if k > 0:
                rarest = own[np.lexsort((own, counts[low:high][first]))[:k]]
                rows.append((int(nodes[low]), size, own.tobytes(), rarest.view(np.int64)))
        kinds = {"node": pa.int64(), "size": pa.int32(), "shared": BINARY, "prefix": pa.list_(pa.int64())}
        return _table(rows, kinds)

    packed = answers.where("part IS NOT NULL").drop("members")
    return packed.groupBy("part").applyInArrow(gather, "node long, size int, shared binary, prefix array<long>")


class PositionLists:
    """Index lists over a family of sets: for every term the sets that hold it in
    their prefix, ordered by its position there.

    Terms stand rarest first in every set, after the shingles that no other set
    has. Two sets of similarity ``near`` or more share a term in their prefixes.
    Behind a term, neither set has more to share than what is left of it, so the
    end of a list, from some position on, is skipped at once.
    """

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray, near: float):
        self.sizes, self.near = sizes, near
        lengths = np.array([len(s) for s in sets], np.int64)
        self.starts = np.concatenate([[0], np.cumsum(lengths)])
        owner = np.repeat(np.arange(len(sets)), lengths)
        _, terms, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        rank = np.empty(len(counts), np.int64)
        rank[np.argsort(counts, kind="stable")] = np.arange(len(counts))
        self.terms = np.sort(owner * len(counts) + rank[terms]) - owner * len(counts)
        self.positions = np.arange(len(terms)) - (self.starts[1:] - sizes)[owner]
        self.in_prefix = self.positions <= (sizes - np.ceil(near * sizes - 1e-6))[owner]
        # Terms and positions in one ascending number, to find the end of many lists at once.
        self.span = int(sizes.max()) + 2
        places = self.terms[self.in_prefix] * self.span + self.positions[self.in_prefix]
        order = np.argsort(places)
        self.places, self.listed = places[order], owner[self.in_prefix][order]
        self.wanted = np.zeros(len(counts), bool)

    def near_sets(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """All sets that may have similarity ``near`` to set ``i`` (itself included), and what each shares with it."""
        own = slice(self.starts[i], self.starts[i + 1])
        size = self.sizes[i]
        head = np.flatnonzero(self.in_prefix[own]) + own.start
        first, position = self.terms[head] * self.span, self.positions[head]
        last = np.minimum((size - position) / self.near - size + 1e-6, self.span - 1) if self.near else self.span - 1
        low, high = np.searchsorted(self.places, first), np.searchsorted(self.places, first + np.floor(last), side="right")
        lengths = np.maximum(high - low, 0)
        entries = np.repeat(low - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        met = np.zeros(len(self.sizes), bool)
        met[self.listed[entries]] = met[i] = True
        sets = np.flatnonzero(met)
        sets = sets[(self.sizes[sets] >= self.near * size - 1e-6) & (self.near * self.sizes[sets] <= size + 1e-6)]
        self.wanted[self.terms[own]] = True
        held = [self.terms[self.starts[s] : self.starts[s + 1]] for s in sets.tolist()]
        edges = np.concatenate([[0], np.cumsum([len(h) for h in held])])[:-1]
        common = np.add.reduceat(self.wanted[np.concatenate(held)].astype(np.int32), edges)
        self.wanted[self.terms[own]] = False
        return sets, common


def links(sets: list[np.ndarray], sizes: np.ndarray, percent: int) -> np.ndarray:
    """For each set the position of a set that stands for its linked group.

    ``sets`` are not empty. With d the largest distance of a link, a set is searched
    among those within distance 2d, which also tells whose answers follow from its own.
    """
    n, far = len(sets), 1 - percent / 100
    group, pending = np.arange(n), np.ones(n, bool)
    index = PositionLists(sets, sizes, max(0.0, 1 - 2 * far))
    for i in range(n - 1, -1, -1):
        if not pending[i]:
            continue
        others, common = index.near_sets(i)
        union = sizes[i] + sizes[others] - common
        linked = 100 * common >= percent * union
        linked[others == i] = True
        for other in np.unique(group[others[linked]]):
            group[group == other] = group[i]
        # Near copies of i share its answers unless a set outside the group is
        # close enough to be a partner of theirs.
        distance = 1 - common / union
        outside = distance[group[others] != group[i]]
        open_from = min(outside.min(initial=1.0), 2 * far) - far - 1e-9
        pending[others[linked & (distance < open_from)]] = False
        pending[i] = False
        if (group == group[i]).all():
            break
    return group


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Documents are linked when their sets of ``width``-word shingles (A-Z
    lower-cased) share ``percent`` of a hundred of their union; the component is
    the smallest ``doc_id`` reachable by links. A text of fewer words is one
    shingle; texts without words have none and stay alone. A document without
    an id takes the component of its group, or null if it is alone.
    """
    answers = stored(shared_shingles(documents, width), "shared-shingles")
    sets = stored(candidate_sets(answers, percent), "candidate-sets")

    # Each list of the index ties its sets to the smallest: no pairs are made.
    postings = sets.select("node", F.explode("prefix").alias("token"))
    heads = stored(postings.groupBy("token").agg(F.min("node").alias("head"), F.count("node").alias("n")).where("n > 1").drop("n"), "list-heads")
    ties = stored(postings.join(heads, "token").where("node <> head").select(F.col("node").alias("a"), F.col("head").alias("b")).distinct(), "list-ties")
    tied = ties.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    families = stored(connected_components(tied, ties).withColumnRenamed("component", "family"), "families")

    # Families beyond FAMILY_BYTES are searched as pairs of blocks.
    found = stored(sets.drop("prefix").join(families, "node"), "family-sets")
    blocks = found.groupBy("family").agg(F.ceil(F.sum(F.length("shared")) / FAMILY_BYTES).cast("int").alias("n"))
    own = F.pmod(F.xxhash64("node"), F.col("n")).cast("int")
    pairs = (
        found.join(stored(blocks, "family-blocks"), "family")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
        .select("family", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "node", "size", "shared")
    )

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by([("size", "ascending"), ("node", "ascending")])
        group = links([np.frombuffer(s, "<u8") for s in table["shared"].to_pylist()], table["size"].to_numpy().astype(np.int64), percent)
        nodes = table["node"].to_numpy()
        apart = group != np.arange(len(group))
        return pa.table({"a": pa.array(nodes[apart]), "b": pa.array(nodes[group[apart]])})

    linked = stored(pairs.groupBy("family", "i", "j").applyInArrow(link, "a long, b long"), "links")
    ends = linked.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    components = connected_components(ends, linked)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = joined(batch["members"], "<i8").reshape(-1, 3)
            ids = pa.array(rows[:, 0], mask=rows[:, 0] == NO_ID)
            yield pa.record_batch([ids, pa.array(rows[:, 1]), pa.array(rows[:, 2])], names=["doc_id", "node", "n_shingles"])

    members = answers.where("part IS NULL").select("members").mapInArrow(unpack, "doc_id long, node long, n_shingles long")
    members = stored(
        members.join(components, "node", "left").withColumn("component", F.coalesce("component", "node")), "set-members"
    )
    first = stored(members.groupBy("component").agg(F.min("doc_id").alias("first")), "component-ids")
    smallest = F.when(F.col("n_shingles") > 0, F.col("first")).otherwise(F.col("doc_id"))
    return members.join(first, "component").select("doc_id", "n_shingles", smallest.alias("component_id"))


@tidied
def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return near_duplicates(read_documents(spark, tables_dir), width=4, percent=85)
