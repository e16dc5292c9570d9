"""Merkle tree and proof construction using time-forward processing (Chiang et al. 1995).

Nodes are labelled in post-order, so every child precedes its parent. No lookups are needed: each
node reads the messages addressed to its label from a priority queue and forwards its result. In
the forward sweep, children send digests to their parents. In the backward sweep, each parent sends
its children the remainder of their proofs.

The priority queue uses external memory. Most messages are in a DataFrame that Spark's spilling sort
delivers in label order, and each task keeps only the few messages it generates in an in-memory
heap. Trees are split into bands of levels. Subtrees within a band exchange no messages, so they are
processed in parallel regardless of tree size. Messages that cross a band boundary are written back
to the DataFrame.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from functools import partial
from hashlib import sha256
from itertools import count, islice
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, asc, col, desc, expr, shiftright
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lodesift.llm.corpus import store
from lodesift.scale.partitions import repartition_by_keys

BAND_HEIGHT = 10
PROOF_TYPE = "array<struct<sibling: string, is_left: boolean>>"

# A label is end * _MAX_LEVELS + level, where end is the index just past the node's last leaf,
# assuming a full subtree.
_MAX_LEVELS = 64
_NODE_SCHEMA = (
    "tree long, label long, n_leaves long, origin long, digest string, "
    "children array<string>, is_top boolean"
)
_LEAF_PROOF_SCHEMA = (
    f"tree long, origin long, digest string, top string, proof {PROOF_TYPE}"
)
_ROWS_PER_BATCH = 2048

_Address = tuple[int, int]


class _MessageQueue:
    """Merges a sorted message stream with messages sent during iteration, grouped by address."""

    def __init__(self, stream: Iterator[tuple[_Address, Any]]):
        self._stream = stream
        self._heap = []
        self._serials = count()

    def send(self, address: _Address, payload: Any) -> None:
        """Enqueue a message. Its address must sort after the one currently being delivered."""
        heapq.heappush(self._heap, (address, next(self._serials), payload))

    def _deliver(self) -> tuple[_Address, list]:
        address, payloads = self._heap[0][0], []
        while self._heap and self._heap[0][0] == address:
            payloads.append(heapq.heappop(self._heap)[-1])
        return address, payloads

    def __iter__(self) -> Iterator[tuple[_Address, list]]:
        for address, payload in self._stream:
            while self._heap and self._heap[0][0] < address:
                yield self._deliver()
            self.send(address, payload)
        while self._heap:
            yield self._deliver()


def _parent_label(label: int) -> int:
    end, level = divmod(label, _MAX_LEVELS)
    return (end + (end & 1 << level)) * _MAX_LEVELS + level + 1


def _child_labels(label: int) -> tuple[int, int]:
    return label - 1 - (_MAX_LEVELS << label % _MAX_LEVELS - 1), label - 1


def _sweep_forward(leaves: Iterator[dict], band_height: int) -> Iterator[tuple]:
    """Hash a band's subtrees bottom-up, yielding one ``_NODE_SCHEMA`` row per node."""
    queue = _MessageQueue(((leaf["tree"], leaf["label"]), leaf) for leaf in leaves)
    for (tree, label), payloads in queue:
        level = label % _MAX_LEVELS
        n_leaves = payloads[0]["n_leaves"]
        digests = [p["digest"] for p in payloads]
        digest = sha256("".join(digests).encode()).hexdigest() if level else digests[0]
        is_top = level == band_height or n_leaves <= 1 << level
        if not is_top:
            queue.send(
                (tree, _parent_label(label)), {"n_leaves": n_leaves, "digest": digest}
            )
        yield tree, label, n_leaves, payloads[0].get("origin"), digest, (
            digests if level else []
        ), is_top


def _sweep_backward(messages: Iterator[dict]) -> Iterator[tuple]:
    """Yield a ``_LEAF_PROOF_SCHEMA`` row per leaf from a band's nodes and subtree root proofs."""
    queue = _MessageQueue(
        ((message["tree"], -message["label"]), message) for message in messages
    )
    for (tree, _), payloads in queue:
        node, from_parent = (
            payloads if payloads[0]["proof"] is None else reversed(payloads)
        )
        digests = node["children"]
        if not digests:
            yield tree, node["origin"], node["digest"], from_parent["top"], from_parent[
                "proof"
            ]
            continue
        for side, child in enumerate(_child_labels(node["label"])[: len(digests)]):
            step = {
                "sibling": digests[1 - side] if digests[1:] else None,
                "is_left": side == 1,
            }
            queue.send(
                (tree, -child),
                {"top": from_parent["top"], "proof": [step, *from_parent["proof"]]},
            )


def _subtree_index(band_height: int) -> Column:
    """Return the left-to-right index of the band's subtree that contains each ``label``."""
    return shiftright(expr(f"label DIV {_MAX_LEVELS}") - 1, band_height)


def _run_sweep(
    messages: DataFrame,
    band_height: int,
    sort_order: Column,
    sweep_fn: Callable[[Iterator[dict]], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def sweep_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = sweep_fn(
            message for batch in batches for message in batch.to_pylist()
        )
        while rows := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(map(list, zip(*rows))), schema=arrow_schema)

    partitioned = repartition_by_keys(messages, "tree", _subtree_index(band_height))
    return partitioned.sortWithinPartitions("tree", sort_order).mapInArrow(
        sweep_partition, spark_schema
    )


class MerkleForest(NamedTuple):
    """A collection of Merkle trees. A parent is the SHA-256 of its one or two child digests."""

    bands: list[DataFrame]
    """Materialized nodes, one DataFrame per band, from the leaves up."""
    tops: DataFrame
    """The root ``digest`` of each ``tree``. For a single-leaf tree, this is the leaf's digest."""
    band_height: int

    @classmethod
    def grow(
        cls, leaves: DataFrame, max_leaves: int, band_height: int = BAND_HEIGHT
    ) -> MerkleForest:
        """Build trees of up to ``max_leaves`` leaves each using the forward sweep.

        Each leaf has a ``tree``, a zero-based index ``place`` among that tree's ``n_leaves``, a
        ``digest``, and a caller-defined numeric id ``origin`` that is returned with its proof.
        """
        if band_height < 1:
            raise ValueError("a band has at least one level")
        sweep_fn = partial(_sweep_forward, band_height=band_height)
        bands = []
        while not bands or max_leaves > 1 << band_height * len(bands):
            label = ((col("place") + 1) * _MAX_LEVELS).alias("label")
            messages = leaves.select("tree", label, "n_leaves", "origin", "digest")
            bands.append(
                store(
                    _run_sweep(
                        messages, band_height, asc("label"), sweep_fn, _NODE_SCHEMA
                    )
                )
            )
            leaves = (
                bands[-1]
                .where("is_top")
                .select(
                    "tree",
                    _subtree_index(band_height).alias("place"),
                    (shiftright(col("n_leaves") - 1, band_height) + 1).alias(
                        "n_leaves"
                    ),
                    col("label").alias("origin"),
                    "digest",
                )
            )
        return cls(bands, leaves, band_height)

    def proofs(self, suffixes: DataFrame | None = None) -> DataFrame:
        """Return each leaf's ``tree``, ``origin``, ``digest``, tree root ``top`` and ``proof``.

        Proofs are built by the backward sweep. If given, ``suffixes`` holds a ``proof`` per
        ``tree`` that continues from the tree's root and is appended to its leaves' proofs.
        """
        if suffixes is None:
            proofs_df = self.tops.withColumn("proof", array().cast(PROOF_TYPE))
        else:
            proofs_df = self.tops.join(suffixes, "tree")
        proofs_df = proofs_df.withColumn("top", col("digest"))
        for nodes in reversed(self.bands):
            root_proofs = proofs_df.selectExpr(
                "tree", "origin AS label", "top", "proof"
            )
            messages = nodes.drop("n_leaves", "is_top").unionByName(
                root_proofs, allowMissingColumns=True
            )
            proofs_df = _run_sweep(
                messages,
                self.band_height,
                desc("label"),
                _sweep_backward,
                _LEAF_PROOF_SCHEMA,
            )
        return proofs_df
