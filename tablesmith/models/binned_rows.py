"""Training data for multiple boosted models, binned once and packed into blocks that all models scan together.

A *pass* is one Spark job. Each task sums the gradients and Hessians of its blocks by model, open node, feature and bin.
A shuffle distributes the nodes evenly across tasks, which merge those histograms and choose the splits. If the total
histogram size cannot exceed ``COLLECTED_BYTES``, the shuffle is skipped and the driver merges the partial aggregates.

Deep trees have many small nodes whose histograms would be larger than their rows, so each node is sent in whichever
form is smaller. A small non-root node is *gathered*: the task that receives its rows builds its entire subtree (Panda
et al., 2009). Derivatives are quantized to multiples of a power of two, which makes their sums exact, so the trees are
identical for either form, any number of blocks and any row order. This also allows histogram subtraction: the larger
child's histogram is the parent's minus the smaller child's.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cache, partial
from itertools import count, groupby, starmap
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablesmith.execution import limit_arrow_batch_bytes, materialize
from tablesmith.models.settings import Boosting
from tablesmith.models.splits import (
    BINS,
    Branch,
    traverse_tree,
    histograms,
    find_leaf_indices,
    row_dtype,
)
from tablesmith.operators.batches import as_matrix

# Each task streams the blocks of its partition, so these limits bound its memory regardless of table size.
BLOCK_BYTES = 4 << 20
BATCH_BYTES = 4 << 20
MARGIN_BYTES = 24 << 20

MIN_PARTITION_ROWS = 1000
COLLECTED_BYTES = 32 << 20
TASK_BYTES = 128 << 20

# Size limits for gathering a node on one task. The row limit is multiplied by the number of models in the pass,
# because with more models, larger nodes can be gathered without causing task skew.
GATHERED_ROWS = 50_000
GATHERED_BYTES = 32 << 20

# Sums of two billion values quantized to this step are still exact.
QUANTIZATION_STEP = 2.0**-22

LOGISTIC, SQUARED = "logistic", "squared"

_CHUNK_SCHEMA = "part int, content binary"
_BLOCK_SCHEMA = "lots binary, folds binary, labels binary, bins binary, margins binary"
_PARTIAL_RESULT_SCHEMA = "model int, node int, depth int, is_gathered boolean, task int, is_histogram boolean, loss double, content binary"
_BRANCH_SCHEMA = (
    "model int, node int, is_finished boolean, loss double, sums binary, nodes binary"
)

# Each bin stores a row count, a gradient sum and a Hessian sum.
_HISTOGRAM_BYTES_PER_FEATURE = BINS * 3 * 8


class SplitRequest(NamedTuple):
    """One model's request for a pass to find the best splits for the ``open_nodes`` of its ``tree``.

    ``unapplied`` lists the finished trees not yet added to the stored margins. ``parent_sums`` holds the previous
    level's histograms, keyed by left child ID.
    """

    model: int
    settings: Boosting
    columns: np.ndarray
    held_out: int | None
    round_no: int
    unapplied: list[np.ndarray]
    tree: np.ndarray
    open_nodes: np.ndarray
    parent_sums: Mapping[int, bytes] = {}

    @property
    def depth(self) -> int:
        """The depth shared by all open nodes."""
        return int(self.tree["depth"][self.open_nodes[0]])


class BranchResult(NamedTuple):
    """The ``nodes`` of the branch grown at an open ``node`` in one pass, plus the held-out ``loss`` for a root.

    ``sums`` is the node's histogram. It is empty if the next pass cannot use it or too much data would be collected.
    """

    model: int
    node: int
    is_finished: bool
    loss: float
    sums: bytes
    nodes: bytes


class _NodeRoutes(NamedTuple):
    """The ``nodes`` to compute, whether each is gathered, whether it is sent as a histogram, and its target task."""

    nodes: np.ndarray
    is_gathered: np.ndarray
    is_summed: np.ndarray
    tasks: np.ndarray


def assign_tasks(costs: np.ndarray, n_tasks: int) -> np.ndarray:
    """Assign work items to tasks by descending cost, using a round-robin that reverses direction each round."""
    round_no, offset = np.divmod(np.argsort(np.argsort(-costs, kind="stable")), n_tasks)
    return np.where(round_no % 2, n_tasks - 1 - offset, offset)


def _task_count(n_bytes: int, cores: int) -> int:
    """Return a task count that is a multiple of ``cores`` and limits each task to roughly ``TASK_BYTES``."""
    return cores * max(math.ceil(n_bytes / (cores * TASK_BYTES)), 1)


def _nodes_to_compute(request: SplitRequest, max_gathered_rows: int) -> np.ndarray:
    """Return the open nodes, excluding those whose histograms will be derived by subtraction."""
    row_counts = request.tree["rows"]
    open_nodes = set(request.open_nodes.tolist())
    left_children = (
        left for left in request.parent_sums if {left, left + 1} <= open_nodes
    )
    larger_children = (
        left + int(row_counts[left + 1] > row_counts[left]) for left in left_children
    )
    return np.array(
        sorted(
            open_nodes
            - {node for node in larger_children if row_counts[node] > max_gathered_rows}
        )
    )


def _siblings_to_derive(
    request: SplitRequest, routes: _NodeRoutes
) -> dict[int, tuple[int, bytes]]:
    """Map each computed node whose open sibling is derived by subtraction to that sibling and the parent histogram."""
    derived_nodes = set(request.open_nodes.tolist()) - set(routes.nodes.tolist())
    return {
        node: (sibling, parent_histogram)
        for left, parent_histogram in request.parent_sums.items()
        for node, sibling in ((left, left + 1), (left + 1, left))
        if sibling in derived_nodes
    }


def _route(
    requests: Sequence[SplitRequest], n_parts: int, cores: int
) -> tuple[list[_NodeRoutes], int]:
    """Return the node routes for a pass and an upper bound on the bytes it transfers.

    A gathered node costs rows * features * remaining levels. Any other node costs one histogram per partition.
    """
    plans, costs, n_bytes = [], [], 0
    for request in requests:
        width = len(request.columns)
        row_bytes = row_dtype(width).itemsize
        histogram_bytes = n_parts * width * _HISTOGRAM_BYTES_PER_FEATURE
        max_gathered_rows = min(
            GATHERED_ROWS * len(requests), GATHERED_BYTES // row_bytes
        )
        node_ids = _nodes_to_compute(request, max_gathered_rows)
        row_counts = request.tree["rows"][node_ids]
        depth = request.depth
        is_gathered = (depth > 0) & (row_counts <= max_gathered_rows)
        is_summed = (depth == 0) | (
            ~is_gathered
            & (histogram_bytes < np.maximum(row_counts * row_bytes, BATCH_BYTES))
        )
        plans.append((node_ids, is_gathered, is_summed))
        costs.append(
            np.where(
                is_gathered,
                row_counts * (request.settings.max_depth - depth),
                n_parts * BINS,
            )
            * width
        )
        n_bytes += int(
            np.where(is_summed, histogram_bytes, row_counts * row_bytes).sum()
        )
    tasks = np.split(
        assign_tasks(np.concatenate(costs), _task_count(n_bytes, cores)),
        np.cumsum(list(map(len, costs)))[:-1],
    )
    return [
        _NodeRoutes(*plan, task_ids) for plan, task_ids in zip(plans, tasks)
    ], n_bytes


@cache
def _schema(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


def _quantize(values: np.ndarray) -> np.ndarray:
    return np.rint(values / QUANTIZATION_STEP) * QUANTIZATION_STEP


def _loss_derivatives(margins: np.ndarray, labels: np.ndarray, loss: str) -> np.ndarray:
    if loss == SQUARED:
        return np.column_stack([margins - labels, np.ones(len(labels))])
    probabilities = 0.5 + 0.5 * np.tanh(margins / 2)
    return np.column_stack(
        [probabilities - labels, probabilities * (1 - probabilities)]
    )


def _losses(margins: np.ndarray, labels: np.ndarray, loss: str) -> np.ndarray:
    return (
        (margins - labels) ** 2
        if loss == SQUARED
        else np.logaddexp(0, margins) - labels * margins
    )


class _Block:
    """One row of the blocks DataFrame, deserialized inside a task."""

    def __init__(
        self,
        row_hashes: bytes,
        folds: bytes,
        labels: bytes,
        bins: bytes,
        margins: bytes,
    ) -> None:
        self.lots = np.frombuffer(row_hashes, np.uint64)
        self.folds = np.frombuffer(folds, np.int32)
        self.labels = np.frombuffer(labels)
        self.bins = np.frombuffer(bins, np.uint8).reshape(len(self.lots), -1)
        self.margins = np.frombuffer(margins).reshape(-1, len(self.lots))
        self._by_columns = {tuple(range(self.bins.shape[1])): self.bins}

    def columns(self, request: SplitRequest) -> np.ndarray:
        """Return the bins for the model's columns, cached for reuse by models with the same columns."""
        if (columns := tuple(request.columns.tolist())) not in self._by_columns:
            self._by_columns[columns] = self.bins.take(columns, axis=1)
        return self._by_columns[columns]

    def current(
        self, request: SplitRequest, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the model's bins and margins at the given row indices, with all finished trees applied."""
        bins = self.columns(request).take(rows, axis=0)
        margins = self.margins[request.model].take(rows)
        for tree in request.unapplied:
            margins += tree["value"].take(find_leaf_indices(tree, bins))
        return bins, margins

    def shares(
        self, request: SplitRequest, routes: _NodeRoutes, loss: str
    ) -> Iterator[tuple[tuple, float, np.ndarray]]:
        """Yield each routed node's key, held-out loss (roots only) and partial histogram or rows from this block."""
        n_nodes, depth = len(routes.nodes), request.depth
        slot_by_node = np.full(len(request.tree), n_nodes, np.min_scalar_type(n_nodes))
        slot_by_node[routes.nodes] = np.arange(n_nodes)
        slots = slot_by_node.take(
            traverse_tree(request.tree, self.columns(request), depth)
        )
        rows = np.flatnonzero(
            (slots < n_nodes)
            & (self.folds != request.held_out)
            & self._is_drawn(request)
        )
        if n_nodes > 1:
            rows = rows.take(np.argsort(slots.take(rows), kind="stable"))
        bounds = np.searchsorted(
            slots.take(rows), np.arange(n_nodes + 1, dtype=slots.dtype)
        )
        bins, margins = self.current(request, rows)
        derivatives = _quantize(
            _loss_derivatives(margins, self.labels.take(rows), loss)
        ).astype(np.float32)
        held_out_loss = (
            self._held_out_loss(request, loss)
            if request.settings.patience and not depth
            else 0.0
        )
        for i in np.flatnonzero((np.diff(bounds) > 0) | (depth == 0)):
            span, (node_id, is_gathered, is_summed, task) = slice(*bounds[i : i + 2]), (
                x[i].item() for x in routes
            )
            content = (histograms if is_summed else _pack_rows)(
                bins[span], derivatives[span]
            )
            yield (
                request.model,
                node_id,
                depth,
                is_gathered,
                task,
                is_summed,
            ), held_out_loss, content

    def _held_out_loss(self, request: SplitRequest, loss: str) -> float:
        rows = np.flatnonzero(self.folds == request.held_out)
        return _quantize(
            _losses(self.current(request, rows)[1], self.labels.take(rows), loss)
        ).sum()

    def _is_drawn(self, request: SplitRequest) -> np.ndarray | bool:
        """Return the subsampling mask. Row hashes are multiplied by a per-tree odd number to resample for each tree."""
        if request.settings.row_share == 1:
            return True
        multiplier = (
            np.random.SeedSequence(
                [request.settings.seed, request.round_no]
            ).generate_state(1, np.uint64)
            | 1
        )
        return self.lots * multiplier < np.uint64(request.settings.row_share * 2**64)


def _iter_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )


def _map_tuples(df: DataFrame, function: partial, schema: StructType) -> DataFrame:
    """Apply ``function`` to each partition, limiting output Arrow batches by the size of the final binary column."""
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for row in function(_iter_tuples(batches)):
            buffer.append(row)
            buffered_bytes += len(row[-1])
            if buffered_bytes >= BATCH_BYTES:
                yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)

    return df.mapInArrow(map_partition, schema)


def _binned_dtype(width: int) -> np.dtype:
    return np.dtype(
        [("lot", "i8"), ("fold", "i4"), ("label", "f8"), ("bins", "u1", (width,))]
    )


def _bin_and_partition(
    edges: Sequence[np.ndarray], n_parts: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bin each batch so that only one byte per value is shuffled, then assign its chunks to partitions round-robin."""
    counter = count(TaskContext.get().partitionId())
    for batch in batches:
        rows = np.empty(len(batch), _binned_dtype(len(edges)))
        for name in ("lot", "fold", "label"):
            rows[name] = batch[name].to_numpy()
        for i, column in enumerate(as_matrix(batch["values"], len(edges)).T):
            rows["bins"][:, i] = len(edges[i]) - (
                column.copy() <= edges[i][:, None]
            ).sum(axis=0, dtype=np.uint8)
        chunks = [
            chunk.tobytes()
            for chunk in np.array_split(rows, min(n_parts, math.isqrt(len(rows)) + 1))
        ]
        yield pa.record_batch(
            {
                "part": np.int32([next(counter) % n_parts for _ in chunks]),
                "content": chunks,
            }
        )


def _build_blocks(
    width: int, first_margins: Sequence[float], block_rows: int, pieces: Iterator[tuple]
) -> Iterator[tuple]:
    def serialize_block(content: bytearray) -> tuple:
        rows = np.frombuffer(content, dtype)
        return (
            *(rows[name].tobytes() for name in dtype.names),
            np.float64(first_margins).repeat(len(rows)).tobytes(),
        )

    dtype, buffer = _binned_dtype(width), bytearray()
    for _, content in pieces:
        buffer += content
        while len(buffer) >= (block_bytes := block_rows * dtype.itemsize):
            yield serialize_block(buffer[:block_bytes])
            del buffer[:block_bytes]
    if buffer:
        yield serialize_block(buffer)


def _compute_node_partials(
    routed: Sequence[tuple[SplitRequest, _NodeRoutes]], loss: str, rows: Iterator[tuple]
) -> Iterator[tuple]:
    """Yield node rows block by block, and pre-aggregate histograms across blocks, flushing them at the memory limit."""
    node_histograms, losses = {}, {}

    def flush() -> Iterator[tuple]:
        return (
            (*key, losses.pop(key), node_histograms.pop(key).tobytes())
            for key in list(node_histograms)
        )

    for block in starmap(_Block, rows):
        for request, routes in routed:
            for key, held_out_loss, content in block.shares(request, routes, loss):
                if key[-1]:
                    node_histograms[key] = node_histograms.get(key, 0) + content
                    losses[key] = losses.get(key, 0) + held_out_loss
                else:
                    yield *key, held_out_loss, content.tobytes()
        if (
            sum(content.nbytes for content in node_histograms.values())
            > COLLECTED_BYTES
        ):
            yield from flush()
    yield from flush()


def _merge_and_split_nodes(
    models: dict[int, tuple[Boosting, int, dict]],
    keeps_sums: bool,
    shares: Iterable[tuple],
) -> Iterator[tuple]:
    """Merge each node's partial results and split it. Only gathered nodes keep over ``BATCH_BYTES`` buffered."""
    for (model, node, depth, is_gathered), partials in groupby(
        shares, lambda row: row[:4]
    ):
        settings, width, siblings = models[model]
        hist, buffer, held_out_loss = 0, bytearray(), 0.0
        for *_, is_histogram, loss, content in partials:
            held_out_loss += loss
            if is_histogram:
                hist += np.frombuffer(content).reshape(3, 1, width, BINS)
            else:
                buffer += content
            if not is_gathered and len(buffer) > BATCH_BYTES:
                hist = hist + histograms(*_unpack_rows(buffer, width))
                buffer = bytearray()
        rows = _unpack_rows(buffer, width)
        nodes_to_split = [(node, is_gathered, hist := hist + histograms(*rows))]
        if node in siblings:
            sibling, parent_histogram = siblings[node]
            nodes_to_split.append(
                (
                    sibling,
                    False,
                    np.frombuffer(parent_histogram).reshape(hist.shape) - hist,
                )
            )
        for node_id, is_finished, hist in nodes_to_split:
            branch = Branch(depth, settings)
            if is_finished:
                branch.finish(*rows, hist)
            else:
                branch.split(np.zeros(1, np.intp), hist)
            retain = keeps_sums and not is_finished and depth + 1 < settings.max_depth
            yield model, node_id, is_finished, held_out_loss, (
                hist.tobytes() if retain else b""
            ), branch.nodes.tobytes()


def _pack_rows(bins: np.ndarray, slopes: np.ndarray) -> np.ndarray:
    rows = np.empty(len(bins), row_dtype(bins.shape[1]))
    for name, values in (("bins", bins), ("slopes", slopes)):
        rows[name] = values.ravel().view(rows.dtype[name])
    return rows


def _unpack_rows(content: bytearray, width: int) -> tuple[np.ndarray, np.ndarray]:
    rows = np.frombuffer(content, row_dtype(width))
    return rows["bins"].copy().view(np.uint8).reshape(-1, width), rows[
        "slopes"
    ].copy().view(np.float32).reshape(-1, 2)


def _update_margins(
    requests: Sequence[SplitRequest], rows: Iterator[tuple]
) -> Iterator[tuple]:
    for row in rows:
        block = _Block(*row)
        margins = block.margins.copy()
        for request in requests:
            _, margins[request.model] = block.current(
                request, np.arange(len(block.lots))
            )
        yield *row[:-1], margins.tobytes()


@dataclass(frozen=True)
class BinnedRows:
    """A checkpointed DataFrame of blocks, storing one byte per feature and one margin per model for each input row."""

    blocks: DataFrame
    n_parts: int
    loss: str

    @classmethod
    def pack(
        cls,
        rows: DataFrame,
        n_rows: int,
        edges: Sequence[np.ndarray],
        first_margins: Sequence[float],
        loss: str,
    ) -> BinnedRows:
        """Bin and pack rows of ``lot`` (row hash), ``fold``, ``label`` and ``values`` (one per array in ``edges``)."""
        spark = rows.sparkSession
        row_bytes = _binned_dtype(len(edges)).itemsize
        margin_bytes = 8 * len(first_margins)
        n_tasks = _task_count(
            n_rows * (row_bytes + margin_bytes), spark.sparkContext.defaultParallelism
        )
        n_parts = min(n_tasks, math.ceil(n_rows / MIN_PARTITION_ROWS))
        block_rows = math.ceil(
            min(BLOCK_BYTES / row_bytes, MARGIN_BYTES / margin_bytes)
        )
        chunks = rows.mapInArrow(
            lambda batches: _bin_and_partition(edges, n_parts, batches), _CHUNK_SCHEMA
        )
        pack_fn = partial(_build_blocks, len(edges), first_margins, block_rows)
        with limit_arrow_batch_bytes(spark, BATCH_BYTES):
            blocks = materialize(
                _map_tuples(
                    chunks.repartitionById(n_parts, "part"),
                    pack_fn,
                    _schema(_BLOCK_SCHEMA),
                )
            )
        return cls(blocks, n_parts, loss)

    def grow(self, requests: Sequence[SplitRequest]) -> list[BranchResult]:
        """Run one pass, growing a branch at each open node of each model."""
        spark = self.blocks.sparkSession
        routes, n_bytes = _route(
            requests, self.n_parts, spark.sparkContext.defaultParallelism
        )
        n_tasks = 1 + max(int(route.tasks.max()) for route in routes)
        merge_on_driver = n_bytes <= COLLECTED_BYTES and all(
            route.is_summed.all() for route in routes
        )
        routed = list(zip(requests, routes))
        n_features = sum(
            (len(req.open_nodes) - int(route.is_gathered.sum())) * len(req.columns)
            for req, route in routed
        )

        scan_fn = partial(
            _compute_node_partials,
            [(req._replace(parent_sums={}), route) for req, route in routed],
            self.loss,
        )
        models = {
            req.model: (req.settings, len(req.columns), _siblings_to_derive(req, route))
            for req, route in routed
        }
        split_fn = partial(
            _merge_and_split_nodes,
            models,
            n_features * _HISTOGRAM_BYTES_PER_FEATURE <= COLLECTED_BYTES,
        )
        partials = _map_tuples(self.blocks, scan_fn, _schema(_PARTIAL_RESULT_SCHEMA))
        with limit_arrow_batch_bytes(spark, BATCH_BYTES):
            if merge_on_driver:
                return list(
                    starmap(
                        BranchResult,
                        split_fn(sorted(partials.collect(), key=itemgetter(0, 1))),
                    )
                )
            by_node = partials.repartitionById(n_tasks, "task").sortWithinPartitions(
                "model", "node"
            )
            return list(
                starmap(
                    BranchResult,
                    _map_tuples(by_node, split_fn, _schema(_BRANCH_SCHEMA)).collect(),
                )
            )

    def apply(self, requests: Sequence[SplitRequest]) -> BinnedRows:
        """Add the unapplied trees to the stored margins and checkpoint the result."""
        updated_blocks = _map_tuples(
            self.blocks, partial(_update_margins, requests), self.blocks.schema
        )
        with limit_arrow_batch_bytes(self.blocks.sparkSession, BATCH_BYTES):
            return replace(self, blocks=materialize(updated_blocks))

    def margins_in(self, folds: Sequence[int | None]) -> DataFrame:
        """For each ``model``, return the ``label`` and stored ``margin`` of the rows in ``folds[model]``."""

        def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in (_Block(*row) for row in _iter_tuples(batches)):
                for model, fold in enumerate(folds):
                    rows = np.flatnonzero(block.folds == fold)
                    columns = [
                        np.full(len(rows), model, np.int32),
                        block.labels[rows],
                        block.margins[model, rows],
                    ]
                    yield pa.record_batch(columns, ["model", "label", "margin"])

        return self.blocks.mapInArrow(unpack, "model int, label double, margin double")
