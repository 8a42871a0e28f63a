"""Boosted trees for one or many fits at once: fit, score, store and reload with a manifest.

Seed checks, cross-validation and settings searches need dozens of similar models, and each grows by
thousands of small steps: every level of every tree adds up gradient histograms over all rows. As Spark
jobs of their own, these steps take far longer than their work. Rows are held as blocks of binned
inputs, a byte each, so a task has room for a million of them. A data set up to that size needs no
exchange, and each of its fits runs through in one task. For larger ones, every level is one job for
all fits: it adds up the histograms, whose size depends on inputs and bins only, and hands the driver
one split per node. Both ways give the same trees.

Gradients are rounded to multiples of 2**-24, which makes their sums exact in any order, and rows are
sampled by a hash of their content. So equal rows and seeds give equal trees on any layout.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass, field
from types import SimpleNamespace as Plain  # travels to tasks without its class

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators.treeshap import Tree
from txnrisk.session import ensure_checkpoint_dir, path_exists

BLOCK_ROWS = 1 << 20    # most rows of a data set that one task holds whole
PACKED_ROWS = 1 << 16   # most rows that are binned at a time, on average
CHUNK_ROWS = 1 << 14    # rows added up at a time, few enough for the processor's cache
EDGE_ROWS = 20_000      # rows per data set, on average, that bin edges are taken from
PENALTY = 1.0           # added to the curvature of every leaf, so leaves of few rows stay small
CHECKPOINT_ROUNDS = 50
NODE_SCHEMA = ("tree int, node int, left int, right int, feature int, threshold double, value double, "
               "cover double, gain double")


@dataclass(frozen=True)
class GBTSettings:
    """Learner settings. ``patience`` is the number of rounds without gain on the validation
    rows after which a fit ends; the trees up to its best round are kept."""

    max_iter: int = 500
    max_depth: int = 6
    step_size: float = 0.05
    row_share: float = 0.8
    column_share: float = 0.8
    min_child_weight: float = 1.0
    patience: int = 50
    max_bins: int = 32
    seed: int = 42


@dataclass
class Manifest:
    inputs: list[str]
    medians: list[float]
    threshold: float
    model_version: str
    settings: dict = field(default_factory=dict)
    metrics: dict = field(default_factory=dict)

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @staticmethod
    def from_json(text: str) -> "Manifest":
        return Manifest(**json.loads(text))


@dataclass
class Model:
    """Trees whose leaf values add up to the log-odds of fraud, and the gain of every split."""

    trees: list[Tree]
    gains: list[np.ndarray]

    def importances(self, n_inputs: int) -> np.ndarray:
        """Every input's part of the gain of all splits."""
        total = np.zeros(n_inputs)
        for tree, gain in zip(self.trees, self.gains):
            np.add.at(total, tree.feature[tree.feature >= 0], gain[tree.feature >= 0])
        return total / (total.sum() or 1.0)

    def probability(self, x: np.ndarray) -> np.ndarray:
        margin = np.zeros(len(x))
        for tree in self.trees:
            margin += tree.value[leaf_of(tree, x, tree.threshold)]
        return 1 / (1 + np.exp(-margin))


def leaf_of(tree: Tree | Plain, x: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """The node that every row of ``x`` ends in; ``limit`` holds the largest value that goes left."""
    node = np.zeros(len(x), np.int64)
    while (tree.feature[node] >= 0).any():
        node = one_down(tree, x, limit, node)
    return node


def one_down(tree: Tree | Plain, x: np.ndarray, limit: np.ndarray, node: np.ndarray) -> np.ndarray:
    """The node below ``node`` that every row of ``x`` belongs to; leaves stay as they are."""
    split = tree.feature[node]
    below = x[np.arange(len(x)), split] <= limit[node]
    return np.where(split < 0, node, np.where(below, tree.left[node], tree.right[node]))


@dataclass
class Growing:
    """One fit while it grows: finished trees, the tree in work and its open nodes."""

    data: int
    settings: GBTSettings
    weight: float               # of a fraud row
    model: Model
    tree: Tree | None = None
    limit: np.ndarray | None = None   # bins instead of thresholds
    gain: np.ndarray | None = None
    open: np.ndarray | None = None
    depth: int = 0
    losses: list[float] = field(default_factory=list)

    def plain(self) -> Plain:
        """What a task needs to know to grow the open nodes."""
        tree = Plain(**{c: getattr(self.tree, c) for c in ("left", "right", "feature", "value")})
        return Plain(tree=tree, limit=self.limit, open=self.open, weight=self.weight, settings=Plain(**vars(self.settings)))

    def start_tree(self) -> None:
        self.tree = Tree(*(np.array([v]) for v in (-1, -1, -1)), *(np.zeros(1) for _ in range(3)))
        self.limit, self.gain, self.open = np.zeros(1, np.int64), np.zeros(1), np.zeros(1, np.int64)

    def split(self, found: np.ndarray) -> np.ndarray:
        """Split the open nodes by rows of (gain, input, bin, slope and curvature left, and right).

        The two nodes below each become the open ones, unless they lie as deep as allowed.
        Returns which nodes were split.
        """
        tree = self.tree
        if len(tree.left) == 1:
            tree.cover[0], self.depth = found[0, 4] + found[0, 6], 0
        split = np.flatnonzero(found[:, 0] > 1e-9)
        gain, feature, limit, *sides = found[split].T
        node, below = self.open[split], len(tree.left) + 2 * np.arange(len(split))
        tree.left[node], tree.right[node], tree.feature[node] = below, below + 1, feature
        self.limit[node], self.gain[node] = limit, gain
        slope, curve = (np.stack(pair, axis=1).ravel() for pair in (sides[::2], sides[1::2]))
        none = np.full(len(slope), -1)
        tree.left, tree.right, tree.feature = (np.append(c, none) for c in (tree.left, tree.right, tree.feature))
        tree.value = np.append(tree.value, -self.settings.step_size * slope / (curve + PENALTY))
        tree.cover = np.append(tree.cover, curve)
        self.limit, self.gain = np.append(self.limit, none), np.append(self.gain, np.zeros(len(none)))
        self.depth += 1
        deeper = self.depth < self.settings.max_depth
        self.open = np.arange(len(tree.left) - len(none), len(tree.left)) if deeper else none[:0]
        return split

    def keep_tree(self) -> None:
        """Add the finished tree; its thresholds are bins until ``with_thresholds``."""
        self.tree.threshold = self.limit.astype(float)
        self.model.trees.append(self.tree)
        self.model.gains.append(self.gain)

    def ended(self) -> bool:
        """True once validation loss has not fallen for too long; keeps the best trees then."""
        rounds = len(self.model.trees)
        best = int(np.argmin(self.losses)) if self.losses else rounds
        if rounds < self.settings.max_iter and len(self.losses) - 1 - best < self.settings.patience:
            return False
        self.model = Model(self.model.trees[:best], self.model.gains[:best])
        return True


def make_block(data: int, bins: np.ndarray, label: np.ndarray, checked: np.ndarray, key: np.ndarray,
               margins: dict[str, np.ndarray]) -> Plain:
    """Some rows of one data set, those to validate on ``checked``, with the log-odds of every fit."""
    return Plain(data=data, bins=bins, label=label, checked=checked, key=key, margins=margins)


def slopes(block: Plain, name: str, fit: Plain, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows sampled for a tree, with the slope and curvature of their loss."""
    salt = np.uint64((fit.settings.seed * 1_000_003 + rounds) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    drawn = (block.key ^ salt) * np.uint64(0xD6E8FEB86659FD93)
    drawn = ((drawn ^ (drawn >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(40)
    rows = np.flatnonzero(~block.checked & (drawn < fit.settings.row_share * (1 << 24)))
    p = 1 / (1 + np.exp(-block.margins[name][rows]))
    weight = np.where(block.label[rows] == 1, fit.weight, 1.0)
    exact = float(1 << 24)
    return rows, np.round((p - block.label[rows]) * weight * exact) / exact, np.round(p * (1 - p) * weight * exact) / exact


def drawn_inputs(settings: Plain | GBTSettings, rounds: int, inputs: int) -> np.ndarray:
    """The inputs that a tree may split at."""
    drawn = np.random.default_rng([settings.seed, rounds]).permutation(inputs)
    return np.sort(drawn[:max(1, round(settings.column_share * inputs))])


def bin_sums(bins: np.ndarray, place: np.ndarray, weights: tuple[np.ndarray, np.ndarray], nodes: int, most: int) -> np.ndarray:
    """Sums of slope and curvature by node, input and bin, of rows that lie in node ``place``.

    ``bins`` holds a line per input. With many rows to a node, inputs are counted two at a time,
    in a table of both their bins whose lines and columns add up to the sums of each.
    """
    inputs, wide = len(bins), most
    if nodes * most * most <= min(len(place), CHUNK_ROWS):
        wide = most * most
        bins = np.concatenate([bins, np.zeros((inputs % 2, len(place)), bins.dtype)])
        bins = bins[::2].astype(np.uint16) * np.uint16(most) + bins[1::2]
    sums = np.zeros((2, len(bins), nodes * wide))
    for start in range(0, len(place), CHUNK_ROWS):
        chunk = slice(start, start + CHUNK_ROWS)
        first = place[chunk] * wide
        for k, line in enumerate(bins[:, chunk]):
            cell = first + line
            for total, weight in zip(sums, weights):
                total[k] += np.bincount(cell, weight[chunk], nodes * wide)
    if wide > most:
        both = sums.reshape(2, len(bins), nodes, most, most)
        sums = np.stack([both.sum(axis=4), both.sum(axis=3)], axis=2).reshape(2, -1, nodes, most)[:, :inputs]
    return sums.reshape(2, inputs, nodes, most).swapaxes(1, 2)


def histogram(block: Plain, name: str, fit: Plain, rounds: int) -> np.ndarray:
    """Sums of slope and curvature by open node, drawn input and bin."""
    rows, *weights = slopes(block, name, fit, rounds)
    place = np.full(len(fit.tree.left), -1)
    place[fit.open] = np.arange(len(fit.open))
    place = place[leaf_of(fit.tree, block.bins, fit.limit)[rows]]
    inside = np.flatnonzero(place >= 0)
    columns = drawn_inputs(fit.settings, rounds, block.bins.shape[1])
    return bin_sums(block.bins.T[columns][:, rows[inside]], place[inside], tuple(w[inside] for w in weights),
                    len(fit.open), fit.settings.max_bins)


def best_splits(sums: np.ndarray, fit: Plain | Growing, columns: np.ndarray) -> np.ndarray:
    """The split with the highest gain of every node; ``columns`` are the inputs of ``sums``."""
    left = np.cumsum(sums, axis=3)
    whole = left[:, :, :, -1:]
    right = whole - left
    worth = [s[0] ** 2 / (s[1] + PENALTY) for s in (left, right, whole)]
    least = fit.settings.min_child_weight
    gain = np.where((left[1] >= least) & (right[1] >= least), worth[0] + worth[1] - worth[2], 0)
    flat = gain.reshape(len(gain), -1).argmax(axis=1)
    node = np.arange(len(gain))
    column, limit = np.divmod(flat, gain.shape[2])
    return np.stack([gain[node, column, limit], columns[column], limit, *left[:, node, column, limit],
                     *right[:, node, column, limit]], axis=1)


def checked_loss(block: Plain, name: str, balance: float) -> float:
    """Log loss of the validation rows, fraud rows weighted so that both classes count alike."""
    margin, label = block.margins[name][block.checked], block.label[block.checked]
    return float((np.logaddexp(0, np.where(label == 1, -margin, margin)) * np.where(label == 1, balance, 1.0)).sum())


def to_blocks(rows: DataFrame, counts: list[int], edges: list[list[np.ndarray]]) -> "RDD":
    """Numbered blocks, ``counts`` of them for every data set."""
    first = np.concatenate([[0], np.cumsum(counts)]).tolist()
    slot = F.element_at(F.array(*map(F.lit, first)), F.col("data") + 1) + F.pmod(
        "key", F.element_at(F.array(*map(F.lit, counts)), F.col("data") + 1))
    shared = rows.sparkSession.sparkContext.broadcast(edges)

    def pack(table: pa.Table) -> pa.Table:
        data = table.column("data")[0].as_py()
        x = np.array(table.column("inputs").combine_chunks().flatten()).reshape(table.num_rows, -1)
        bins = np.stack([np.searchsorted(e, x[:, k]) for k, e in enumerate(shared.value[data])], axis=1)
        columns = [bins.astype(np.uint8), *(np.array(table.column(c)) for c in ("label", "checked", "key"))]
        return pa.table({"slot": table.column("slot")[:1], "data": table.column("data")[:1],
                         **{f"c{k}": pa.array([c.tobytes("F")]) for k, c in enumerate(columns)}})

    packed = rows.withColumn("slot", slot.cast("int")).groupBy("slot").applyInArrow(
        pack, "slot int, data int, c0 binary, c1 binary, c2 binary, c3 binary")

    def unpack(row) -> Plain:
        label, checked, key = (np.frombuffer(row[k], t) for k, t in (("c1", np.int32), ("c2", bool), ("c3", np.uint64)))
        return make_block(row["data"], np.frombuffer(row["c0"], np.uint8).reshape(-1, len(label)).T, label, checked, key, {})

    return packed.rdd.map(lambda r: (r["slot"], unpack(r)))


def merged(blocks: list[Plain], name: str) -> Plain:
    """Blocks of one data set as a single one for the fit ``name``."""
    bins = np.concatenate([b.bins.T for b in blocks], axis=1).T
    label, checked, key = (np.concatenate([getattr(b, c) for b in blocks]) for c in ("label", "checked", "key"))
    return make_block(blocks[0].data, bins, label, checked, key, {name: np.zeros(len(label))})


def bin_edges(rows: DataFrame, sizes: list[int], most: int) -> list[list[np.ndarray]]:
    """Per data set and input, the largest value of every bin but the last, from sampled rows."""
    share = F.element_at(F.array(*[F.lit(min(1.0, EDGE_ROWS / max(1, n))) for n in sizes]), F.col("data") + 1)
    sample = rows.where(~F.col("checked") & (F.pmod(F.xxhash64("key"), F.lit(1 << 20)) < share * (1 << 20)))
    found: list[list] = [[] for _ in sizes]
    for data, inputs in sample.select("data", "inputs").toLocalIterator():
        found[data].append(inputs)
    edges = []
    for values in found:
        x = np.sort(np.array(values, float), axis=0)
        at = (np.arange(1, most) * len(x)) // most
        edges.append([np.unique(column[at]) for column in x.T])
    return edges


def fit_all(rows: DataFrame, fits: dict[str, tuple[str, GBTSettings]]) -> dict[str, Model]:
    """Fit many models side by side: each name stands for (data set, settings).

    ``rows`` holds (data, split, label, inputs); the splits ``train`` and ``validation`` are
    used. Fraud rows weigh legitimate/fraud of the train rows, so both classes count alike. Without
    validation rows a fit takes all its rounds; without train rows of both classes it has no trees
    and scores 0.5. All fits must use the same number of bins.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    names = sorted({data for data, _ in fits.values()})
    most = next(iter(fits.values()))[1].max_bins
    rows = rows.where(F.col("split").isin("train", "validation") & F.col("data").isin(names))
    counts = {(r["data"], r["split"], r["label"]): r["count"] for r in rows.groupBy("data", "split", "label").count().collect()}
    sizes = [sum(n for (data, _, _), n in counts.items() if data == name) for name in names]
    rows = rows.select((F.array_position(F.array(*map(F.lit, names)), F.col("data")) - 1).cast("int").alias("data"),
                       F.col("label").cast("int").alias("label"), (F.col("split") == "validation").alias("checked"),
                       F.xxhash64("inputs", "label").alias("key"), "inputs")
    growing, done, balance = {}, {}, {}
    for name, (data, settings) in fits.items():
        (fraud, legitimate), (seen, unseen) = ([counts.get((data, split, y), 0) for y in (1, 0)]
                                               for split in ("train", "validation"))
        if fraud and legitimate:
            growing[name] = Growing(names.index(data), settings, legitimate / fraud, Model([], []))
            if seen + unseen:
                balance[name] = unseen / seen if seen else 1.0
        else:
            done[name] = Model([], [])
    if not growing:
        return done
    edges = bin_edges(rows, sizes, most)
    blocks = to_blocks(rows, [size // min(PACKED_ROWS, BLOCK_ROWS) + 1 for size in sizes], edges)
    grow = grow_apart if max(sizes) <= BLOCK_ROWS else grow_level_by_level
    found = grow(blocks, growing, balance)
    return done | {name: with_thresholds(model, edges[growing[name].data]) for name, model in found}


def with_thresholds(model: Model, edges: list[np.ndarray]) -> Model:
    """Turn the bins that trees split at into values of the inputs."""
    for tree in model.trees:
        inner = np.flatnonzero(tree.feature >= 0)
        tree.threshold[inner] = [edges[f][int(limit)] for f, limit in zip(tree.feature[inner], tree.threshold[inner])]
    return model


def grow_apart(blocks: "RDD", growing: dict[str, Growing], balance: dict[str, float]) -> list[tuple[str, Model]]:
    """Every fit in a task of its own, which holds the whole data set."""
    names = list(growing)
    data_of = [growing[name].data for name in names]

    def grow(part: int, held: Iterator[tuple[int, Plain]]) -> Iterator[tuple[str, Model]]:
        name = names[part]
        yield name, grow_fit(merged([block for _, block in held], name), name, growing[name], balance.get(name))

    return (blocks.flatMap(lambda b: [(k, b[1]) for k, data in enumerate(data_of) if data == b[1].data])
            .partitionBy(len(names), int).mapPartitionsWithIndex(grow).collect())


def grow_fit(block: Plain, name: str, fit: Growing, balance: float | None) -> Model:
    """A whole fit on a data set that is one block.

    Of two new nodes only the smaller is added up; the other is what remains of the node above.
    """
    most = fit.settings.max_bins
    while True:
        if balance is not None:
            fit.losses.append(checked_loss(block, name, balance))
        if fit.ended():
            return fit.model
        rounds = len(fit.model.trees)
        fit.start_tree()
        columns = drawn_inputs(fit.settings, rounds, block.bins.shape[1])
        rows, *weights = slopes(block, name, fit, rounds)
        bins, node = np.stack([block.bins[rows, c] for c in columns]), np.zeros(len(block.label), np.int64)
        sums = bin_sums(bins, node[rows], tuple(weights), 1, most)
        while len(fit.open):
            split = fit.split(best_splits(sums, fit, columns))
            node = one_down(fit.tree, block.bins, fit.limit, node)
            if len(fit.open):
                above, cover = sums[:, split], fit.tree.cover[fit.open].reshape(-1, 2)
                side = (cover[:, 1] < cover[:, 0]).astype(int)
                own, other = 2 * np.arange(len(side)) + side, 2 * np.arange(len(side)) + 1 - side
                place = np.full(len(fit.tree.left), -1)
                place[fit.open[own]] = np.arange(len(own))
                place = place[node[rows]]
                inside = np.flatnonzero(place >= 0)
                small = bin_sums(bins[:, inside], place[inside], tuple(w[inside] for w in weights), len(own), most)
                sums = np.repeat(above, 2, axis=1)
                sums[:, own], sums[:, other] = small, above - small
        block.margins[name] += fit.tree.value[node]
        fit.keep_tree()


def grow_level_by_level(blocks: "RDD", growing: dict[str, Growing], balance: dict[str, float]) -> list[tuple[str, Model]]:
    """All fits on data sets of many blocks, one job for the next level of every fit.

    There are as many tasks as cores, as these jobs are short. Each adds up all its blocks.
    """
    inputs = blocks.first()[1].bins.shape[1]
    data_of, growing = {name: fit.data for name, fit in growing.items()}, dict(growing)
    state = blocks.partitionBy(blocks.context.defaultParallelism, int).values().map(lambda b: make_block(
        b.data, b.bins, b.label, b.checked, b.key, {n: np.zeros(len(b.label)) for n, data in data_of.items() if data == b.data}))
    state = state.persist(StorageLevel.MEMORY_AND_DISK)
    done, before, rounds = [], None, 0
    while growing:
        for fit in growing.values():
            fit.start_tree()
        while any(len(f.open) for f in growing.values()):
            root = all(len(f.tree.left) == 1 for f in growing.values())
            work = {n: f.plain() for n, f in growing.items() if len(f.open)}

            def level(blocks: Iterator[Plain], work=work, rounds=rounds, root=root):
                own = {}
                for block in blocks:
                    for name in block.margins.keys() & work.keys():
                        loss = checked_loss(block, name, balance[name]) if root and name in balance else 0.0
                        sums, before = own.get(name, (0.0, 0.0))
                        own[name] = sums + histogram(block, name, work[name], rounds), before + loss
                yield from own.items()

            sums = state.mapPartitions(level).reduceByKey(lambda a, b: (a[0] + b[0], a[1] + b[1]),
                                                          min(len(work), state.getNumPartitions()))
            for name, (found, loss) in sums.map(lambda r, work=work, rounds=rounds: (
                    r[0], (best_splits(r[1][0], work[r[0]], drawn_inputs(work[r[0]].settings, rounds, inputs)), r[1][1]))).collect():
                if root and name in balance:
                    growing[name].losses.append(loss)
                growing[name].split(found)
            if root:
                if before is not None:
                    before.unpersist()
                for name in [n for n, f in growing.items() if f.ended()]:
                    done.append((name, growing.pop(name).model))
        grown = {n: f.plain() for n, f in growing.items()}
        for fit in growing.values():
            fit.keep_tree()
        rounds += 1

        def add_tree(block: Plain, grown=grown) -> Plain:
            margins = {n: block.margins[n] + grown[n].tree.value[leaf_of(grown[n].tree, block.bins, grown[n].limit)]
                       for n in block.margins.keys() & grown.keys()}
            return make_block(block.data, block.bins, block.label, block.checked, block.key, margins)

        before, state = state, state.map(add_tree).persist(StorageLevel.MEMORY_AND_DISK)
        if rounds % CHECKPOINT_ROUNDS == 0:
            state.checkpoint()
    for held in (before, state):
        held.unpersist()
    return done


def fit(prepared: DataFrame, settings: GBTSettings) -> Model:
    """Fit one model on the train rows, ended by the validation rows."""
    return fit_all(prepared.withColumn("data", F.lit("all")), {"model": ("all", settings)})["model"]


def score(model: Model, rows: DataFrame, inputs_col: str = "inputs") -> DataFrame:
    """Adds ``score``: the fraud probability of each row (row-local; no shuffle)."""
    @F.pandas_udf("double")
    def probability(x: pd.Series) -> pd.Series:
        return pd.Series(model.probability(np.vstack(x.to_numpy())) if len(x) else [], dtype=float)

    return rows.withColumn("score", probability(F.col(inputs_col)))


def score_all(models: dict[str, tuple[str, Model]], rows: DataFrame) -> DataFrame:
    """(fit, split, label, score) of every row of (data, split, label, inputs) under every model
    of its data set, in one pass."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for data, some in batch.groupby("data"):
                x = np.vstack(some["inputs"].to_numpy())
                for name, (own, model) in models.items():
                    if own == data:
                        yield pd.DataFrame({"fit": name, "split": some["split"], "label": some["label"],
                                            "score": model.probability(x)})

    return rows.select("data", "split", F.col("label").cast("int").alias("label"), "inputs").mapInPandas(
        run, "fit string, split string, label int, score double")


def save(spark: SparkSession, model: Model, manifest: Manifest, path: str) -> None:
    """Store model and manifest; the manifest is written last and marks the model complete."""
    nodes = [(k, n, *(int(v[n]) for v in (t.left, t.right, t.feature)),
              *(float(v[n]) for v in (t.threshold, t.value, t.cover, gain)))
             for k, (t, gain) in enumerate(zip(model.trees, model.gains)) for n in range(len(t.left))]
    spark.createDataFrame(nodes, NODE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{path}/model")
    spark.createDataFrame([(manifest.to_json(),)], "value string").coalesce(1) \
        .write.mode("overwrite").text(f"{path}/manifest")


def exists(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/manifest/_SUCCESS")


def load(spark: SparkSession, path: str) -> tuple[Model, Manifest]:
    text = spark.read.text(f"{path}/manifest").first()["value"]
    nodes = spark.read.schema(NODE_SCHEMA).parquet(f"{path}/model").toPandas().sort_values(["tree", "node"])
    trees = [Tree(*(t[c].to_numpy() for c in ("left", "right", "feature", "threshold", "value", "cover")))
             for _, t in nodes.groupby("tree")]
    return Model(trees, [t["gain"].to_numpy() for _, t in nodes.groupby("tree")]), Manifest.from_json(text)
