"""Log-likelihood of whole texts under a gated recurrent language model.

The model reads a text word by word and gives the chance of the next one: that
of its class times that of the word within the class. Frequent words are entries
of their own. All others share an entry by their last byte, within which the
corpus counts decide, so that every word has a chance and the chances add up to
one. The state is carried over the whole text, whatever its length.

Word counts cover all learned texts, and the network learns from every one of
them in one of ``ROUNDS`` rounds: every task trains a copy in numpy by
backpropagation over ``WINDOW`` words at a time, and the copies are averaged.
Memory per task stays the same however large the corpus is.

Rows: a null text is empty and has only its end to score. Repeated rows count
and score each time. Without learned texts every word has the same chance. The
texts themselves aren't returned; other columns are, except where a result has
the same name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealstar.llm import words
from dealstar.session import ship_package
from dealstar.sources.staging import materialize

CLASSES = 32
CLASS_SIZE = 48
#: Entries that rare words share, by last byte.
ENDINGS = 61
STATE = 16
#: Words that errors are carried back over.
WINDOW = 16
#: Texts side by side in training and in scoring.
LANES = 256
SCORED_LANES = 1024
#: The learned texts are dealt over so many rounds.
ROUNDS = 2
RATE = 0.1
#: Most words whose counts every task holds; counts of the rest are joined.
TABLE_WORDS = 1 << 18
#: Places in which a word's row is looked up first.
SLOTS = 1 << 20
#: Tasks that average the copies of the network before the last average.
AVERAGES = 32

RESULTS = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
SPACES = r"[\x20\x09-\x0D]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_counts(texts: DataFrame) -> DataFrame:
    """``(word, c)``: places of every word in ``text``, A-Z in lower case."""
    # distinct words are put in lower case, not texts
    found = texts.select(F.explode(F.split("text", SPACES)).alias("word")).where("word <> ''")
    found = found.groupBy("word").agg(F.count(F.lit(1)).alias("c"))
    return found.groupBy(F.translate("word", CAPITALS, SMALL).alias("word")).agg(F.sum("c").alias("c"))


class Vocabulary:
    """Counts of the most frequent words and totals of the rest, on every task."""

    def __init__(self, table: pd.DataFrame, endings: pd.DataFrame, n_texts: int):
        table = table.sort_values(["c", "word"], ascending=[False, True])
        texts = pa.array(table["word"], pa.large_string())
        data, offsets = words.byte_rows(texts) if len(texts) else (np.zeros(0, np.uint8), np.zeros(1, np.int64))
        hashes = words.hash_words(data, offsets[:-1], offsets[1:])
        own = np.arange(len(table)) < CLASSES * CLASS_SIZE - ENDINGS - 1
        self.counts = table["c"].to_numpy(np.float64)
        rest, kinds = np.zeros(ENDINGS), np.zeros(ENDINGS)
        rest[endings["ending"]], kinds[endings["ending"]] = endings["c"], endings["kinds"]
        self.total, self.kinds = rest.sum() + n_texts, kinds.sum() + (n_texts > 0)
        last = data[offsets[1:][own] - 1] % ENDINGS if own.any() else np.zeros(0, np.int64)
        rest -= np.bincount(last, self.counts[own], minlength=ENDINGS)
        kinds -= np.bincount(last, minlength=ENDINGS)
        #: log10 of what the counts of rare words are divided by
        self.share = np.log10(rest + 0.5 * (kinds + 1))
        self.n_texts = n_texts
        # entries in order of frequency fill the classes one by one
        seen = np.concatenate([[n_texts], rest, self.counts[own]]) + 0.5
        entry = np.empty(len(seen), np.int32)
        entry[np.argsort(-seen, kind="stable")] = np.arange(len(seen))
        self.end, self.endings = int(entry[0]), entry[1 : 1 + ENDINGS]
        self.seen = np.zeros(CLASSES * CLASS_SIZE)
        self.seen[entry] = seen
        order = np.argsort(hashes)
        self.hashes, self.counts = hashes[order], self.counts[order]
        self.entry = np.where(own, np.append(entry[1 + ENDINGS :], np.zeros(len(table), np.int32))[: len(table)], -1)[order]
        #: a word's row by the low bits of its hash; where words share these, the most frequent one's
        self.slots = np.full(SLOTS, -1, np.int32)
        rows = np.argsort(self.counts, kind="stable")
        self.slots[self.hashes[rows] & np.uint64(SLOTS - 1)] = rows

    def _rows(self, hashes: np.ndarray) -> np.ndarray:
        """Each word's row in the table, or -1."""
        at = self.slots[hashes & np.uint64(SLOTS - 1)].astype(np.int64)
        other = np.flatnonzero((at >= 0) & (self.hashes[at] != hashes)) if len(self.hashes) else []
        if len(other):
            near = np.minimum(np.searchsorted(self.hashes, hashes[other]), len(self.hashes) - 1)
            at[other] = np.where(self.hashes[near] == hashes[other], near, -1)
        return at

    def find(self, data: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of every word: its entry, its row in the table or -1, and its ending
        or -1 if the entry is its own."""
        at = self._rows(hashes)
        own = np.where(at >= 0, self.entry[at] if len(self.entry) else -1, -1)
        ending = (data[ends - 1] % ENDINGS).astype(np.int64)
        return np.where(own >= 0, own, self.endings[ending]), at, np.where(own >= 0, -1, ending)


def _softmax(z: np.ndarray) -> np.ndarray:
    z = np.exp(z - z.max(1, keepdims=True))
    return z / z.sum(1, keepdims=True)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class Network:
    """Gates fed by the last word and the state, and a softmax over classes and words."""

    SHAPES = {
        "inputs": (CLASSES * CLASS_SIZE, 3 * STATE), "gates": (STATE, 3 * STATE),
        "to_class": (STATE, CLASSES), "class_bias": (CLASSES,),
        "to_word": (CLASSES, STATE, CLASS_SIZE), "word_bias": (CLASSES, CLASS_SIZE),
    }

    def __init__(self, end: int, seen: np.ndarray):
        rng = np.random.default_rng(3)
        self.end = end
        self.weights = {k: rng.normal(0, 0.1, shape).astype(np.float32) for k, shape in self.SHAPES.items()}
        self.weights["gates"] *= 3
        # without a state, the chances are those of the counts
        for name in ("to_class", "to_word"):
            self.weights[name][:] = 0
        seen = np.maximum(seen, 1e-9).reshape(CLASSES, CLASS_SIZE)
        self.weights["class_bias"] = np.log(seen.sum(1)).astype(np.float32)
        self.weights["word_bias"] = np.log(seen).astype(np.float32)

    def packed(self) -> bytes:
        return np.concatenate([w.ravel() for w in self.weights.values()]).tobytes()

    def unpack(self, packed: np.ndarray) -> None:
        edges = np.cumsum([w.size for w in self.weights.values()])
        parts = np.split(packed.astype(np.float32), edges[:-1])
        self.weights = {k: part.reshape(self.SHAPES[k]) for k, part in zip(self.weights, parts)}

    def step(self, last: np.ndarray, h: np.ndarray) -> tuple:
        x, g = self.weights["inputs"][last], h @ self.weights["gates"]
        zr = _sigmoid(x[:, : 2 * STATE] + g[:, : 2 * STATE])
        z, r = zr[:, :STATE], zr[:, STATE:]
        n = np.tanh(x[:, 2 * STATE :] + r * g[:, 2 * STATE :])
        return n + z * (h - n), z, r, n, g[:, 2 * STATE :]

    def by_class(self, entries: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        classes = (entries // CLASS_SIZE).astype(np.uint8)  # short numbers are sorted in one pass
        order = np.argsort(classes, kind="stable")
        edges = np.concatenate([[0], np.cumsum(np.bincount(classes, minlength=CLASSES))])
        for c in range(CLASSES):
            if edges[c] < edges[c + 1]:
                yield c, order[edges[c] : edges[c + 1]]

    def chances(self, h: np.ndarray, entries: np.ndarray) -> np.ndarray:
        """log10 of the chance of each entry after its state."""
        w = self.weights
        p = _softmax(h @ w["to_class"] + w["class_bias"])[np.arange(len(h)), entries // CLASS_SIZE]
        for c, at in self.by_class(entries):
            own = _softmax(h[at] @ w["to_word"][c] + w["word_bias"][c])
            p[at] *= own[np.arange(len(at)), entries[at] % CLASS_SIZE]
        return np.log10(np.maximum(p, 1e-30))

    def errors(self, h: np.ndarray, entries: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, dict]:
        """What each state and each output weight adds to the loss."""
        w, grad = self.weights, {}
        off = _softmax(h @ w["to_class"] + w["class_bias"])
        off[np.arange(len(h)), entries // CLASS_SIZE] -= 1
        off *= weight[:, None]
        grad["to_class"], grad["class_bias"] = h.T @ off, off.sum(0)
        back = off @ w["to_class"].T
        grad["to_word"], grad["word_bias"] = np.zeros_like(w["to_word"]), np.zeros_like(w["word_bias"])
        for c, at in self.by_class(entries):
            off = _softmax(h[at] @ w["to_word"][c] + w["word_bias"][c])
            off[np.arange(len(at)), entries[at] % CLASS_SIZE] -= 1
            off *= weight[at, None]
            grad["to_word"][c], grad["word_bias"][c] = h[at].T @ off, off.sum(0)
            back[at] += off @ w["to_word"][c].T
        return back, grad

    def learn(self, stream: np.ndarray) -> None:
        """One pass over texts laid end to end, cut into lanes side by side."""
        lanes = int(np.clip(len(stream) // (4 * WINDOW), 1, LANES))
        steps = -(-len(stream) // (lanes * WINDOW)) * WINDOW
        padded = np.full(lanes * steps, self.end, np.int32)
        padded[: len(stream)] = stream
        real = (np.arange(len(padded)) < len(stream)).astype(np.float32).reshape(lanes, steps).T
        wanted = padded.reshape(lanes, steps).T
        last = np.concatenate([[self.end], padded[:-1]]).reshape(lanes, steps).T
        squares = {k: np.full_like(w, 1e-6) for k, w in self.weights.items()}
        h = np.zeros((lanes, STATE), np.float32)
        for start in range(0, steps, WINDOW):
            held, states = [], []
            for t in range(start, start + WINDOW):
                before = h * (last[t] != self.end)[:, None]
                h, *rest = self.step(last[t], before)
                held.append((before, *rest))
                states.append(h)
            span = slice(start, start + WINDOW)
            weight = real[span].ravel() / max(1.0, real[span].sum())
            back, grad = self.errors(np.concatenate(states), wanted[span].ravel(), weight)
            back = back.reshape(WINDOW, lanes, STATE)
            pushed = np.empty((WINDOW, lanes, 3 * STATE), np.float32)
            grad["gates"] = np.zeros_like(self.weights["gates"])
            down = np.zeros_like(h)
            for t in reversed(range(WINDOW)):
                before, z, r, n, g = held[t]
                down = down + back[t]
                of_n = down * (1 - z) * (1 - n * n)
                of_z, of_r = down * (before - n) * z * (1 - z), of_n * g * r * (1 - r)
                pushed[t] = np.concatenate([of_z, of_r, of_n], axis=1)
                gate = np.concatenate([of_z, of_r, of_n * r], axis=1)
                grad["gates"] += before.T @ gate
                down = (down * z + gate @ self.weights["gates"].T) * (last[start + t] != self.end)[:, None]
            ids, pushed = last[span].ravel().astype(np.uint16), pushed.reshape(-1, 3 * STATE)
            order = np.argsort(ids, kind="stable")
            held_ids, first = np.unique(ids[order], return_index=True)
            grad["inputs"] = np.add.reduceat(pushed[order], first)
            for name, own in grad.items():
                at = held_ids if name == "inputs" else slice(None)
                squares[name][at] += own * own
                self.weights[name][at] -= RATE * own / np.sqrt(squares[name][at])

    def score(self, entries: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """log10 of the chance of each text; ``entries`` hold every text's words and end."""
        out, sizes = np.zeros(len(offsets) - 1), np.diff(offsets)
        order = np.argsort(-sizes, kind="stable")
        for start in range(0, len(order), SCORED_LANES):
            rows = order[start : start + SCORED_LANES]
            at, size = offsets[rows], sizes[rows]
            h, last = np.zeros((len(rows), STATE), np.float32), np.full(len(rows), self.end)
            states, wanted, owners, held = [], [], [], 0
            for t in range(int(size[0])):
                n = int(np.searchsorted(-size, -t))  # texts longer than t
                h = self.step(last[:n], h[:n])[0]
                last = entries[at[:n] + t]
                states.append(h)
                wanted.append(last)
                owners.append(rows[:n])
                held += n
                if held >= 1 << 15 or t + 1 == size[0]:
                    logs = self.chances(np.concatenate(states), np.concatenate(wanted))
                    out += np.bincount(np.concatenate(owners), logs, minlength=len(out))
                    states, wanted, owners, held = [], [], [], 0
        return out


def _read(vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray):
    low = words.LOWER[data]
    starts, ends, rows = words.find_words(low, offsets, words.SPACED)
    return low, starts, ends, rows, *vocabulary.find(low, ends, words.hash_words(low, starts, ends))


def _with_ends(entries: np.ndarray, rows: np.ndarray, end: int) -> np.ndarray:
    return np.insert(entries, rows[1:], end)


def _trained(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, packed = shared.value
        network, learned = Network(vocabulary.end, vocabulary.seen), 0
        if packed is not None:
            network.unpack(packed)
        for batch in batches:
            stream = []
            for _, data, offsets in words.pieces(batch):
                _, _, _, rows, entries, _, _ = _read(vocabulary, data, offsets)
                stream.append(_with_ends(entries, rows, vocabulary.end))
            if stream:
                network.learn(np.concatenate(stream))
                learned += sum(map(len, stream))
        if learned:
            yield pa.RecordBatch.from_pydict({"n": pa.array([float(learned)]), "weights": pa.array([network.packed()], pa.binary())})

    return run


def _averaged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, n = None, 0.0
    for batch in batches:
        for size, packed in zip(*(c.to_pylist() for c in batch.columns)):
            own = np.frombuffer(packed, np.float32) * size
            total, n = own if total is None else total + own, n + size
    if n:
        yield pa.RecordBatch.from_pydict({"n": pa.array([n]), "weights": pa.array([(total / n).astype(np.float32).tobytes()], pa.binary())})


def train(texts: DataFrame, vocabulary: Vocabulary) -> np.ndarray | None:
    """Weights of a network trained on ``texts``, or None without texts."""
    spark, packed = texts.sparkSession, None
    schema = "n double, weights binary"
    for k in range(ROUNDS):
        own = texts.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == k)
        copies = own.mapInArrow(_trained(spark.sparkContext.broadcast((vocabulary, packed))), schema)
        found = copies.repartition(AVERAGES).mapInArrow(_averaged, schema).toArrow().sort_by("weights")
        for batch in _averaged(iter(found.combine_chunks().to_batches())):
            packed = np.frombuffer(batch.column(1)[0].as_py(), np.float32)
    return packed


def _scored(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, packed = shared.value
        network = Network(vocabulary.end, vocabulary.seen)
        if packed is not None:
            network.unpack(packed)
        logs = np.log10(np.append(vocabulary.counts, 0.0) + 0.5)  # the last is of words joined later
        logs[-1] = 0
        end = np.log10(vocabulary.n_texts + 0.5)
        for batch in batches:
            entries, sizes, parts = [], [], []
            for piece, data, offsets in words.pieces(batch):
                low, starts, ends, rows, own, at, ending = _read(vocabulary, data, offsets)
                entries.append(_with_ends(own, rows, vocabulary.end))
                sizes.append(np.diff(rows))
                row = np.repeat(np.arange(piece.num_rows), sizes[-1])
                counted = np.bincount(row, logs[at], minlength=piece.num_rows)
                rare = ending >= 0
                of_rare = np.where(rare, logs[at] - vocabulary.share[ending], 0)
                parts.append((
                    counted + end,
                    np.bincount(row, of_rare, minlength=piece.num_rows),
                    np.bincount(row[at >= 0], minlength=piece.num_rows) + (vocabulary.n_texts > 0),
                    _texts_of(low, starts[at < 0], ends[at < 0], np.bincount(row[at < 0], minlength=piece.num_rows)),
                ))
            if not sizes:
                continue
            n = np.concatenate(sizes) + 1
            base, rare, known, unlisted = zip(*parts)
            score = network.score(np.concatenate(entries), np.concatenate([[0], np.cumsum(n)])) + np.concatenate(rare)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n), pa.array(np.concatenate(known)), pa.array(np.concatenate(base)), pa.array(score), pa.concat_arrays(unlisted)],
                names=["kept", "n_tokens", "n_known", "base_score", "score", "unlisted"],
            )

    return run


def _texts_of(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, per_row: np.ndarray) -> pa.Array:
    """The given words as a list for each row."""
    sizes = ends - starts
    edges = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    held = data[np.repeat(starts - edges[:-1], sizes) + np.arange(edges[-1])]
    texts = pa.StringArray.from_buffers(len(starts), pa.py_buffer(edges.tobytes()), pa.py_buffer(held.tobytes()))
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(per_row)]).astype(np.int32)), texts)


def score_texts(docs: DataFrame, learn_from: DataFrame) -> DataFrame:
    """``docs`` without ``text``, with these columns.

    ``n_tokens`` counts the words and the end, ``n_known`` those that occur in the
    texts of ``learn_from``, ``train_tokens`` all of the latter's. ``base_score`` is
    the log10 chance of the text by its words' counts alone, ``score`` that by the model.
    """
    spark = docs.sparkSession
    ship_package(spark)
    learn_from = learn_from.select(F.coalesce("text", F.lit("")).alias("text"))
    counts = materialize(word_counts(learn_from), "words")
    # the largest words by an eighth of a power of two, as many as the table holds
    power = F.floor(F.log2("c") * 8)
    sizes = counts.groupBy(power.alias("p")).count().toPandas().sort_values("p", ascending=False)
    fit = sizes[sizes["count"].cumsum() <= TABLE_WORDS]["p"]
    listed = power >= int(fit.min()) if len(fit) else F.lit(False)
    last_byte = F.conv(F.hex(F.substring(F.encode("word", "UTF-8"), -1, 1)), 16, 10).cast("int")
    endings = counts.groupBy((last_byte % ENDINGS).alias("ending")).agg(F.sum("c").alias("c"), F.count(F.lit(1)).alias("kinds"))
    vocabulary = Vocabulary(counts.where(listed).toPandas(), endings.toPandas(), learn_from.count())
    model = spark.sparkContext.broadcast((vocabulary, train(learn_from, vocabulary)))

    kept = [c for c in docs.columns if c not in ("text", *RESULTS)]
    rows = docs.select(F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in kept]).alias("kept"), "text")
    scores = T.StructType.fromDDL("n_tokens long, n_known long, base_score double, score double, unlisted array<string>")
    form = T.StructType([rows.schema["kept"], *scores])
    scored = rows.mapInArrow(_scored(model), form).withColumn("row_no", F.monotonically_increasing_id())
    scored = materialize(scored, "scored")
    rare = scored.select("row_no", F.explode("unlisted").alias("word")).join(counts.where(~listed), "word", "left")
    rare = rare.groupBy("row_no").agg(
        F.sum(F.log10(F.coalesce("c", F.lit(0)) + 0.5)).alias("rare_logs"), F.count("c").alias("rare_known")
    )
    divisor = float(np.log10(vocabulary.total + 0.5 * (vocabulary.kinds + 1)))
    logs = F.coalesce("rare_logs", F.lit(0.0))
    return scored.drop("unlisted").join(rare, "row_no", "left").select(
        *[F.col("kept").getField(c).alias(c) for c in kept],
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(int(vocabulary.total)).cast("long").alias("train_tokens"),
        (F.col("base_score") + logs - F.col("n_tokens") * divisor).alias("base_score"),
        (F.col("score") + logs).alias("score"),
    )
