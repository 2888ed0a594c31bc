"""Scoring documents with a small causal self-attention language model.

The model predicts subword ids. One attention layer looks back over the last
16 to 31 ids; frequent ids are predicted one by one, the rest by class and
then by their share of the class. It starts from a sample of the training
documents; then every task goes on with its own share of all of them, and the
tasks' weights are averaged. Words and subword ids are counted over all training
documents. A token's probability is a weighted mean of the attention model's and
that of the word counts, with one weight for all tokens. The counts leave one
share for all words that they lack; each of those gets of it what the attention
model gives the word. So the probabilities after a context sum to one at most.

Counts stay distributed: the most frequent words are sent to every task, up to
a fixed number, and the counts of all other words are joined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.subwords import SubwordEncoder, subword_encoder, tokenizer_path
from tarmac.llm.texts import SPACES, byte_table, documents, id_and_text, keep_table, mapped, slices, word_hashes, words_of

#: Every window holds SPAN ids of context and scores the SPAN ids after them.
SPAN = 16
WIDTH = 24
CLASSES = 128
#: Classes before those of single frequent ids: a text's end, ids inside a
#: word, ids that end a word.
END, INNER, FINAL = 0, 1, 2

#: Bytes of text that are encoded or scored at a time.
PART_BYTES = 2 << 20

#: How ids and word sizes are written.
ID = np.dtype("<u4")

SAMPLE_DOCUMENTS = 3000
TRAINING_STEPS = 1500
SENT_WORDS = 400_000

#: Weights of the attention model to choose from: the one under which the
#: training documents are most probable, each token left out of its own count.
MIX = (0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.7)
#: How a word's letters follow from its ids, which know neither case nor form: as
#: they are, with a capital first or with capitals only, each with its share.
#: ASCII is always as it is. Any other word is spelled byte by byte.
FORMS = ((pc.utf8_upper, 0.005), (pc.utf8_capitalize, 0.014), (lambda words: words, 0.98))
BYTEWISE = 0.001

#: Learning rates: at the start on the sample, and on all documents.
FIRST_RATE, LATER_RATE = 0.01, 0.001


def times(rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Multiply all windows by one matrix at once, not window by window."""
    return (rows.reshape(-1, rows.shape[-1]) @ matrix).reshape(*rows.shape[:-1], -1)


@dataclass
class AttentionModel:
    """Weights, the class of each id and the log10 share of each id in its
    class. The last entry of both stands for a text's end. ``final`` marks the
    ids that may end a word, and ``going_on`` is how often they don't."""

    weights: dict[str, np.ndarray]
    class_of: np.ndarray
    share: np.ndarray
    final: np.ndarray
    going_on: float = 0.5

    def flat(self) -> bytes:
        return np.concatenate([w.ravel() for w in self.weights.values()]).tobytes()

    def with_flat(self, values: np.ndarray) -> AttentionModel:
        """The same model with the weights of one array."""
        parts = np.split(values.astype(np.float32), np.cumsum([w.size for w in self.weights.values()])[:-1])
        return replace(self, weights={k: part.reshape(w.shape) for (k, w), part in zip(self.weights.items(), parts, strict=True)})

    def forward(self, inputs: np.ndarray) -> tuple[np.ndarray, ...]:
        """Class probabilities after each of the last SPAN inputs of windows
        of 2 * SPAN classes, and what training needs to go back."""
        w = self.weights
        x = w["embed"][inputs] + w["place"]
        late = np.ascontiguousarray(x[:, SPAN:])
        q, k, v = times(late, w["query"]), times(x, w["key"]), times(x, w["value"])
        a = q @ k.transpose(0, 2, 1)
        a *= np.float32(WIDTH**-0.5)
        np.exp(np.minimum(a, 60, out=a), out=a)
        a *= CAUSAL
        a /= a.sum(axis=2, keepdims=True)
        h = late + a @ v
        p = times(h, w["out"])
        p += w["bias"]
        np.exp(np.minimum(p, 60, out=p), out=p)
        p *= 1 / times(p, np.ones((CLASSES, 1), p.dtype))
        return p, x, q, k, v, a, h

    def gradients(self, inputs: np.ndarray, targets: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean loss in nats and its gradients."""
        w, scale = self.weights, np.float32(WIDTH**-0.5)
        p, x, q, k, v, a, h = self.forward(inputs)
        rows = np.arange(targets.size)
        loss = -float(np.log(p.reshape(-1, CLASSES)[rows, targets.ravel()] + 1e-30).mean())
        d = p
        d.reshape(-1, CLASSES)[rows, targets.ravel()] -= 1
        d *= np.float32(1 / targets.size)
        flat = lambda m: m.reshape(-1, m.shape[-1])
        dh = times(d, w["out"].T)
        da = dh @ v.transpose(0, 2, 1)
        ds = a * (da - (da * a).sum(axis=2, keepdims=True)) * scale
        dq, dk, dv = ds @ k, ds.transpose(0, 2, 1) @ q, a.transpose(0, 2, 1) @ dh
        dx = times(dk, w["key"].T) + times(dv, w["value"].T)
        dx[:, SPAN:] += dh + times(dq, w["query"].T)
        chosen = np.zeros((inputs.size, CLASSES), np.float32)
        chosen[np.arange(inputs.size), inputs.ravel()] = 1
        return loss, {
            "embed": chosen.T @ flat(dx), "place": dx.sum(axis=0), "query": flat(x[:, SPAN:]).T @ flat(dq), "key": flat(x).T @ flat(dk),
            "value": flat(x).T @ flat(dv), "out": flat(h).T @ flat(d), "bias": flat(d).sum(axis=0),
        }

    def log_probabilities(self, ids: np.ndarray, bounds: np.ndarray, most: int = 256) -> tuple[np.ndarray, np.ndarray]:
        """The log10 probability of every id, and of each text's end."""
        inputs, at = windows_of(self.class_of[ids], bounds)
        found = np.zeros(len(ids) + len(bounds) - 1, np.float32)
        for start in range(0, len(inputs), most):
            part, places = inputs[start : start + most], at[start : start + most]
            p = self.forward(part[:, :-1])[0]
            own = np.take_along_axis(p, part[:, SPAN + 1 :, None], axis=2)[:, :, 0]
            real = places >= 0
            found[places[real]] = np.log10(own[real] + 1e-30)
        ends = bounds[1:] + np.arange(len(bounds) - 1)
        inner = np.ones(len(found), bool)
        inner[ends] = False
        return found[inner] + self.share[ids], found[ends]


#: A query sees all context and the scored places up to its own.
CAUSAL = (np.arange(2 * SPAN)[None, :] <= np.arange(SPAN)[:, None] + SPAN).astype(np.float32)


def windows_of(classes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping windows of 2 * SPAN inputs and one more target. The second
    result says which target each scored place holds, counting each text's
    ids and then its end; -1 is padding. Every target is scored once."""
    sizes = np.diff(bounds) + 1
    padded = -(-sizes // SPAN) * SPAN
    count = padded // SPAN
    # Each text: SPAN + 1 ends as context, its ids, its end, padding.
    stretch = padded + SPAN + 1
    start = np.cumsum(stretch) - stretch
    line = np.full(int(stretch.sum()), END, np.int64)
    text = np.repeat(np.arange(len(sizes)), np.diff(bounds))
    line[start[text] + SPAN + 1 + np.arange(len(classes)) - bounds[text]] = classes
    of = np.repeat(np.arange(len(sizes)), count)
    nth = np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count)
    inputs = line[(start[of] + nth * SPAN)[:, None] + np.arange(2 * SPAN + 1)]
    within = nth[:, None] * SPAN + np.arange(SPAN)
    at = np.where(within < sizes[of][:, None], (bounds[:-1] + np.arange(len(sizes)))[of][:, None] + within, -1)
    return inputs, at


class Adam:
    """Steps of a model's weights along its gradients."""

    def __init__(self, model: AttentionModel):
        self.model, self.steps = model, 0
        self.mean = {k: np.zeros_like(w) for k, w in model.weights.items()}
        self.square = {k: np.zeros_like(w) for k, w in model.weights.items()}

    def step(self, batch: np.ndarray, rate: float) -> None:
        self.steps += 1
        _, slopes = self.model.gradients(batch[:, :-1], batch[:, SPAN + 1 :])
        for k, slope in slopes.items():
            self.mean[k] += np.float32(0.1) * (slope - self.mean[k])
            self.square[k] += np.float32(0.01) * (slope * slope - self.square[k])
            change = (self.mean[k] / np.float32(1 - 0.9**self.steps)) / (np.sqrt(self.square[k] / np.float32(1 - 0.99**self.steps)) + np.float32(1e-8))
            self.model.weights[k] -= np.float32(rate) * change


def training_windows(classes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Windows without padding, or all if every one has some."""
    inputs, at = windows_of(classes, bounds)
    return inputs[at[:, -1] >= 0] if (at[:, -1] >= 0).any() else inputs


def train(
    ids: np.ndarray, bounds: np.ndarray, vocabulary: dict[str, int], steps: int = TRAINING_STEPS, seed: int = 0, counts: np.ndarray | None = None
) -> AttentionModel:
    """Fit a new model to texts given as one array of ids. ``counts`` says how
    often each id occurs, if that is known from more texts than these."""
    size = max(vocabulary.values()) + 1
    counts = np.bincount(ids, minlength=size) if counts is None else counts
    class_of = np.full(size + 1, INNER)
    class_of[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = FINAL
    final = class_of == FINAL
    class_of[-1] = END
    frequent = np.argsort(-counts, kind="stable")[: CLASSES - 3]
    class_of[frequent] = np.arange(3, CLASSES)
    smooth = np.append(counts + 0.5, 1.0)
    share = np.log10(smooth / np.bincount(class_of, weights=smooth, minlength=CLASSES)[class_of]).astype(np.float32)
    rng = np.random.default_rng(seed)
    normal = lambda *shape: (rng.normal(size=shape) * 0.1).astype(np.float32)
    weights = {
        "embed": normal(CLASSES, WIDTH), "place": normal(2 * SPAN, WIDTH), "query": normal(WIDTH, WIDTH), "key": normal(WIDTH, WIDTH),
        "value": normal(WIDTH, WIDTH), "out": normal(WIDTH, CLASSES), "bias": np.zeros(CLASSES, np.float32),
    }
    model = AttentionModel(weights, class_of, share, final)
    if len(bounds) < 2:
        return model
    inputs, adam = training_windows(class_of[ids], bounds), Adam(model)
    for step in range(1, steps + 1):
        adam.step(inputs[rng.integers(0, len(inputs), 128)], FIRST_RATE * (1 - step / (steps + 1)))
    return model


def with_ids(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Add the subword ids of each text and how many of them each word has, both
    as bytes."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = subword_encoder(tokenizer)
        for whole in batches:
            for batch in slices(whole, most=PART_BYTES):
                words, bounds = words_of(mapped(batch.column("text"), LOWER))
                ids, word_ids = encoder.encode(words)
                columns = (ids.astype(ID), word_ids[bounds]), (np.diff(word_ids).astype(ID), bounds)
                packed = [pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(batch), [None, pa.py_buffer(ends * 4), pa.py_buffer(values)]) for values, ends in columns]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text"), *(c.cast(pa.binary()) for c in packed)], ["doc_id", "text", "ids", "word_sizes"])

    return docs.mapInArrow(encode, "doc_id long, text string, ids binary, word_sizes binary")


def source_of_ids(texts: DataFrame) -> str:
    """The column that ``ids_of`` reads: the ids where ``with_ids`` added them."""
    return "ids" if "ids" in texts.columns else "text"


def numbers_in(column: pa.Array) -> np.ndarray:
    """The numbers of all rows of a column of ``with_ids``."""
    return np.frombuffer(b"".join(column.to_pylist()), ID)


def ids_of(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The subword ids of texts and their bounds, a bounded number at a time."""
    for whole in batches:
        if "ids" in whole.schema.names:
            subword_encoder.cache_clear()  # this worker may have encoded before; training needs the room
            for batch in slices(whole, "ids"):
                yield numbers_in(batch.column("ids")), np.concatenate([[0], np.cumsum(pc.binary_length(batch.column("ids")).to_numpy() // 4, dtype=np.int64)])
        else:
            for batch in slices(whole):
                yield subword_encoder(tokenizer).encode(mapped(batch.column("text"), LOWER))


def train_on_all(training: DataFrame, model: AttentionModel, tokenizer: str) -> AttentionModel:
    """Let every task train the model on all its documents, and average the
    weights by how many windows each task had."""
    sent = training.sparkSession.sparkContext.broadcast(model)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = sent.value
        own = replace(start, weights={k: w.copy() for k, w in start.weights.items()})
        adam, rng, seen = Adam(own), np.random.default_rng(0), 0
        for ids, bounds in ids_of(batches, tokenizer):
            inputs = training_windows(own.class_of[ids], bounds)
            order = rng.permutation(len(inputs))
            for at in range(0, len(order), 128):
                adam.step(inputs[order[at : at + 128]], LATER_RATE)
            seen += len(inputs)
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array([seen]), pa.array([own.flat()], pa.binary())], ["windows", "weights"])

    found = training.select(source_of_ids(training)).mapInArrow(learn, "windows long, weights binary").toArrow().to_pylist()
    if not found:
        return model
    return model.with_flat(np.average([np.frombuffer(r["weights"], np.float32) for r in found], axis=0, weights=[r["windows"] for r in found]))


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by checksum of their id; never a null id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 1


LOWER = byte_table(SPACES)


LOG_10 = np.log(10)


def log_means(attention: np.ndarray, base: np.ndarray | float) -> Callable[[float], np.ndarray]:
    """For any weight, log10 of the weighted mean of two probabilities given as
    log10. The base must not be much smaller than the other."""
    ratio = np.exp((attention - base) * LOG_10)
    return lambda weight: base + np.log(ratio * weight + (1 - weight)) / LOG_10


class FrequentWords:
    """Counts of the most frequent words, sorted by hash."""

    def __init__(self, words: np.ndarray, times: np.ndarray, space: float):
        order = np.argsort(words)
        self.words, self.times, self.space = np.append(words[order], 0), np.append(times[order], 0), space

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Each word's count, 0 if it is not among them."""
        place = np.searchsorted(self.words[:-1], hashes)
        return np.where(self.words[place] == hashes, self.times[place], 0)

    def base(self, times: np.ndarray) -> np.ndarray:
        return np.log10((times + 0.5) / self.space)


def _subword_counts(texts: DataFrame, tokenizer: str) -> np.ndarray:
    """How often each subword id occurs."""
    size = max(SubwordEncoder(tokenizer).tokenizer.get_vocab().values()) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for ids, _ in ids_of(batches, tokenizer):
            total += np.bincount(ids, minlength=size)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "times"])

    table = texts.mapInArrow(count, "id long, times long").groupBy("id").agg(F.sum("times").alias("times")).toArrow()
    counts = np.zeros(size, np.int64)
    counts[table["id"].to_numpy()] = table["times"].to_numpy()
    return counts


def fitted_model(training: DataFrame, tokenizer: str, steps: int = TRAINING_STEPS, n_words: int = 0) -> AttentionModel:
    """The attention model of all training documents, which have ``n_words``
    words."""
    counts = _subword_counts(training.select(source_of_ids(training)), tokenizer)
    vocabulary = SubwordEncoder(tokenizer).tokenizer.get_vocab()

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coded = list(ids_of(batches, tokenizer))
        if coded:
            ids = np.concatenate([own for own, _ in coded])
            bounds = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(own) for _, own in coded]))])
            first = train(ids, bounds, vocabulary, steps, counts=counts)
            yield pa.RecordBatch.from_arrays([pa.array([first.flat()], pa.binary())], ["weights"])

    # The sample is learned in a task: its texts never reach the driver.
    # Its last hash is found first, so that no more texts than these move.
    place = F.xxhash64("doc_id", "text")
    last = training.select(place.alias("place")).orderBy("place").limit(SAMPLE_DOCUMENTS).agg(F.max("place")).first()[0]
    sample = training.where(place <= F.lit(last).cast("long")).orderBy(place).limit(SAMPLE_DOCUMENTS).select(source_of_ids(training)).coalesce(1)
    model = train(np.zeros(0, np.int64), np.zeros(1, np.int64), vocabulary, counts=counts)
    for row in sample.mapInArrow(start, "weights binary").collect():
        model = model.with_flat(np.frombuffer(row.weights, np.float32))
    may_end = int(counts[model.final[:-1]].sum())
    model.going_on = (max(may_end - n_words, 0) + 0.5) / (may_end + 1)
    return train_on_all(training, model, tokenizer)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of a task's words, by hash; several rows for a word if a task
    has more distinct words than it should hold."""
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def merged() -> tuple[np.ndarray, np.ndarray]:
        words, place = np.unique(np.concatenate([w for w, _ in held]), return_inverse=True)
        return words, np.bincount(place, weights=np.concatenate([c for _, c in held])).astype(np.int64)

    for whole in batches:
        for batch in slices(whole):
            held.append(np.unique(word_hashes(words_of(mapped(batch.column("text"), LOWER))[0]), return_counts=True))
            if sum(len(w) for w, _ in held) > 2_000_000:
                held = [merged()]
                if len(held[0][0]) > 1_000_000:
                    yield pa.RecordBatch.from_arrays([pa.array(a.astype(np.int64)) for a in held.pop()], ["word", "times"])
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(a.astype(np.int64)) for a in merged()], ["word", "times"])


def rare_sums(scored: DataFrame, counts: DataFrame, space: float) -> DataFrame:
    """What the words that were not sent to every task add to each ``row``."""
    rare = scored.select("row", F.explode(F.arrays_zip("rare", "attention")).alias("r")).select("row", F.col("r.rare").alias("word"), "r.attention")
    # The words of a row meet before they are summed. Its sums are twenty numbers,
    # and if every task summed its own words, they would move once for each task.
    rare = rare.join(counts, "word", "left").select("row", "times", "attention").repartition("row")
    times = F.coalesce("times", F.lit(0))
    spelled = F.pow(F.lit(10.0), "attention")
    # Relative to the spelling where the counts lack a word: its probability
    # alone may be too small for a double.
    rare = rare.select(
        "row", "times", "attention", spelled.alias("spelled"),
        ((times + 0.5) / F.lit(space)).alias("share"), ((F.greatest(times - 1, F.lit(0)) + 0.5) / F.lit(space)).alias("others"),
    )
    known = {"share": times > 0, "others": times > 1}
    weighed = lambda share, w: F.when(known[share], F.log10(F.col("spelled") * w + F.col(share) * (1 - w))).otherwise(
        F.col("attention") + F.log10(w + F.col(share) * (1 - w))
    )
    summed = lambda share: F.array(*(F.sum(weighed(share, w)) for w in MIX))
    return rare.groupBy("row").agg(
        F.count("times").alias("more_known"), F.sum(F.log10("share")).alias("more_base"), summed("share").alias("more_scores"), summed("others").alias("more_fits")
    )


def with_scores(docs: DataFrame, tokenizer: str, steps: int = TRAINING_STEPS, sent_words: int = SENT_WORDS) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``n_tokens`` (words and
    the end), ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability by smoothed word counts) and ``score``
    (by the whole model).

    A null or empty text is an end alone. Repeated rows are scored one by one.
    Other columns are not read.
    """
    spark = docs.sparkSession
    docs = keep_table(with_ids(id_and_text(docs), tokenizer), "text-ids", group_bytes=16 << 20, compression="zstd")
    training = docs.where(~held_out(F.col("doc_id")))
    counts = keep_table(
        training.select("text").mapInArrow(_word_counts, "word long, times long").groupBy("word").agg(F.sum("times").alias("times")), "word-counts"
    )
    ends = training.count()
    sizes = counts.groupBy(F.floor(F.log2("times")).cast("int").alias("power")).agg(F.count(F.lit(1)).alias("words"), F.sum("times").alias("times"))
    sizes = sorted(sizes.collect(), reverse=True)  # one row for each power of two
    total = sum(r.times for r in sizes) + ends
    distinct = sum(r.words for r in sizes) + (ends > 0)
    least, room = 1 << 62, sent_words
    for row in sizes:
        room -= row.words
        if room < 0:
            break
        least = 1 << row.power
    frequent = counts.where(F.col("times") >= least).toArrow()
    space = total + 0.5 * (distinct + 1)
    counted = FrequentWords(frequent["word"].to_numpy(), frequent["times"].to_numpy(), space)
    sent = spark.sparkContext.broadcast((fitted_model(training, tokenizer, steps, total - ends), counted))
    end_base, other_ends = (float(np.log10((n + 0.5) / space)) for n in (ends, max(ends - 1, 0)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        model, counted = sent.value
        row = TaskContext.get().partitionId() << 40
        for whole in batches:
            for batch in slices(whole, most=PART_BYTES):
                words, bounds = words_of(mapped(batch.column("text"), LOWER))
                ids, word_ids = numbers_in(batch.column("ids")), np.concatenate([[0], np.cumsum(numbers_in(batch.column("word_sizes")), dtype=np.int64)])
                attention, by_end = by_word(model, words, ids, word_ids, bounds)
                hashes = word_hashes(words).astype(np.int64)
                times = counted.look_up(hashes)
                found, base = times > 0, counted.base(times)
                others = counted.base(np.maximum(times - 1, 0)) + np.where(times > 1, 0, attention)
                end, other_end = (share + (0 if n > 0 else by_end) for share, n in ((end_base, ends), (other_ends, ends - 1)))
                per_text = lambda values: np.diff(np.concatenate([[0], np.cumsum(np.where(found, values, 0), dtype=np.float64)])[bounds])
                rare_bounds = np.concatenate([[0], np.cumsum(~found)])[bounds].astype(np.int32)
                rare = lambda values, kind: pa.ListArray.from_arrays(pa.array(rare_bounds), pa.array(values[~found], kind))
                by_weight = lambda score: pa.array(np.stack([score(w) for w in MIX], axis=1).tolist(), pa.list_(pa.float64()))
                score_of, fit_of = log_means(attention, base), log_means(attention, others)
                end_score, end_fit = log_means(by_end, end), log_means(by_end, other_end)
                n = batch.num_rows
                columns = {
                    "row": pa.array(np.arange(row, row + n)),
                    "doc_id": batch.column("doc_id"),
                    "n_tokens": pa.array(np.diff(bounds) + 1),
                    "n_known": pa.array(per_text(np.ones(len(words))).astype(np.int64) + (ends > 0)),
                    "base_score": pa.array(per_text(base) + end_base),
                    "scores": by_weight(lambda w: per_text(score_of(w)) + end_score(w)),
                    "fits": by_weight(lambda w: per_text(fit_of(w)) + end_fit(w)),
                    "rare": rare(hashes, pa.int64()),
                    "attention": rare(attention, pa.float64()),
                }
                row += n
                yield pa.RecordBatch.from_pydict(columns)

    schema = "row long, doc_id long, n_tokens long, n_known long, base_score double, scores array<double>, fits array<double>, rare array<long>, attention array<double>"
    scored = keep_table(docs.mapInArrow(score, schema), "scores", compression="zstd")
    rest = rare_sums(scored, counts, space)
    plus = lambda a, b: (F.col(a) + F.coalesce(b, F.lit(0))).alias(a)
    each = lambda a, b: F.when(F.col(b).isNull(), F.col(a)).otherwise(F.zip_with(a, b, lambda x, y: x + y)).alias(a)
    whole = keep_table(
        scored.join(rest, "row", "left").select(
            "doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", plus("n_known", "more_known"),
            plus("base_score", "more_base"), each("scores", "more_scores"), each("fits", "more_fits"),
        ),
        "weighed-scores",
    )
    fits = whole.where(~F.col("held_out")).agg(*(F.sum(F.col("fits")[i]) for i in range(len(MIX)))).first()
    best = max(range(len(MIX)), key=lambda i: fits[i] or 0.0)
    return whole.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", F.col("scores")[best].alias("score"))


def form_shares(words: pa.Array) -> np.ndarray:
    """The log10 share that each word has among those with the same ids."""
    shares = np.full(len(words), np.log10(FORMS[-1][1]))
    other = np.flatnonzero(~pc.string_is_ascii(words).to_numpy(zero_copy_only=False))
    if len(other):
        rest = words.take(pa.array(other))
        plain = pc.utf8_lower(pc.utf8_normalize(rest, "NFC"))
        found = np.log10(BYTEWISE) - (pc.binary_length(rest).to_numpy() + 1) * np.log10(257)
        solid = ~pc.match_substring_regex(rest, r"[\x{85}\p{Z}]").to_numpy(zero_copy_only=False)
        for form, share in FORMS:
            found[solid & pc.equal(form(plain), rest).to_numpy(zero_copy_only=False)] = np.log10(share)
        shares[other] = found
    return shares


def by_word(model: AttentionModel, words: pa.Array, ids: np.ndarray, word_ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The attention model's log10 probability of each word and text end. A
    word is its ids, where it goes on after an id that may end it, and its form."""
    by_id, by_end = model.log_probabilities(ids, word_ids[bounds])
    by_id = by_id + np.where(model.final[ids], np.log10(model.going_on), 0)
    ended = np.log10(1 - model.going_on) - np.log10(model.going_on)
    return np.diff(np.concatenate([[0], np.cumsum(by_id, dtype=np.float64)])[word_ids]) + ended * (np.diff(word_ids) > 0) + form_shares(words), by_end


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How probable each document is under a model of the training documents."""
    return with_scores(documents(spark, source_dir), tokenizer_path())
