"""Scoring texts by deleted interpolation of word pairs learned from the corpus.

A token's probability after the word before it mixes three estimates: its share of what follows that word,
its share of all tokens, and a uniform one. The weights depend on how frequent the word before is, and are
fitted by expectation-maximisation to training texts that are left out of the estimates.

Every word and every pair of the corpus is counted:

1. Texts become chunks of about ``CHUNK_TOKENS`` tokens, each with a vocabulary of its own.
2. A chunk asks once for each of its different words and pairs. Their keys are sorted, cut into ranges, and
   sent to the range's bucket as one packed block, with how often the chunk has them.
3. A bucket adds up the counts of all chunks and answers each block with the totals, in the block's order.
   So an answer repeats no keys, and a frequent word costs a bucket one number per chunk.
4. Each chunk is joined with its answers, and scores its texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capgrid.llm.tables import discard, save
from capgrid.llm.words import mix, read_words, slices

CHUNK_TOKENS = 1 << 20
BUCKET_TOKENS = 1 << 21
"""A bucket gets at most one key of each kind for so many tokens, on average."""
EM_ROUNDS = 40
END = np.uint64(0x9E3779B97F4A7C15)
"""Key of the token that ends every text."""
FITTED, LEFT_OUT, HELD_OUT = range(3)
"""Uses of a text: for the estimates, for the weights between them, or for neither."""
WORD, PAIR = range(2)


def _pack(numbers: np.ndarray) -> bytes:
    """Whole numbers, compressed with all their lowest bytes first, then the next ones, and so on."""
    return zstandard.compress(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


def _read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks of whole texts that have the same use."""
    kept: dict[int, list] = {use: [] for use in range(3)}
    made = 0

    def chunk(use: int) -> pa.RecordBatch:
        nonlocal made
        made += 1
        ids, sizes, tokens = zip(*kept[use], strict=True)
        kept[use] = []
        ids, sizes = pa.concat_arrays(ids), np.concatenate(sizes)
        vocabulary, tokens = np.unique(np.concatenate(tokens), return_inverse=True)
        columns = {
            "chunk": pa.array([(TaskContext.get().partitionId() << 32) + made]),
            "use": pa.array([use]),
            "n_tokens": pa.array([len(tokens)]),
            "doc_ids": pa.ListArray.from_arrays([0, len(ids)], ids),
            "sizes": pa.array([_pack(sizes)]),
            "vocabulary": pa.array([_pack(vocabulary)]),
            "tokens": pa.array([_pack(tokens)]),
        }
        return pa.record_batch(columns)

    for batch in batches:
        at = 0
        for part in slices(batch["text"]):
            words = read_words(part, fold_case=True)
            tokens = np.full(len(words.key) + len(part), END)
            tokens[np.arange(len(words.key)) + words.text_of] = words.key
            sizes = words.counts + 1
            ids, uses = batch["doc_id"].slice(at, len(part)), batch["use"].slice(at, len(part)).to_numpy()
            at += len(part)
            for use in np.unique(uses).tolist():
                chosen = uses == use
                kept[use].append((ids.filter(pa.array(chosen)), sizes[chosen], tokens[np.repeat(chosen, sizes)]))
                if sum(len(x[2]) for x in kept[use]) > CHUNK_TOKENS:
                    yield chunk(use)
    yield from (chunk(use) for use in kept if kept[use])


def _pairs(vocabulary: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of every token in a chunk: the one before it, and the key of both; texts follow an end."""
    before = np.concatenate([np.searchsorted(vocabulary, [END]), tokens[:-1]]).astype(np.int64)
    return before, mix(vocabulary[before] * END + vocabulary[tokens])


def _ask(buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The different words and pairs of each chunk with their counts, in blocks by range of keys."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                chunk, use = batch["chunk"][row].as_py(), batch["use"][row].as_py()
                vocabulary, tokens = (_unpack(batch[x][row].as_py()) for x in ("vocabulary", "tokens"))
                words = vocabulary, np.bincount(tokens.astype(np.int64), minlength=len(vocabulary))
                pairs = np.unique(_pairs(vocabulary, tokens)[1], return_counts=True)
                for kind, (keys, counts) in ((WORD, words), (PAIR, pairs)):
                    bucket = ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
                    starts = np.flatnonzero(np.diff(bucket, prepend=-1))
                    ranges = list(zip(starts, [*starts[1:], len(keys)], strict=True))
                    columns = {
                        "chunk": pa.array([chunk] * len(ranges)),
                        "use": pa.array([use] * len(ranges)),
                        "kind": pa.array([kind] * len(ranges)),
                        "bucket": pa.array(bucket[starts]),
                        "steps": pa.array([_pack(np.diff(keys[a:b], prepend=np.uint64(0))) for a, b in ranges]),
                        "counts": pa.array([_pack(counts[a:b]) for a, b in ranges]),
                    }
                    yield pa.record_batch(columns)

    return blocks


def _answer(asked: pa.Table) -> pa.Table:
    """Totals over the training texts for each block of one bucket; over the fitted ones if its chunk is left out.

    ``known`` is how many different keys of the bucket the training texts have, in its first row.
    """
    keys = [np.cumsum(_unpack(x), dtype=np.uint64) for x in asked["steps"].to_pylist()]
    counts = np.concatenate([_unpack(x) for x in asked["counts"].to_pylist()])
    ends = np.cumsum([len(x) for x in keys])[:-1]
    uses = asked["use"].to_numpy()
    use = np.repeat(uses, [len(x) for x in keys])
    place = np.unique(np.concatenate(keys), return_inverse=True)[1]
    trained = np.bincount(place, np.where(use != HELD_OUT, counts, 0))
    fitted = np.bincount(place, np.where(use == FITTED, counts, 0))
    answers = {
        "chunk": asked["chunk"],
        "kind": asked["kind"],
        "bucket": asked["bucket"],
        "trained": pa.array([_pack(x) for x in np.split(trained[place], ends)]),
        "fitted": pa.array([_pack(x) if of == LEFT_OUT else None for x, of in zip(np.split(fitted[place], ends), uses, strict=True)], pa.binary()),
        "known": pa.array([np.count_nonzero(trained)] + [0] * (len(keys) - 1)),
    }
    return pa.table(answers)


def _counts(chunk: pa.Table, answers: pa.Table, over: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of every token in a chunk: how often texts have the one before it, itself, and both in a row."""
    vocabulary, tokens = (_unpack(chunk[x][0].as_py()) for x in ("vocabulary", "tokens"))
    answers = answers.sort_by([("kind", "ascending"), ("bucket", "ascending")])
    totals = np.concatenate([_unpack(x) for x in answers[over].to_pylist()]).astype(float)
    before, pairs = _pairs(vocabulary, tokens)
    place = np.unique(pairs, return_inverse=True)[1]
    return totals[before], totals[tokens], totals[len(vocabulary) + place]


def _context(count: np.ndarray) -> np.ndarray:
    """Contexts are told apart by the power of two of their count."""
    return np.log2(count + 1).astype(np.int64)


def _estimates(before: np.ndarray, own: np.ndarray, both: np.ndarray, total: int) -> tuple[np.ndarray, np.ndarray]:
    return both / np.maximum(before, 1), own / max(total, 1)


def _cells(total: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Tokens of the chunks that are left out; those with nearly the same estimates are added up."""

    def cells(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        before, own, both = _counts(chunk, answers, "fitted")
        estimates = _estimates(before, own, both, total)
        steps = [np.round(4 * np.log2(x + 1e-12)).astype(np.int64) for x in estimates]
        same, place, n = np.unique(np.stack([_context(before), *steps]), axis=1, return_inverse=True, return_counts=True)
        sums = [np.bincount(place.ravel(), x) for x in estimates]
        names = ("context", "pair_step", "own_step", "n", "pair_sum", "own_sum")
        return pa.table(dict(zip(names, map(pa.array, (*same, n, *sums)), strict=True)))

    return cells


def _fit_weights(context: np.ndarray, n: np.ndarray, pair: np.ndarray, own: np.ndarray, uniform: float) -> np.ndarray:
    """Weights of the three estimates (rows) by context (columns)."""
    parts = np.stack([pair, own, np.full(len(n), uniform)])
    weights = np.full((3, 64), 1 / 3)
    for _ in range(EM_ROUNDS):
        shares = weights[:, context] * parts
        shares *= n / shares.sum(0)
        totals = np.stack([np.bincount(context, share, 64) for share in shares]) + 1e-3
        weights = totals / totals.sum(0)
    return weights


def _score(weights: np.ndarray, total: int, known: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Scores of the texts of one chunk, by the weights and the numbers of training tokens and words."""
    all_words = np.log10(total + 0.5 * (known + 1))

    def scores(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        before, own, both = _counts(chunk, answers, "trained")
        pair_share, own_share = _estimates(before, own, both, total)
        weight = weights[:, _context(before)]
        mixed = np.log10(weight[0] * pair_share + weight[1] * own_share + weight[2] / (known + 1))
        sizes = _unpack(chunk["sizes"][0].as_py()).astype(np.int64)
        per_text = lambda values: np.add.reduceat(values, np.cumsum(sizes) - sizes)
        columns = {
            "doc_id": chunk["doc_ids"].combine_chunks().flatten(),
            "held_out": np.full(len(sizes), chunk["use"][0].as_py() == HELD_OUT),
            "n_tokens": sizes,
            "n_known": per_text((own > 0).astype(np.int64)),
            "train_tokens": np.full(len(sizes), total),
            "base_score": per_text(np.log10(own + 0.5) - all_words),
            "score": per_text(mixed),
        }
        return pa.table(columns)

    return scores


def score(documents: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (smoothed single words) and ``score``, both log10 probabilities.

    A fifth of the documents, by a checksum of their id, is held out from training. Letters A to Z count as
    a to z; a null text is an empty one, which has its end as only token. Repeated rows are scored
    each; null ids are trained on. Without training texts every word is unknown.
    """
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    use = F.when(checksum % 5 == 1, HELD_OUT).when(checksum % 7 == 0, LEFT_OUT).otherwise(FITTED)
    texts = documents.select(F.col("doc_id").cast("bigint"), use.alias("use"), F.col("text").cast("string").alias("text"))
    schema = "chunk bigint, use bigint, n_tokens bigint, doc_ids array<bigint>, sizes binary, vocabulary binary, tokens binary"
    chunks = save(texts.mapInArrow(_read_chunks, schema), "token-chunks")
    tokens = dict(chunks.groupBy("use").agg(F.sum("n_tokens")).collect())
    fitted = tokens.get(FITTED, 0)
    trained = fitted + tokens.get(LEFT_OUT, 0)

    schema = "chunk bigint, use bigint, kind bigint, bucket bigint, steps binary, counts binary"
    asked = chunks.mapInArrow(_ask(sum(tokens.values()) // BUCKET_TOKENS + 1), schema).groupBy("kind", "bucket")
    schema = "chunk bigint, kind bigint, bucket bigint, trained binary, fitted binary, known bigint"
    answers = save(asked.applyInArrow(_answer, schema), "token-counts")
    known = answers.filter(F.col("kind") == WORD).agg(F.coalesce(F.sum("known"), F.lit(0))).first()[0]

    left_out = chunks.filter(F.col("use") == LEFT_OUT).groupBy("chunk")
    schema = "context bigint, pair_step bigint, own_step bigint, n bigint, pair_sum double, own_sum double"
    cells = left_out.cogroup(answers.filter("fitted is not null").groupBy("chunk")).applyInArrow(_cells(fitted), schema)
    mean = lambda x: F.sum(x) / F.sum("n")
    cells = cells.groupBy("context", "pair_step", "own_step").agg(F.sum("n"), mean("pair_sum"), mean("own_sum"))
    context, _, _, *estimates = (x.to_numpy() for x in cells.toArrow().columns)
    weights = _fit_weights(context, *estimates, 1 / (known + 1))

    schema = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    scored = chunks.groupBy("chunk").cogroup(answers.select("chunk", "kind", "bucket", "trained").groupBy("chunk"))
    scored = save(scored.applyInArrow(_score(weights, trained, known), schema), "text-scores")
    discard(chunks, answers)
    return scored
