"""Encode texts into SentencePiece pieces with several sampled segmentations each, and decode them.

A text can be cut into pieces of a vocabulary in many ways. They form a lattice in which a path's
weight is the product of its pieces' weights. ``sampled_segmentations`` draws distinct paths without
replacement by the Gumbel top-k method: every path has a log-probability plus Gumbel noise, and the
paths with the k largest sums are the sample. They are found by a best-first (A*) search that
never lists the paths. A node of the search stands for all paths that share a beginning; its score
is the maximum of their noisy values, which is itself a Gumbel variable whose location is the
node's total probability, known exactly from the lattice. Following the best node to its end gives
one path; the paths left aside on the way become one node for each step, and the best of those is
followed next.

Pieces never reach over the start of a word, so a text's lattice is a row of word lattices, and
each distinct word of a batch is built once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Stand-ins for the 256 byte pieces, in a private area that no piece uses.
BYTE_0 = 0x10FF00
# Characters of text handled at a time.
BATCH_CHARS = 500_000
MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def _mixed(x: np.ndarray) -> np.ndarray:
    """The SplitMix64 output function: a well-mixed 64-bit value for each counter."""
    x = x + MIX[0]
    x = (x ^ (x >> np.uint64(30))) * MIX[1]
    x = (x ^ (x >> np.uint64(27))) * MIX[2]
    return x ^ (x >> np.uint64(31))


def _uniform(x: np.ndarray) -> np.ndarray:
    """Numbers strictly between 0 and 1."""
    return ((x >> np.uint64(12)).astype(np.float64) + 0.5) / 2.0**52


def _slot(keys: np.ndarray) -> np.ndarray:
    """The place in a table of 2**20 slots where the search for a key begins."""
    return (keys.astype(np.uint64) * MIX[0] >> np.uint64(44)).astype(np.int64)


class Vocabulary:
    """The pieces of a SentencePiece model as a search tree, with a log-weight for each.

    A unigram model's scores are log-probabilities and used as they are. A BPE model only ranks
    its pieces, so piece number r is weighted as 1 / (r + 1). Byte pieces stand for characters that
    have no piece of their own.
    """

    def __init__(self, model_file: str):
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(model_file, "rb") as file:
            model.ParseFromString(file.read())
        kind = model.SentencePiece
        by_rank = model.trainer_spec.model_type == model.trainer_spec.BPE
        self.bytes: list[bytes] = []
        pieces: dict[str, tuple[int, float]] = {}
        for i, p in enumerate(model.pieces):
            text = p.piece.replace("▁", " ")
            weight = -np.log1p(-p.score) if by_rank else p.score
            if p.type == kind.BYTE:
                value = int(p.piece[3:-1], 16)
                pieces[chr(BYTE_0 + value)] = i, -np.log1p(len(model.pieces))
                self.bytes.append(bytes([value]))
            elif p.type in (kind.NORMAL, kind.USER_DEFINED):
                if re.search("[^ ] ", text):
                    raise ValueError("a piece reaches over the start of a word")
                pieces[text] = i, float(weight)
                self.bytes.append(text.encode())
            else:
                self.bytes.append(b"")
        if chr(BYTE_0) not in pieces:
            raise ValueError("the model has no byte pieces")
        self.other = re.compile("[^" + re.escape("".join(p for p in pieces if len(p) == 1 and ord(p) < BYTE_0)) + "]")
        nodes: dict[tuple[int, str], int] = {}
        ends = {0: (-1, 0.0)}
        for text, end in pieces.items():
            at = 0
            for char in text:
                at = nodes.setdefault((at, char), len(nodes) + 1)
            ends[at] = end
        self.slots = np.full(1 << 20, -1, dtype=np.int64)
        self.next = np.zeros(1 << 20, dtype=np.int64)
        for (node, char), to in nodes.items():
            key = node << 21 | ord(char)
            slot = int(_slot(np.array([key]))[0])
            while self.slots[slot] >= 0:
                slot = (slot + 1) % len(self.slots)
            self.slots[slot], self.next[slot] = key, to
        self.ids = np.array([ends.get(n, (-1, 0.0))[0] for n in range(len(nodes) + 1)], dtype=np.int32)
        self.weights = np.array([ends.get(n, (-1, 0.0))[1] for n in range(len(nodes) + 1)])

    def step(self, nodes: np.ndarray, chars: np.ndarray) -> np.ndarray:
        """The nodes that characters lead to; 0 where no piece goes on that way."""
        keys = nodes << 21 | chars
        slots = _slot(keys)
        held = self.slots[slots]
        to = np.where(held == keys, self.next[slots], 0)
        look = np.flatnonzero((held != keys) & (held >= 0))
        while len(look):
            slots[look] = (slots[look] + 1) % len(self.slots)
            held = self.slots[slots[look]]
            hit = held == keys[look]
            to[look[hit]] = self.next[slots[look[hit]]]
            look = look[~hit & (held >= 0)]
        return to

    def words(self, text: str) -> list[str]:
        """A text as words with the spaces before them; what has no piece is spelled in byte pieces."""
        text = self.other.sub(lambda m: "".join(chr(BYTE_0 + b) for b in m[0].encode("utf-8", "surrogatepass")), " " + text)
        return WORDS.findall(text)

    def decode(self, ids: list[int]) -> str:
        """The text that a list of piece numbers stands for."""
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "surrogatepass")[1:]

    def spelled(self, ids: pa.Array) -> tuple[bytes, np.ndarray]:
        """The bytes of many pieces in a row, and where each begins, with the end of the last."""
        pieces = pa.array(self.bytes, pa.binary()).take(ids)
        _, begins, data = pieces.buffers()
        return data.to_pybytes(), np.frombuffer(begins, np.int32, len(pieces) + 1)


WORDS = re.compile(f" *[^ {chr(BYTE_0)}-{chr(BYTE_0 + 255)}]+| +|[{chr(BYTE_0)}-{chr(BYTE_0 + 255)}]")


@cache
def vocabulary(model_file: str) -> Vocabulary:
    """The model's vocabulary, read once in each process."""
    return Vocabulary(model_file)


class Lattices:
    """The lattices of many words. A state is a place in a word; its edges are the pieces that fit there.

    ``log_p`` of an edge is the log-probability of taking it at its state, given that the whole
    word is cut by the piece weights to the power ``alpha``.
    """

    def __init__(self, words: list[str], vocab: Vocabulary, alpha: float):
        chars = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.int64)
        sizes = np.array([len(w) for w in words])
        last = np.repeat(np.cumsum(sizes), sizes)
        self.starts = np.cumsum(sizes) - sizes
        at, node, length = np.arange(len(chars)), np.zeros(len(chars), np.int64), 0
        found: list[tuple[np.ndarray, np.ndarray, int]] = []
        while len(at):
            node, length = vocab.step(node, chars[at + length]), length + 1
            whole = vocab.ids[node] >= 0
            found.append((at[whole], node[whole], length))
            inside = (node > 0) & (at + length < last[at])
            at, node = at[inside], node[inside]
        fits = np.zeros(len(chars), np.int64)
        for state, _, _ in found:
            fits[state] += 1
        self.first = np.append(0, np.cumsum(fits))
        # The longest pieces, which are mostly the likeliest, come first among a state's edges.
        place, node, end = self.first[:-1].copy(), np.empty(self.first[-1], np.int64), np.empty(self.first[-1], np.int64)
        for state, nodes, length in reversed(found):
            node[place[state]], end[place[state]] = nodes, state + length
            place[state] += 1
        self.state = np.repeat(np.arange(len(chars)), fits)
        self.ids = vocab.ids[node]
        self.to = np.where(end == last[self.state], -1, end)
        weight = alpha * vocab.weights[node]
        total = np.zeros(len(chars) + 1)  # log of the weight of all ways from a state to its word's end; -1 is the end
        far = (last - np.arange(len(chars)))[self.state]
        by_far = np.argsort(far.astype(np.uint16) if far.max(initial=0) < 1 << 16 else far, kind="stable")
        cuts = np.append(0, np.cumsum(np.bincount(far)[1:]))
        for a, b in zip(cuts[:-1], cuts[1:]):
            edges = by_far[a:b]
            own = self.state[edges]
            new = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
            total[own[new]] = np.logaddexp.reduceat(weight[edges] + total[self.to[edges]], new)
        self.log_p = np.minimum(weight + total[self.to] - total[self.state], 0.0)
        self.p = np.exp(self.log_p)

    def follow(self, states: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """From each state a random way to its word's end: the edges in order, and how many each has."""
        counts = np.zeros(len(states), np.int64)
        active, steps = np.arange(len(states)), []
        while len(active):
            draw = _uniform(_mixed(keys[active] + np.uint64(len(steps))))
            edge, final = self.first[states], self.first[states + 1] - 1
            draw -= self.p[edge]
            more = np.flatnonzero((draw >= 0) & (edge < final))
            while len(more):
                edge[more] += 1
                draw[more] -= self.p[edge[more]]
                more = more[(draw[more] >= 0) & (edge[more] < final[more])]
            steps.append((active, edge))
            counts[active] += 1
            states = self.to[edge]
            active, states = active[states >= 0], states[states >= 0]
        offsets = np.cumsum(counts) - counts
        edges = np.empty(counts.sum(), np.int64)
        for i, (items, edge) in enumerate(steps):
            edges[offsets[items] + i] = edge
        return edges, counts


class Search:
    """The best-first search over one text's segmentations."""

    def __init__(self):
        self.paths: list[dict] = []

    def best(self) -> tuple[float, int, int]:
        """The largest score of a node that was left aside, with the path and the step it branches from."""
        return max(((p["aside"][i], n, i) for n, p in enumerate(self.paths) for i in [int(np.argmax(p["aside"]))]), default=(-np.inf, -1, -1))


def _aside(log_mass: np.ndarray, top: np.ndarray | float, keys: np.ndarray) -> np.ndarray:
    """Gumbel noise at ``log_mass``, cut off at ``top``: the best score among the ways left aside."""
    with np.errstate(divide="ignore"):
        return -np.logaddexp(-top, np.log(-np.log(_uniform(_mixed(keys)))) - log_mass)


def sample(texts: list[list[str]], seeds: np.ndarray, vocab: Vocabulary, k: int, alpha: float) -> list[list[tuple[np.ndarray, float, float]]]:
    """For each text, given as words, up to ``k`` different segmentations.

    Each has its piece numbers, its log-probability and the log of its inclusion score: the chance
    that it exceeds the best path outside the sample. They come in the order drawn.
    """
    words = pa.array(list(chain.from_iterable(texts)), pa.string()).dictionary_encode()
    lattices = Lattices(words.dictionary.to_pylist(), vocab, alpha)
    starts = lattices.starts[words.indices.to_numpy()]
    offsets = np.cumsum([0, *map(len, texts)])
    searches = [Search() for _ in texts]
    # What to follow next: text, score, edges so far, their words, their log-probability, node left at the branch, next state.
    todo = [
        (d, float(-np.log(-np.log(_uniform(_mixed(seeds[d : d + 1]))))[0]), np.empty(0, np.int64), np.empty(0, np.int64), 0.0, [], -1, 0)
        for d in range(len(texts))
    ]
    for drawn in range(k):
        parts, places, key_parts = [], [], []
        for d, _, _, _, _, _, state, next_word in todo:
            rest = starts[offsets[d] + next_word : offsets[d + 1]]
            place = np.arange(next_word, next_word + len(rest))
            if state >= 0:
                rest, place = np.append(state, rest), np.append(next_word - 1, place)
            parts.append(rest)
            places.append(place)
            key_parts.append(_mixed(seeds[d] + (np.uint64(drawn + 1) << np.uint64(48)) + (place.astype(np.uint64) << np.uint64(20))))
        if not parts:
            break
        keys = np.concatenate(key_parts)
        edges, counts = lattices.follow(np.concatenate(parts), keys)
        step_keys = np.repeat(keys, counts) + np.uint64(1 << 19)
        step_keys += (np.arange(len(edges)) - np.repeat(np.cumsum(counts) - counts, counts)).astype(np.uint64)
        step_words = np.repeat(np.concatenate(places), counts)
        ends = np.cumsum(counts)[np.cumsum([len(p) for p in parts]) - 1] if len(edges) else np.zeros(len(parts), np.int64)
        begins = [0, *ends[:-1]]
        log_p, p = lattices.log_p[edges], lattices.p[edges]
        with np.errstate(divide="ignore"):
            others = np.log1p(-np.minimum(p, 1.0))
        others[lattices.first[lattices.state[edges] + 1] - lattices.first[lattices.state[edges]] == 1] = -np.inf
        for (d, top, head, head_words, log_head, branch, _, _), a, b in zip(todo, begins, ends):
            sums = log_head + np.cumsum(log_p[a:b])
            aside = _aside(sums - log_p[a:b] + others[a:b], top, step_keys[a:b])
            if len(head):
                aside = np.concatenate([np.full(len(head) - 1, -np.inf), [branch[0]], aside])
            searches[d].paths.append(
                {
                    "edges": np.concatenate([head, edges[a:b]]),
                    "words": np.concatenate([head_words, step_words[a:b]]),
                    "aside": aside,
                    "log_p": float(sums[-1]) if b > a else log_head,
                    "tried": {len(head) - 1: branch[1]} if len(head) else {},
                }
            )
        todo = []
        for d, search in enumerate(searches if drawn + 1 < k else []):
            top, n, i = search.best()
            if top == -np.inf:
                continue
            path = search.paths[n]
            tried = path["tried"].pop(i, [path["edges"][i]])
            path["aside"][i] = -np.inf
            state = lattices.state[tried[0]]
            left = np.array([e for e in range(lattices.first[state], lattices.first[state + 1]) if e not in tried])
            key = _mixed(seeds[d : d + 1] + (np.uint64(drawn + 1) << np.uint64(48)) + np.uint64(1))
            mass = np.cumsum(lattices.p[left])
            chosen = left[min(int(np.searchsorted(mass, _uniform(key)[0] * mass[-1], side="right")), len(left) - 1)]
            log_head = float(lattices.log_p[path["edges"][:i]].sum())
            rest = mass[-1] - lattices.p[chosen]
            score = _aside(log_head + np.log([rest]), top, _mixed(key))[0] if len(left) > 1 and rest > 0 else -np.inf
            at = int(path["words"][i])
            todo.append(
                (
                    d, top, np.append(path["edges"][:i], chosen), path["words"][: i + 1], log_head + float(lattices.log_p[chosen]),
                    [score, [*tried, chosen]], int(lattices.to[chosen]), at + 1,
                )
            )
    out = []
    for search in searches:
        limit = search.best()[0] if search.paths else -np.inf
        out.append([(lattices.ids[p["edges"]], p["log_p"], _log_inclusion(p["log_p"] - limit)) for p in search.paths])
    return out


def _log_inclusion(above: float) -> float:
    """log(1 - exp(-exp(above))), which equals ``above`` where that is far below zero."""
    return above if above < -30 else float(np.log(-np.expm1(-np.exp(min(above, 700.0)))))


def sampled_segmentations(
    docs: DataFrame, model_file: str, k: int = 2, alpha: float = 1.0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Up to ``k`` distinct segmentations of every whole text, drawn without replacement.

    One row per document and draw: the id, ``draw`` (from 1), ``pieces`` (piece numbers),
    ``log_prob``, ``log_inclusion`` and ``exact``, which says whether the pieces decode to the very
    text. Draws depend on the id and the text alone. Null counts as empty and gives one row with
    the piece of the leading space; a text with fewer than ``k`` segmentations gives all it has.
    ``model_file`` must be readable by every executor.
    """
    rows = docs.select(F.col(id_col), F.coalesce(text_col, F.lit("")).alias("_text"), F.xxhash64(id_col).alias("_seed"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(model_file)
        for batch in batches:
            lengths = np.cumsum(pc.utf8_length(batch.column("_text")).to_numpy(), dtype=np.int64)
            cuts = np.unique(np.searchsorted(lengths, np.arange(BATCH_CHARS, (lengths[-1] if len(lengths) else 0) + BATCH_CHARS, BATCH_CHARS)))
            at = 0
            for cut in [*cuts[cuts < batch.num_rows], batch.num_rows]:
                if cut > at:
                    yield _encoded(batch.slice(at, int(cut) - at), vocab, k, alpha)
                at = int(cut)

    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(
        run, f"`{id_col}` {kind}, draw int, pieces array<int>, log_prob double, log_inclusion double, exact boolean"
    )


def _encoded(batch: pa.RecordBatch, vocab: Vocabulary, k: int, alpha: float) -> pa.RecordBatch:
    texts = batch.column("_text").to_pylist()
    seeds = batch.column("_seed").to_numpy().view(np.uint64)
    drawn = sample([vocab.words(t) for t in texts], seeds, vocab, k, alpha)
    flat = [(i, n + 1, *path) for i, paths in enumerate(drawn) for n, path in enumerate(paths)]
    row, draw, pieces, log_p, inclusion = zip(*flat)
    lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, pieces)]).astype(np.int32), np.concatenate(pieces).astype(np.int32))
    spelled, begins = vocab.spelled(lists.values)
    cuts = begins[lists.offsets.to_numpy()].tolist()
    wanted = [b" " + t.encode("utf-8", "surrogatepass") for t in texts]
    exact = [spelled[a:b] == wanted[i] for i, a, b in zip(row, cuts, cuts[1:])]
    ids = batch.column(0).take(pa.array(row))
    names = [batch.schema.names[0], "draw", "pieces", "log_prob", "log_inclusion", "exact"]
    return pa.RecordBatch.from_arrays([ids, pa.array(draw, pa.int32()), lists, pa.array(log_p), pa.array(inclusion), pa.array(exact)], names)


def decoded(df: DataFrame, model_file: str, pieces_col: str = "pieces", name: str = "text") -> DataFrame:
    """``df`` with ``name``: the text that ``pieces_col`` stands for; null pieces give null."""

    def of(lists):
        vocab = vocabulary(model_file)
        return lists.map(lambda ids: None if ids is None else vocab.decode(list(ids)))

    return df.withColumn(name, F.pandas_udf(of, "string")(pieces_col))
