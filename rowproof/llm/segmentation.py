"""Sample distinct SentencePiece segmentations of each text without replacement.

Adding Gumbel noise to the log probability of every segmentation and taking the top ``k`` gives a
sample without replacement (Kool et al., "Stochastic Beams and Where to Find Them", 2019). An A*
search over the lattice finds those without enumerating the rest: a hypothesis is a set of paths with a
common prefix, its priority is the largest perturbed value among them, and those maxima are sampled
top-down, each bounded by its parent's (Maddison et al., "A* Sampling", 2014).

One child always inherits its parent's priority, so the search expands a hypothesis directly into a
complete path, choosing each edge with its unperturbed probability. These rollouts are pre-sampled for
all words in a batch of texts, and the agenda (a priority queue) decides only where each path branches.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    arrow_udf,
    col,
    concat,
    lit,
    make_valid_utf8,
    regexp_replace,
    when,
    xxhash64,
)

from rowproof.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    from_binary_array,
    from_list_array,
    parent_indices,
    concat_ranges,
)
from rowproof.llm.lattice import END, Lattice, Vocabulary
from rowproof.llm.texts import iter_chunks, sanitize_text

SEGMENTATION_CHUNK_BYTES = 2 << 20
SAMPLES_SCHEMA = "doc_id BIGINT, sample INT, ids ARRAY<INT>, log_prob DOUBLE, log_inclusion DOUBLE, decodes_exactly BOOLEAN"


def sample_segmentations(
    docs: DataFrame,
    vocabulary: Vocabulary,
    n_samples: int = 3,
    *,
    alpha: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Sample ``n_samples`` distinct segmentations of each row's full text, or all of them if fewer exist.

    ``sample`` is the 1-based sampling order, and ``ids`` are the piece ids. ``log_prob`` is the log
    probability of the segmentation, with piece probabilities raised to ``alpha``: lower values give
    more diversity. ``log_inclusion`` is the log probability that it is among the samples; weighting
    by ``exp(log_prob - log_inclusion)`` gives unbiased estimates over all segmentations.
    ``decodes_exactly`` is true if the ids decode back to the text, as they do if the model has byte pieces.

    The text is not normalised, except for the leading space that SentencePiece adds. Samples depend
    only on the seed, ``doc_id`` and text, so duplicate rows get identical samples; a null id is treated
    like any other key. A null or empty text has a single segmentation with no ids.
    """
    if n_samples < 1:
        raise ValueError("At least one sample must be asked for")

    def segment_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch["text"], SEGMENTATION_CHUNK_BYTES):
                yield _segment_batch(batch[chunk], vocabulary, n_samples, alpha)

    prefixed_text = when(col("text") != "", concat(lit(" "), "text"))
    doc_id = col("doc_id").cast("long")
    keyed_docs = docs.select(
        doc_id,
        xxhash64(doc_id, lit(seed)).alias("key"),
        sanitize_text(prefixed_text).alias("text"),
    )
    return keyed_docs.mapInArrow(segment_partition, SAMPLES_SCHEMA)


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode a list of piece ids to text. Control pieces and nulls are skipped; invalid UTF-8 becomes U+FFFD."""

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return vocabulary.spell(*from_list_array(id_lists))

    decoded_bytes = arrow_udf(decode_batch, "BINARY")(array_compact(ids))
    return regexp_replace(make_valid_utf8(decoded_bytes.cast("string")), r"\A ", "")


@dataclass(order=True)
class Hypothesis:
    """The set of paths that start with ``prefix`` and continue along any outgoing edge not in ``used``."""

    negated_priority: float
    prefix: np.ndarray = field(compare=False)
    prefix_log_prob: float = field(compare=False)
    used: tuple[int, ...] = field(compare=False)


class PerturbedSearch:
    """A* sampling for one text. ``dives`` holds its rollouts: random paths given as start byte offsets and edges."""

    def __init__(
        self,
        lattice: Lattice,
        rollouts: list[tuple[np.ndarray, np.ndarray]],
        rng: np.random.Generator,
    ):
        self.lattice = lattice
        self.dives = rollouts
        self.random = rng
        self.agenda: list[Hypothesis] = []

    def best_paths(self) -> list[tuple[np.ndarray, float, float]]:
        """Return one path per rollout until none remain, each with its log probability and log inclusion probability."""
        first_path = self.dives[0][1]
        results = [
            (first_path, self._add_branches(first_path, 0, 0.0, self.random.gumbel()))
        ]
        for starts, edges in self.dives[1:]:
            if not self.agenda:
                break
            best = heapq.heappop(self.agenda)
            branch = self._choose_branch(best)
            extended_prefix = np.append(best.prefix, self._rest_of_word(branch))
            path = np.append(
                extended_prefix,
                edges[
                    np.searchsorted(
                        starts, starts[0] + self.lattice.lengths[extended_prefix].sum()
                    ) :
                ],
            )
            prefix_log_prob = best.prefix_log_prob + self.lattice.log_prob[branch]
            results.append(
                (
                    path,
                    self._add_branches(
                        path,
                        len(best.prefix) + 1,
                        prefix_log_prob,
                        -best.negated_priority,
                    ),
                )
            )
        # A path is sampled whenever its perturbed value exceeds that of the best unsampled path.
        threshold = -self.agenda[0].negated_priority if self.agenda else -math.inf
        return [
            (path, log_prob, _gumbel_log_survival(log_prob - threshold))
            for path, log_prob in results
        ]

    def _add_branches(
        self,
        path: np.ndarray,
        prefix_length: int,
        prefix_log_prob: float,
        priority: float,
    ) -> float:
        """Enqueue hypotheses that branch off after the first ``prefix_length`` edges; return the path's log probability."""
        suffix = path[prefix_length:]
        cumulative_log_probs = np.append(
            prefix_log_prob, self.lattice.log_prob.take(suffix)
        ).cumsum()
        perturbed = cumulative_log_probs[:-1] + self.lattice.log_rest.take(suffix)
        perturbed -= np.log(self.random.standard_exponential(len(suffix)))
        # At most one hypothesis per rollout is ever examined, so prune the rest.
        top_k = min(len(self.dives), len(suffix))
        for step in (
            np.argpartition(perturbed, -top_k)[-top_k:].tolist() if top_k else ()
        ):
            self._add(
                perturbed[step],
                priority,
                path[: prefix_length + step],
                cumulative_log_probs[step],
                (int(suffix[step]),),
            )
        return cumulative_log_probs[-1]

    def _choose_branch(self, hypothesis: Hypothesis) -> int:
        """Sample the edge that inherits the hypothesis's priority, and re-enqueue the remaining edges."""
        node = self.lattice.source_of(hypothesis.used[0])
        unused_edges = [
            edge for edge in self.lattice.edges_of(node) if edge not in hypothesis.used
        ]
        sampled_edge = self._draw(unused_edges)
        unused_edges.remove(sampled_edge)
        if unused_edges:
            log_mass = hypothesis.prefix_log_prob + np.logaddexp.reduce(
                self.lattice.log_prob[unused_edges]
            )
            hypothesis_args = (
                hypothesis.prefix,
                hypothesis.prefix_log_prob,
                (*hypothesis.used, sampled_edge),
            )
            self._add(
                log_mass + self.random.gumbel(),
                -hypothesis.negated_priority,
                *hypothesis_args,
            )
        return sampled_edge

    def _rest_of_word(self, edge: int) -> list[int]:
        edges = [edge]
        while (node := self.lattice.targets[edges[-1]]) != END:
            edges.append(self._draw(self.lattice.edges_of(node)))
        return edges

    def _draw(self, edges: list[int] | range) -> int:
        return max(
            edges, key=lambda edge: self.lattice.log_prob[edge] + self.random.gumbel()
        )

    def _add(self, perturbed: float, upper_bound: float, *hypothesis_args) -> None:
        """Enqueue a hypothesis, unless it is empty, with its Gumbel value truncated at the parent's."""
        if perturbed > -math.inf:
            heapq.heappush(
                self.agenda,
                Hypothesis(np.logaddexp(-perturbed, -upper_bound), *hypothesis_args),
            )


def _gumbel_log_survival(margin: float) -> float:
    """Return the log probability that ``margin`` plus Gumbel noise is positive."""
    return margin if margin < -30 else math.log(-math.expm1(-math.exp(min(margin, 30))))


def _segment_batch(
    docs: pa.RecordBatch, vocabulary: Vocabulary, n_samples: int, alpha: float
) -> pa.RecordBatch:
    data, offsets = from_binary_array(docs["text"])
    lattice = Lattice(data, offsets, vocabulary, alpha)
    rngs = [
        np.random.default_rng(key)
        for key in docs["key"].to_numpy().view(np.uint64).tolist()
    ]

    uniform_draws, rollouts = np.empty(len(data)), []
    for _ in range(n_samples):
        for rng, (start, end) in zip(rngs, pairwise(offsets.tolist())):
            rng.random(out=uniform_draws[start:end])
        starts, edges = lattice.sample(uniform_draws)
        splits = np.searchsorted(starts, offsets).tolist()
        rollouts.append(
            [(starts[first:end], edges[first:end]) for first, end in pairwise(splits)]
        )

    samples_by_doc = [
        PerturbedSearch(lattice, doc_rollouts, rng).best_paths()
        for rng, *doc_rollouts in zip(rngs, *rollouts)
    ]
    counts = np.array([len(doc_samples) for doc_samples in samples_by_doc])
    paths, log_probs, log_inclusions = zip(
        *(sample for doc_samples in samples_by_doc for sample in doc_samples)
    )
    ids = np.concatenate([lattice.pieces.take(path) for path in paths])
    id_offsets = lengths_to_offsets(list(map(len, paths)))
    rows = docs.take(parent_indices(counts))
    columns = {
        "doc_id": rows["doc_id"],
        "sample": concat_ranges(1, counts).astype(np.int32),
        "ids": to_list_array(ids, id_offsets),
        "log_prob": np.array(log_probs),
        "log_inclusion": np.array(log_inclusions),
        "decodes_exactly": pc.equal(
            vocabulary.spell(ids, id_offsets), rows["text"].cast(pa.binary())
        ),
    }
    return pa.record_batch(columns)
