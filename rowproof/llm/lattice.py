"""SentencePiece vocabulary loading and a lattice of all possible segmentations of a batch of texts."""

from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece

from rowproof.llm.arrays import to_binary_array, lengths_to_offsets, from_binary_array

SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
END = 0
NO_PIECE = -1
# UTF-8 character length indexed by leading byte; 0 for continuation bytes.
UTF8_CHAR_LENGTHS = np.repeat([1, 0, 2, 3, 4], [128, 64, 32, 16, 16])


@dataclass(frozen=True)
class Vocabulary:
    """A model's pieces as byte strings indexed by id, with a byte-level trie for lookups.

    Entry ``n`` of ``steps`` is the trie transition to state ``n + 1``, encoded as ``256 * state + byte``.
    """

    spellings: pa.Array
    log_probs: np.ndarray
    byte_ids: np.ndarray
    steps: pd.Index
    piece_at: np.ndarray
    joins_pair: np.ndarray

    def spell(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each list of piece ids to bytes."""
        data, piece_offsets = from_binary_array(self.spellings.take(ids))
        return to_binary_array(data, piece_offsets[offsets])


def load_vocabulary(model_file: str) -> Vocabulary:
    """Load the vocabulary from a SentencePiece model file.

    Unigram scores are log probabilities. BPE scores are integers that only rank the merges, so BPE
    piece probabilities are derived from that ranking using Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = list(range(model.get_piece_size()))
    byte_ids = np.array(
        [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
    )
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    normal_ids = np.flatnonzero(
        ~np.any([check(ids) for check in special_checks], axis=0)
    )

    log_probs = np.array(model.get_score(ids))
    if (log_probs == np.round(log_probs)).all():
        weights = 1 / np.arange(1, len(normal_ids) + 1)
        log_probs[normal_ids[np.argsort(-log_probs[normal_ids], kind="stable")]] = (
            np.log(weights / weights.sum())
        )

    piece_bytes = [b""] * len(ids)
    for byte, piece_id in enumerate(byte_ids):
        piece_bytes[piece_id] = bytes([byte])
    piece_bytes[model.unk_id()] = "\N{REPLACEMENT CHARACTER}".encode()
    transitions = {}
    final_states = []
    bigram_mask = np.zeros(1 << 16, bool)
    for piece_id in normal_ids.tolist():
        piece_bytes[piece_id] = (
            model.id_to_piece(piece_id).replace(SPACE_MARKER, " ").encode()
        )
        state = 0
        for byte in piece_bytes[piece_id]:
            state = transitions.setdefault(state << 8 | byte, len(transitions) + 1)
        final_states.append(state)
        for first, second in pairwise(piece_bytes[piece_id]):
            bigram_mask[first << 8 | second] = True
    state_pieces = np.full(len(transitions) + 1, NO_PIECE, np.int32)
    state_pieces[final_states] = normal_ids
    return Vocabulary(
        pa.array(piece_bytes),
        log_probs,
        byte_ids,
        pd.Index(list(transitions)),
        state_pieces,
        bigram_mask,
    )


class Lattice:
    """All segmentations of a text batch, weighted by the product of piece probabilities raised to ``alpha``.

    Texts are split into *words* wherever two adjacent bytes never occur together in a piece, and words
    are segmented independently. Each node represents a word suffix, so words with a common suffix share
    nodes. Each edge consumes one piece; out-of-vocabulary characters use byte fallback.
    For each edge, ``log_prob`` is its log probability given its source node, and ``log_rest`` is the
    log probability of taking any other edge from that node.
    """

    def __init__(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        vocabulary: Vocabulary,
        alpha: float,
    ):
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~vocabulary.joins_pair[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        word_nodes, first_bytes, next_nodes, level_offsets = _index_word_suffixes(
            *from_binary_array(words.dictionary)
        )
        self.word_starts = word_offsets[:-1]
        self.word_nodes = word_nodes[words.indices.to_numpy()]

        sources, self.targets, self.lengths, self.pieces = _build_edges(
            first_bytes, next_nodes, vocabulary
        )
        self.first_edges = lengths_to_offsets(
            np.bincount(sources, minlength=len(next_nodes))
        )
        log_weights = alpha * vocabulary.log_probs[self.pieces]
        log_totals = np.zeros(len(next_nodes))
        for start, end in pairwise(level_offsets):
            edges = slice(self.first_edges[start], self.first_edges[end])
            log_weights[edges] += log_totals[self.targets[edges]]
            log_totals[start:end] = np.logaddexp.reduceat(
                log_weights[edges], self.first_edges[start:end] - edges.start
            )
        self.log_prob = log_weights - log_totals[sources]

        self.shares = np.exp(self.log_prob)
        is_dominant = self.shares > 0.5
        non_dominant_mass = np.bincount(
            sources, self.shares * ~is_dominant, len(next_nodes)
        )
        with np.errstate(divide="ignore"):
            self.log_rest = np.log(
                np.where(is_dominant, non_dominant_mass[sources], 1 - self.shares)
            )
        # Each node's last edge absorbs any probability mass lost to rounding.
        self.shares[self.first_edges[2:] - 1] = np.inf

    def edges_of(self, node: int) -> range:
        return range(self.first_edges[node], self.first_edges[node + 1])

    def source_of(self, edge: int) -> int:
        return np.searchsorted(self.first_edges, int(edge), "right") - 1

    def sample(self, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sample all word segmentations from one uniform draw per byte; return each piece's start offset and edge."""
        sampled_edges = np.full(len(draws), -1, np.int32)
        positions = self.word_starts
        nodes = self.word_nodes
        while len(nodes):
            edges = self.first_edges.take(nodes)
            residuals = draws.take(positions) - self.shares.take(edges)
            pending = np.flatnonzero(residuals >= 0)
            residuals = residuals.take(pending)
            while len(pending):
                edges[pending] = next_edges = edges.take(pending) + 1
                residuals -= self.shares.take(next_edges)
                still_pending = np.flatnonzero(residuals >= 0)
                pending = pending.take(still_pending)
                residuals = residuals.take(still_pending)
            sampled_edges[positions] = edges
            nodes = self.targets.take(edges)
            active = np.flatnonzero(nodes != END)
            positions = positions.take(active) + self.lengths.take(edges.take(active))
            nodes = nodes.take(active)
        starts = np.flatnonzero(sampled_edges >= 0)
        return starts, sampled_edges.take(starts)


def _index_word_suffixes(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Assign a node id to each distinct word suffix, shortest first.

    Returns each word's node, each node's first byte, the node reached by consuming that byte, and
    the node offsets for each suffix length.
    """
    lengths = np.diff(offsets)
    nodes = np.full(len(lengths), END)
    words = np.arange(len(lengths))
    keys, level_offsets = [np.zeros(1, np.int64)], [1]
    for length in range(1, lengths.max(initial=0) + 1):
        words = words[lengths[words] >= length]
        codes, unique_keys = pd.factorize(
            nodes[words] << 8 | data[offsets[words + 1] - length]
        )
        nodes[words] = level_offsets[-1] + codes
        keys.append(unique_keys)
        level_offsets.append(level_offsets[-1] + len(unique_keys))
    keys = np.concatenate(keys)
    return (
        nodes,
        keys.astype(np.uint8),
        (keys >> 8).astype(np.int32),
        np.array(level_offsets),
    )


def _build_edges(
    first_bytes: np.ndarray, next_nodes: np.ndarray, vocabulary: Vocabulary
) -> list[np.ndarray]:
    """Return the source, target, length and piece id of every edge, sorted by source and then longest first.

    The trie traversal is vectorized across all nodes.
    """
    sources = targets = np.arange(1, len(next_nodes), dtype=np.int32)
    states = np.zeros(len(sources), np.int64)
    needs_fallback = np.arange(len(next_nodes)) != END
    edge_batches = []
    for length in count(1):
        states = vocabulary.steps.get_indexer(states << 8 | first_bytes[targets]) + 1
        targets = next_nodes[targets]
        pieces = vocabulary.piece_at[states]
        matches = np.flatnonzero(pieces != NO_PIECE)
        nodes = sources[matches]
        edge_batches.append(
            (
                nodes,
                targets[matches],
                np.full(len(matches), length, np.int16),
                pieces[matches],
            )
        )
        needs_fallback[nodes[UTF8_CHAR_LENGTHS[first_bytes[nodes]] == length]] = False
        active = np.flatnonzero((states > 0) & (targets != END))
        if not len(active):
            break
        sources = sources[active]
        targets = targets[active]
        states = states[active]
    nodes = np.flatnonzero(needs_fallback).astype(np.int32)
    fallback = (
        nodes,
        next_nodes[nodes],
        np.ones(len(nodes), np.int16),
        vocabulary.byte_ids[first_bytes[nodes]],
    )
    columns = [np.concatenate(column) for column in zip(*edge_batches[::-1], fallback)]
    order = np.argsort(columns[0], kind="stable")
    return [column.take(order) for column in columns]
