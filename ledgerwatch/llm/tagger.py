"""A character-level BiLSTM-CRF sequence tagger implemented in NumPy (Lample et al., 2016).

Tags use the BIO scheme: 0 is outside, and entity type k has begin tag 2k + 1 and inside tag 2k + 2.
Arrays have shape [time, feature, window], so each time step reads contiguous rows of all windows.

The activations are the piecewise linear hard sigmoid and hard tanh. They are as accurate as the
smooth versions, which dominate the runtime on CPUs without wide SIMD units.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from ledgerwatch.llm.arrays import RaggedArray, lengths_to_offsets, concat_ranges

# Characters are encoded as their UTF-8 lead byte: exact for ASCII, otherwise the script's range.
ALPHABET_SIZE = 256
PADDING_CODE = ord("\n")

WINDOW_SIZE = 320
WINDOW_MARGIN = 32

# Small enough for BLAS to multiply each step's matrices without copying, which halves the time.
_WINDOW_BATCH_SIZE = 416
_ROUNDING_TOLERANCE = 1e-3
_SIGMOID_SLOPE = 0.2


def encode_characters(texts: RaggedArray) -> RaggedArray:
    """Encode UTF-8 texts as one code in `range(ALPHABET_SIZE)` per code point."""
    is_lead_byte = texts.values & 0xC0 != 0x80
    continuation_counts = np.searchsorted(np.flatnonzero(~is_lead_byte), texts.bounds)
    return RaggedArray(texts.values[is_lead_byte], texts.bounds - continuation_counts)


def find_uncertain_positions(
    gains: Sequence[np.ndarray], exit_score: float
) -> np.ndarray:
    """Return the positions in any interval whose total gain plus `exit_score` is non-negative.

    The gains are chunked, and an interval may cross any number of chunks. Each chunk only needs the
    maximum suffix sum of the gains before it and the maximum prefix sum of the gains after it.
    """
    max_prefix_sums = [0.0]
    for chunk in gains[:0:-1]:
        cumulative = np.cumsum(chunk, dtype=float)
        max_prefix_sums.append(
            max(0.0, cumulative.max(), cumulative[-1] + max_prefix_sums[-1])
        )
    positions, offset, max_suffix_sum = [], 0, 0.0
    for chunk, max_prefix_sum in zip(gains, reversed(max_prefix_sums)):
        cumulative = np.cumsum(chunk, dtype=float)
        left_min = np.minimum.accumulate(np.append(-max_suffix_sum, cumulative[:-1]))
        max_suffix_sum = max(0.0, cumulative[-1] - left_min[-1])
        cumulative[-1] += max_prefix_sum
        right_max = np.maximum.accumulate(cumulative[::-1])[::-1]
        positions.append(
            offset
            + np.flatnonzero(right_max + (exit_score + _ROUNDING_TOLERANCE) >= left_min)
        )
        offset += len(chunk)
    return np.concatenate(positions)


@dataclass(frozen=True)
class Tagger:
    """BiLSTM-CRF model weights. `gates` and `output` have one matrix per direction, forward first.

    Each direction's gates (input, output, candidate) take the hidden state, the character embedding
    and a constant 1 for the bias. The input and forget gates are coupled (Greff et al., 2017), so
    the cell state stays in [-1, 1]. `transitions[a, b]` is the score of tag b following tag a.
    """

    kinds: Sequence[str]
    embedding: np.ndarray
    gates: np.ndarray
    output: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(
        cls,
        kinds: Sequence[str],
        hidden_size: int,
        embedding_dim: int,
        rng: np.random.Generator,
    ) -> "Tagger":
        """Initialize random weights. Characters of one class (e.g. digits) get equal embeddings."""
        n_tags = 2 * len(kinds) + 1
        input_size = hidden_size + embedding_dim + 1
        codes = np.arange(ALPHABET_SIZE)
        is_letter = np.array([chr(code).isalpha() for code in codes]) | (codes >= 0x80)
        is_digit = (codes >= ord("0")) & (codes <= ord("9"))
        class_codes = np.select(
            [is_letter, is_digit, codes < 0x20], [ord("a"), ord("0"), 0x20], codes
        )
        gates = rng.normal(0, input_size**-0.5, (2, 3 * hidden_size, input_size))
        gates[:, :hidden_size, -1] = -1.0
        weights = (
            rng.normal(0, 1, (embedding_dim, ALPHABET_SIZE))[:, class_codes],
            gates,
            rng.normal(0, 0.1, (2, n_tags, hidden_size)),
            np.zeros((n_tags, n_tags)),
        )
        return cls(
            tuple(kinds),
            *(np.ascontiguousarray(param, np.float32) for param in weights)
        )

    def weights(self) -> list[np.ndarray]:
        """Return the trainable parameters."""
        return [self.embedding, self.gates, self.output, self.transitions]

    def emissions(
        self, codes: np.ndarray, margin: int = 0, cache: list | None = None
    ) -> np.ndarray:
        """Compute per-tag emission scores for encoded windows, excluding `margin` at both ends.

        If `cache` is given, each step's activations are appended to it for backpropagation.
        """
        seq_len, n_windows = codes.shape
        n_tags, hidden_size = self.output.shape[1:]
        scores = np.zeros((seq_len - 2 * margin, n_tags, n_windows), self.output.dtype)
        for direction in range(2):
            # Fold the hard sigmoid's slope and offset into the weights so the loop only has to clip.
            weights = self.gates[direction].copy()
            weights[: 2 * hidden_size] *= _SIGMOID_SLOPE
            weights[: 2 * hidden_size, -1] += 0.5
            inputs = np.ones((weights.shape[1], n_windows), weights.dtype)
            gates = np.empty((3 * hidden_size, n_windows), weights.dtype)
            state = inputs[:hidden_size]
            cell = np.zeros_like(inputs[:hidden_size])
            input_gate, output_gate, candidate = np.split(gates, 3)
            sigmoid_gates = gates[: 2 * hidden_size]
            delta = np.empty_like(cell)
            state[:] = 0
            for step in range(seq_len - margin):
                t = seq_len - 1 - step if direction else step
                self.embedding.take(
                    codes[t], axis=1, out=inputs[hidden_size:-1], mode="clip"
                )
                np.matmul(weights, inputs, out=gates)
                sigmoid_gates.clip(0.0, 1.0, out=sigmoid_gates)
                candidate.clip(-1.0, 1.0, out=candidate)
                if cache is not None:
                    cache.append((inputs.copy(), gates.copy(), cell.copy()))
                cell += np.multiply(
                    input_gate, np.subtract(candidate, cell, out=delta), out=delta
                )
                np.multiply(output_gate, cell, out=state)
                if step >= margin:
                    scores[t - margin] += self.output[direction] @ state
        return scores

    def gradients(
        self, codes: np.ndarray, tags: np.ndarray
    ) -> tuple[float, list[np.ndarray]]:
        """Return the negative log-likelihood of `tags` and its gradients for a batch of windows."""
        cache = []
        seq_len = len(codes)
        hidden_size = self.output.shape[2]
        loss, grad_scores, grad_transitions = self._crf_gradients(
            self.emissions(codes, 0, cache), tags
        )
        grad_gates = np.zeros_like(self.gates)
        grad_output = np.zeros_like(self.output)
        grad_embedded = np.zeros(
            (seq_len, len(self.embedding), codes.shape[1]), self.gates.dtype
        )
        for direction in (1, 0):
            grad_state = grad_cell = 0.0
            for step in reversed(range(seq_len)):
                t = seq_len - 1 - step if direction else step
                inputs, gates, prev_cell = cache.pop()
                input_gate, output_gate, candidate = gates.reshape(3, hidden_size, -1)
                cell = prev_cell + input_gate * (candidate - prev_cell)
                grad_output[direction] += grad_scores[t] @ (output_gate * cell).T
                grad_state = grad_state + self.output[direction].T @ grad_scores[t]
                grad_cell = grad_cell + grad_state * output_gate
                grad_preactivation = np.concatenate(
                    [
                        grad_cell * (candidate - prev_cell),
                        grad_state * cell,
                        grad_cell * input_gate,
                    ]
                )
                grad_preactivation[: 2 * hidden_size] *= (
                    np.abs(gates[: 2 * hidden_size] - 0.5) < 0.5
                )
                grad_preactivation[: 2 * hidden_size] *= _SIGMOID_SLOPE
                grad_preactivation[2 * hidden_size :] *= np.abs(candidate) < 1
                grad_gates[direction] += grad_preactivation @ inputs.T
                grad_inputs = self.gates[direction].T @ grad_preactivation
                grad_state = grad_inputs[:hidden_size]
                grad_cell = grad_cell * (1 - input_gate)
                grad_embedded[t] += grad_inputs[hidden_size:-1]
        rows = grad_embedded.transpose(1, 0, 2).reshape(len(self.embedding), -1)
        grad_embedding = np.array(
            [np.bincount(codes.ravel(), row, ALPHABET_SIZE) for row in rows]
        )
        return loss, [grad_embedding, grad_gates, grad_output, grad_transitions]

    def _crf_gradients(
        self, scores: np.ndarray, tags: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Compute the CRF loss and gradients (expected minus gold counts) by scaled forward-backward."""
        max_scores = scores.max(axis=1, keepdims=True)
        exp_scores = np.exp(scores - max_scores, dtype=float)
        exp_transitions = np.exp(self.transitions, dtype=float)
        forward = np.empty_like(exp_scores)
        scales = np.empty_like(exp_scores[:, :1])
        for t in range(len(scores)):
            unnormalized = exp_scores[t] * (
                exp_transitions.T @ forward[t - 1] if t else 1
            )
            scales[t] = unnormalized.sum(axis=0)
            forward[t] = unnormalized / scales[t]
        backward = np.ones_like(exp_scores)
        exp_scores = exp_scores / scales
        for t in reversed(range(1, len(scores))):
            backward[t - 1] = exp_transitions @ (exp_scores[t] * backward[t])

        gold_mask = tags[:, None, :] == np.arange(len(exp_transitions))[:, None]
        gold_counts = np.bincount(
            (tags[:-1] * len(exp_transitions) + tags[1:]).ravel(),
            None,
            exp_transitions.size,
        )
        gold_counts = gold_counts.reshape(exp_transitions.shape)
        expected_counts = exp_transitions * np.tensordot(
            forward[:-1], (exp_scores * backward)[1:], ([0, 2], [0, 2])
        )
        gold_score = scores[gold_mask].sum() + (gold_counts * self.transitions).sum()
        loss = np.log(scales).sum() + max_scores.sum() - gold_score
        return (
            float(loss),
            (forward * backward - gold_mask).astype(scores.dtype),
            expected_counts - gold_counts,
        )

    def best_paths(self, scores: np.ndarray, runs: RaggedArray) -> np.ndarray:
        """Viterbi-decode each run of rows in `scores`, assuming the outside tag on both sides."""
        order = np.argsort(-runs.lengths(), kind="stable")
        starts = runs.bounds[:-1][order]
        lengths = runs.lengths()[order]
        active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        best_scores = scores[starts] + self.transitions[0].astype(float)
        backpointers = np.zeros(scores.shape, np.uint8)
        for t, n_active in enumerate(active_counts[1:], 1):
            path_scores = best_scores[:n_active, :, None] + self.transitions
            backpointers[starts[:n_active] + t] = path_scores.argmax(axis=1)
            best_scores[:n_active] = (
                path_scores.max(axis=1) + scores[starts[:n_active] + t]
            )
        tags = np.zeros(len(scores), np.uint8)
        current_tags = (best_scores + self.transitions[:, 0]).argmax(1)
        for t, n_active in reversed(list(enumerate(active_counts))):
            rows = starts[:n_active] + t
            tags[rows] = current_tags[:n_active]
            current_tags[:n_active] = backpointers[rows, current_tags[:n_active]]
        return tags

    def tag(
        self, texts: RaggedArray, window: int = WINDOW_SIZE, margin: int = WINDOW_MARGIN
    ) -> np.ndarray:
        """Predict a tag for every character of the encoded texts.

        Texts are concatenated with `margin` padding between them and scored in overlapping windows.
        Each character is scored by the window that gives it a full margin of context on both sides.
        The best path is then decoded over each whole text, so spans may cross window boundaries.

        That path has the outside tag wherever no span could improve its score, which is nearly
        everywhere, so Viterbi only needs to run on the remaining intervals.
        """
        stride = window - 2 * margin
        # Start each text in a new window so its tags do not depend on the adjacent texts.
        window_counts = -(-texts.lengths() // stride)
        stream_offsets = lengths_to_offsets(window_counts * stride + margin)
        stream = np.full(stream_offsets[-1] + window, PADDING_CODE, np.uint8)
        for offset, text in zip(stream_offsets.tolist(), texts):
            stream[margin + offset : margin + offset + len(text)] = text
        starts = (
            np.repeat(stream_offsets[:-1], window_counts)
            + concat_ranges(0, window_counts) * stride
        )
        windows = np.lib.stride_tricks.sliding_window_view(stream, window)

        def score_windows(window_ids: np.ndarray) -> Iterator[np.ndarray]:
            for batch_start in range(0, len(window_ids), _WINDOW_BATCH_SIZE):
                codes = windows[
                    starts[window_ids[batch_start : batch_start + _WINDOW_BATCH_SIZE]]
                ]
                yield self.emissions(codes.T.astype(np.intp, order="C"), margin)

        tags = np.zeros(len(texts.values), np.uint8)
        if not len(tags):
            return tags
        # `candidates` and `text_offsets` index into the concatenated windows, excluding margins.
        gains = [
            self._gains(scores).T.ravel()
            for scores in score_windows(np.arange(len(starts)))
        ]
        exit_score = (self.transitions[1:, 0] - self.transitions[0, 0]).max()
        candidates = find_uncertain_positions(gains, exit_score)
        text_offsets = lengths_to_offsets(window_counts) * stride
        rows = np.searchsorted(text_offsets, candidates, "right") - 1
        positions = texts.bounds[rows] + candidates - text_offsets[rows]
        in_text = positions < texts.bounds[rows + 1]
        candidates = candidates[in_text]
        positions = positions[in_text]
        if not len(candidates):
            return tags

        window_ids, inverse = np.unique(candidates // stride, return_inverse=True)
        split_points = np.searchsorted(
            inverse, np.arange(_WINDOW_BATCH_SIZE, len(window_ids), _WINDOW_BATCH_SIZE)
        )
        batch_indices = np.split(
            np.array([candidates % stride, inverse % _WINDOW_BATCH_SIZE]),
            split_points,
            axis=1,
        )
        scores = np.concatenate(
            [
                batch[t, :, w]
                for batch, (t, w) in zip(score_windows(window_ids), batch_indices)
            ]
        )
        is_run_start = (np.diff(positions, prepend=-2) > 1) | np.isin(
            positions, texts.bounds
        )
        runs = RaggedArray(
            positions, np.append(np.flatnonzero(is_run_start), len(positions))
        )
        tags[positions] = self.best_paths(scores, runs)
        return tags

    def _gains(self, scores: np.ndarray) -> np.ndarray:
        """Return an upper bound on the path score gained by including each character in a span."""
        entry_scores = self.transitions.max(axis=0) - self.transitions[0, 0]
        best_scores = scores[:, 1] + entry_scores[1]
        for tag in range(2, len(entry_scores)):
            np.maximum(best_scores, scores[:, tag] + entry_scores[tag], out=best_scores)
        return best_scores - scores[:, 0]

    def spans(self, texts: RaggedArray) -> list[tuple[int, str, int, int]]:
        """Return (row, kind, start, end) for each span predicted in the encoded texts."""
        tags = self.tag(texts)
        positions = np.flatnonzero(tags)
        kinds = (tags[positions] - 1) // 2
        rows = np.searchsorted(texts.bounds, positions, "right") - 1
        is_span_start = (tags[positions] % 2 == 1) | (
            np.diff(positions, prepend=-2) > 1
        )
        is_span_start |= (kinds != np.roll(kinds, 1)) | (rows != np.roll(rows, 1))
        offsets = positions - texts.bounds[rows]
        columns = (
            rows[is_span_start],
            kinds[is_span_start],
            offsets[is_span_start],
            offsets[np.roll(is_span_start, -1)] + 1,
        )
        return [
            (row, self.kinds[kind], start, end)
            for row, kind, start, end in zip(*(column.tolist() for column in columns))
        ]


def train(
    kinds: Sequence[str],
    codes: np.ndarray,
    tags: np.ndarray,
    steps: int = 800,
    batch: int = 64,
    hidden_size: int = 20,
    embedding_dim: int = 8,
    learning_rate: float = 0.03,
    seed: int = 0,
) -> Tagger:
    """Train a tagger on windows of `codes` and their `tags` using Adam with learning rate decay."""
    rng = np.random.default_rng(seed)
    tagger = Tagger.untrained(kinds, hidden_size, embedding_dim, rng)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in tagger.weights()] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_indices = rng.integers(codes.shape[1], size=batch)
        _, gradients = tagger.gradients(codes[:, batch_indices], tags[:, batch_indices])
        grad_norm = np.sqrt(sum((gradient**2).sum() for gradient in gradients))
        step_size = learning_rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for param, gradient, m, v in zip(
            tagger.weights(), gradients, first_moments, second_moments
        ):
            clipped = gradient / max(grad_norm / 5, batch)
            m += 0.1 * (clipped - m)
            v += 0.01 * (clipped**2 - v)
            param -= (
                step_size * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
            )
    return tagger
