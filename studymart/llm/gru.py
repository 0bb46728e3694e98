"""A NumPy GRU over a fixed symbol vocabulary, with a class-factored softmax.

The next-symbol probability is P(class) * P(symbol | class), so a step costs about twice the square root of the
vocabulary size. Sequences are processed in batches. Arrays inside the recurrence have one column per sequence, which
keeps each gate contiguous in memory.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from studymart.llm.arrays import lengths_to_offsets

_STATES_PER_SOFTMAX = 2048
_STATES_PER_OUTPUT = 1 << 15
_MAX_BATCH_SIZE = 512
_MIN_UPDATES = 48
# beta1, beta2 and epsilon of the Adam optimiser (Kingma and Ba, 2015).
_MOMENTUM, _SMOOTHING, _FLOOR = 0.9, 0.99, 1e-5


@dataclass(frozen=True)
class Architecture:
    """Network dimensions. Symbol ids are in descending frequency order, and each class is a contiguous id range."""

    hidden_size: int
    class_starts: np.ndarray
    end_symbol: int

    @classmethod
    def fitted_to(
        cls, frequencies: np.ndarray, end_symbol: int, hidden_size: int, classes: int
    ) -> "Architecture":
        """Bin symbols into classes of equal total sqrt(frequency), so frequent symbols fall in small classes."""
        sqrt_freqs = np.sqrt(frequencies)
        class_starts = np.searchsorted(
            np.cumsum(sqrt_freqs), sqrt_freqs.sum() * np.arange(classes) / classes
        )
        return cls(
            hidden_size,
            np.unique(np.append(class_starts, len(frequencies))),
            end_symbol,
        )

    @property
    def shapes(self) -> list[tuple[int, int]]:
        size = self.hidden_size
        n_symbols = self.class_starts[-1]
        n_classes = len(self.class_starts) - 1
        gate_shapes = [(3 * size, size), (3 * size, size), (3 * size, 1)]
        return [
            (n_symbols, size),
            *gate_shapes,
            (n_classes, size),
            (n_classes, 1),
            (n_symbols, size),
            (n_symbols, 1),
        ]

    @property
    def parameter_count(self) -> int:
        return int(sum(rows * columns for rows, columns in self.shapes))


class Network:
    """A GRU whose weights are named views into one flat parameter vector. Also used as a gradient buffer."""

    def __init__(self, architecture: Architecture, parameters: np.ndarray):
        self.architecture = architecture
        self.parameters = parameters
        parts = np.split(
            parameters,
            np.cumsum([rows * columns for rows, columns in architecture.shapes])[:-1],
        )
        views = [part.reshape(shape) for part, shape in zip(parts, architecture.shapes)]
        self.embedding, self.from_input, self.from_state, self.gate_bias = views[:4]
        self.class_weights, self.class_bias, self.symbol_weights, self.symbol_bias = (
            views[4:]
        )
        self._classes = np.repeat(
            np.arange(len(self.class_bias), dtype=np.uint16),
            np.diff(architecture.class_starts),
        )

    @classmethod
    def initial(
        cls, architecture: Architecture, frequencies: np.ndarray, seed: int
    ) -> "Network":
        """Create a network with random GRU weights and an output layer that predicts the unigram distribution."""
        network = cls(architecture, np.zeros(architecture.parameter_count, np.float32))
        size = architecture.hidden_size
        rng = np.random.default_rng(seed)
        for weights in (network.embedding, network.from_input, network.from_state):
            weights[:] = rng.normal(0, size**-0.5, weights.shape)
        # Update gates initially retain half to nearly all of the state, to capture both short- and long-range context.
        network.gate_bias[size : 2 * size, 0] = np.linspace(0, 3, size)
        network.symbol_bias[:, 0] = np.log(frequencies / frequencies.sum())
        network.class_bias[:, 0] = np.log(
            np.bincount(network._classes, frequencies) / frequencies.sum()
        )
        return network

    def log_likelihoods(
        self, symbols: np.ndarray, offsets: np.ndarray, window: int
    ) -> np.ndarray:
        """Return the natural log probability of each sequence, carrying its hidden state across windows."""
        totals, buffer = np.zeros(len(offsets) - 1), []
        for *chunk, is_last in self._states(symbols, offsets, window):
            buffer.append(chunk)
            if (
                is_last
                or sum(len(indices) for indices, _ in buffer) >= _STATES_PER_OUTPUT
                or len(buffer) >= window
            ):
                indices, states = map(np.concatenate, zip(*buffer))
                sequence_ids = np.searchsorted(offsets, indices, side="right") - 1
                totals += np.bincount(
                    sequence_ids, self._output(states, symbols[indices])[0], len(totals)
                )
                buffer = []
        return totals

    def _states(
        self, symbols: np.ndarray, offsets: np.ndarray, window: int
    ) -> Iterator[tuple]:
        """For each window, yield indices into ``symbols``, the states that predict them, and a last-window flag."""
        inputs = np.append(self.architecture.end_symbol, symbols[:-1])
        starts, ends = offsets[:-1], offsets[1:]
        state = np.zeros(
            (self.architecture.hidden_size, len(starts)), self.parameters.dtype
        )
        while len(starts):
            indices = starts + np.arange(window)[:, None]
            states = self._forward(inputs.take(indices, mode="clip"), state)
            in_bounds = indices < ends
            active = starts + window < ends
            yield indices[in_bounds], states.transpose(0, 2, 1)[
                in_bounds
            ], not active.any()
            starts = starts[active] + window
            ends = ends[active]
            state = states[-1][:, active]

    def train(self, symbols: np.ndarray, window: int, learning_rate: float) -> None:
        """Train for one epoch on concatenated sequences, using truncated backpropagation and learning rate decay.

        The stream is split into a batch of equal-length segments. Hidden states carry across windows; gradients do not.
        """
        batch_size = int(
            np.clip(len(symbols) // (window * _MIN_UPDATES), 1, _MAX_BATCH_SIZE)
        )
        seq_len = -(-len(symbols) // batch_size)
        # Pad the last segment by wrapping around to the start of the stream.
        targets = np.resize(symbols, batch_size * seq_len)
        inputs = np.append(self.architecture.end_symbol, targets[:-1])
        inputs, targets = (
            np.ascontiguousarray(stream.reshape(batch_size, seq_len).T)
            for stream in (inputs, targets)
        )

        gradient = Network(self.architecture, np.zeros_like(self.parameters))
        first_moment = np.zeros_like(self.parameters)
        second_moment = np.zeros_like(self.parameters)
        state = np.zeros(
            (self.architecture.hidden_size, batch_size), self.parameters.dtype
        )
        for step, start in enumerate(range(0, seq_len, window), start=1):
            state = self.backpropagate(
                inputs[start : start + window],
                targets[start : start + window],
                state,
                gradient,
            )
            first_moment += (1 - _MOMENTUM) * (gradient.parameters - first_moment)
            second_moment += (1 - _SMOOTHING) * (gradient.parameters**2 - second_moment)
            step_size = learning_rate * (1 - start / seq_len) / (1 - _MOMENTUM**step)
            self.parameters -= (
                step_size
                * first_moment
                / np.sqrt(second_moment / (1 - _SMOOTHING**step) + _FLOOR**2)
            )

    def backpropagate(
        self,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray,
        gradient: "Network",
    ) -> np.ndarray:
        """Write the gradient of one window's mean loss to ``gradient`` and return the final hidden state."""
        size = self.architecture.hidden_size
        gradient.parameters[:] = 0
        tape = []
        states = self._forward(inputs, state, tape)
        _, d_states = self._output(
            states.transpose(0, 2, 1).reshape(-1, size), targets.ravel(), gradient
        )
        d_states = d_states.reshape(*inputs.shape, size).transpose(0, 2, 1)

        d_carry = np.zeros_like(state)
        d_inputs = np.empty((size, *inputs.shape), states.dtype)
        d_gates = np.empty((3 * size, inputs.shape[1]), states.dtype)
        for step in reversed(range(len(inputs))):
            embedded, state_mask, prev_state, gates, recurrent_term, candidate = tape[
                step
            ]
            d_state = d_states[step] + d_carry
            d_prev_direct = d_state * gates[size:]
            d_gates[2 * size :] = (d_state - d_prev_direct) * (
                1 - candidate * candidate
            )
            d_gates[:size] = d_gates[2 * size :] * recurrent_term
            d_gates[size : 2 * size] = d_state * (prev_state - candidate)
            d_gates[: 2 * size] *= gates * (1 - gates)
            gradient.from_input += d_gates @ embedded
            gradient.gate_bias += d_gates.sum(axis=1, keepdims=True)
            d_inputs[:, step] = self.from_input.T @ d_gates
            d_gates[2 * size :] *= gates[:size]
            gradient.from_state += d_gates @ prev_state.T
            d_carry = (d_prev_direct + self.from_state.T @ d_gates) * state_mask

        for unit in range(size):
            gradient.embedding[:, unit] = np.bincount(
                inputs.ravel(), d_inputs[unit].ravel(), len(self.embedding)
            )
        gradient.parameters /= inputs.size
        return states[-1]

    def _forward(
        self, inputs: np.ndarray, state: np.ndarray, tape: list | None = None
    ) -> np.ndarray:
        """Return the hidden state after each step. The end symbol resets its sequence's state.

        If ``tape`` is given, the activations needed for backpropagation are appended to it.
        """
        size = self.architecture.hidden_size
        states = np.empty((len(inputs), *state.shape), state.dtype)
        state_masks = (inputs != self.architecture.end_symbol).astype(state.dtype)
        for embedded, state_mask, state_out in zip(
            self.embedding.take(inputs, axis=0), state_masks, states
        ):
            prev_state = state * state_mask
            input_proj = self.from_input @ embedded.T
            state_proj = self.from_state @ prev_state
            input_proj += self.gate_bias
            gates = input_proj[: 2 * size]
            candidate = input_proj[2 * size :]
            recurrent_term = state_proj[2 * size :]
            gates += state_proj[: 2 * size]
            _sigmoid_in_place(gates)
            candidate += gates[:size] * recurrent_term
            np.tanh(candidate, out=candidate)
            state = np.add(
                candidate, gates[size:] * (prev_state - candidate), out=state_out
            )
            if tape is not None:
                tape.append(
                    (embedded, state_mask, prev_state, gates, recurrent_term, candidate)
                )
        return states

    def _output(
        self, states: np.ndarray, targets: np.ndarray, gradient: "Network | None" = None
    ) -> tuple:
        """Return each target's log probability and each hidden state's gradient (``None`` without ``gradient``).

        If ``gradient`` is given, the output layer's gradients are accumulated into it.
        """
        classes = self._classes[targets]
        order = np.argsort(classes, kind="stable")
        class_offsets = lengths_to_offsets(np.bincount(classes))
        states, classes, targets = (
            states.take(order, axis=0),
            classes[order],
            targets[order],
        )
        log_probs = np.zeros(len(states), states.dtype)
        d_states = np.zeros_like(states) if gradient else None

        def apply_softmax(
            layer: str, units: slice, rows: slice, labels: np.ndarray
        ) -> None:
            weights = getattr(self, f"{layer}_weights")[units]
            scores = weights @ states[rows].T
            scores += getattr(self, f"{layer}_bias")[units]
            scores -= scores.max(axis=0)
            label_indices = labels.astype(np.int64) * len(labels) + np.arange(
                len(labels)
            )
            log_probs[rows] += scores.take(label_indices)
            exp_sums = np.exp(scores, out=scores).sum(axis=0)
            log_probs[rows] -= np.log(exp_sums)
            if gradient:
                scores *= 1 / exp_sums
                scores.ravel()[label_indices] -= 1
                d_states[rows] += scores.T @ weights
                getattr(gradient, f"{layer}_weights")[units] += scores @ states[rows]
                getattr(gradient, f"{layer}_bias")[units] += scores.sum(
                    axis=1, keepdims=True
                )

        for start in range(0, len(states), _STATES_PER_SOFTMAX):
            rows = slice(start, start + _STATES_PER_SOFTMAX)
            apply_softmax("class", slice(None), rows, classes[rows])
        for class_id in np.flatnonzero(np.diff(class_offsets)):
            rows = slice(*class_offsets[class_id : class_id + 2])
            units = slice(*self.architecture.class_starts[class_id : class_id + 2])
            if units.stop - units.start > 1:
                apply_softmax("symbol", units, rows, targets[rows] - units.start)

        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return log_probs[inverse_order], (
            d_states.take(inverse_order, axis=0) if gradient else None
        )


def _sigmoid_in_place(values: np.ndarray) -> None:
    """Apply the sigmoid in place, using tanh to avoid overflow."""
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5
