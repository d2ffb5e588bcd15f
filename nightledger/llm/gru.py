"""A gated recurrent network with a class-factored softmax, for one task's share of the work.

The network predicts *units*, numbered from 0. Unit ``u`` is member ``u % class_size`` of class
``u // class_size``, and its probability is that of the class times that of the member. Sequences
run side by side in *lanes*. Arrays are laid out as (step, feature, lane), so that each gate is
contiguous.
"""

import heapq
from dataclasses import dataclass
from math import log, prod
from typing import NamedTuple

import numpy as np
from numpy.typing import ArrayLike

from nightledger.llm.arrays import (
    segment_offsets,
    concat_ranges,
    run_lengths,
    segment_sums,
)

MAX_LANES = 256
MIN_LANES = 8

# Lanes are taken away until a stretch of training text gives this many updates.
MIN_UPDATES = 64

# Scoring advances in windows of about this many units.
SCORING_WINDOW_UNITS = 4096

# Adam's two decay rates and its guard against division by zero.
MOMENTUM_DECAY = 0.9
VARIANCE_DECAY = 0.99
EPSILON = 1e-5

# The log-probability with which a unit starts that no token has.
UNUSED_LOGIT = -30.0

# Powers of two up to this one, and their inverses, can be added up in single precision as they are.
SAFE_EXPONENT = 60

CACHE_LINE_BYTES = 64


class Weights(NamedTuple):
    """Views of one flat vector. The last column of each input and output matrix is its bias."""

    embeddings: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    to_class: np.ndarray
    to_member: np.ndarray


class ForwardCache(NamedTuple):
    """What a window's forward pass leaves for its backward pass; ``states`` is its output."""

    embedded: np.ndarray
    before: np.ndarray
    switches: np.ndarray
    recalled: np.ndarray
    proposals: np.ndarray
    states: np.ndarray


@dataclass(frozen=True)
class Network:
    """The shape of the network, and the ``window`` of steps at which gradients are cut off."""

    classes: int = 64
    class_size: int = 64
    embedding: int = 16
    hidden: int = 24
    window: int = 16

    @property
    def n_units(self) -> int:
        """How many units there are. The input of this number starts a sequence."""
        return self.classes * self.class_size

    def shapes(self) -> list[tuple[int, ...]]:
        """The shape of each field of ``Weights``."""
        return [
            (self.n_units + 1, self.embedding),
            (3 * self.hidden, self.embedding + 1),
            (3 * self.hidden, self.hidden),
            (self.classes, self.hidden + 1),
            (self.classes, self.class_size, self.hidden + 1),
        ]

    def views(self, flat: np.ndarray) -> Weights:
        """``flat`` as matrices."""
        parts = np.split(flat, np.cumsum([prod(shape) for shape in self.shapes()])[:-1])
        return Weights(
            *(part.reshape(shape) for part, shape in zip(parts, self.shapes()))
        )

    def initial_weights(self, log_shares: np.ndarray, seed: int) -> np.ndarray:
        """Weights with which the network gives every unit its share, whatever came before."""
        flat = np.zeros(sum(map(prod, self.shapes())), np.float32)
        weights = self.views(flat)
        random = np.random.default_rng(seed)
        weights.embeddings[:] = random.normal(0, 0.3, weights.embeddings.shape)
        for matrix in (weights.from_input[:, :-1], weights.from_state):
            matrix[:] = random.normal(0, matrix.shape[1] ** -0.5, matrix.shape)
        # Update gates from nearly shut to open give the state slow and fast parts from the start.
        weights.from_input[: self.hidden, -1] = np.linspace(-3, 1, self.hidden)
        by_class = log_shares.reshape(self.classes, self.class_size)
        weights.to_class[:, -1] = np.logaddexp.reduce(by_class, axis=1)
        weights.to_member[:, :, -1] = by_class - weights.to_class[:, -1:]
        return flat

    def inputs_for(self, units: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """What precedes each unit of consecutive sequences of these sizes."""
        inputs = np.roll(units, 1)
        inputs[segment_offsets(sizes)[:-1]] = self.n_units
        return inputs

    def log_likelihoods(
        self, flat: np.ndarray, units: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """The natural log-probability of each whole sequence, none of which may be empty.

        A sequence stays in one lane, and the state is carried from window to window, so every unit
        is predicted from all that precedes it in its sequence.
        """
        weights = self.views(flat)
        n_lanes = int(np.clip(len(units) // sizes.max(), 1, MAX_LANES))
        n_lanes -= n_lanes % min(n_lanes, CACHE_LINE_BYTES // flat.itemsize)
        lanes, first_steps = _assign_lanes(sizes, n_lanes)
        places = concat_ranges(first_steps, sizes) * n_lanes + lanes.repeat(sizes)
        inputs, targets = np.zeros(
            (2, (first_steps + sizes).max(), n_lanes), units.dtype
        )
        inputs.ravel()[places], targets.ravel()[places] = (
            self.inputs_for(units, sizes),
            units,
        )

        found = np.empty(targets.shape, flat.dtype)
        state = np.zeros((self.hidden, n_lanes), flat.dtype)
        steps = max(SCORING_WINDOW_UNITS // n_lanes, 1)
        for start in range(0, len(targets), steps):
            window = slice(start, start + steps)
            states = run_forward(weights, inputs[window], state).states
            found[window] = predict(weights, states, targets[window])[0]
            state = states[-1]
        return segment_sums(found.take(places), sizes)


class Trainer:
    """Improves a copy of some weights by truncated backpropagation through time, with Adam."""

    def __init__(
        self, network: Network, flat: np.ndarray, learning_rate: float
    ) -> None:
        self.network = network
        self.learning_rate = learning_rate
        self.flat, self._gradient, self._momentum, self._variance = (
            _aligned_array(flat.shape, flat.dtype, content)
            for content in (flat, 0, 0, 0)
        )
        self._updates = 0

    def learn(self, units: np.ndarray, sizes: np.ndarray) -> None:
        """Go once through consecutive sequences of these sizes, cut into lanes of equal length."""
        network = self.network
        weights = network.views(self.flat)
        gradient = network.views(self._gradient)
        n_lanes = int(
            np.clip(len(units) // (network.window * MIN_UPDATES), MIN_LANES, MAX_LANES)
        )
        # The last lane is filled up from the beginning of the text.
        shape = n_lanes, -(-len(units) // n_lanes)
        inputs, targets = (
            np.resize(x, shape).T for x in (network.inputs_for(units, sizes), units)
        )
        state = np.zeros((network.hidden, n_lanes), self.flat.dtype)
        for start in range(0, len(targets), network.window):
            window = slice(start, start + network.window)
            trace = run_forward(weights, inputs[window], state)
            _, state_errors = predict(weights, trace.states, targets[window], gradient)
            run_backward(weights, inputs[window], trace, state_errors, gradient)
            self._update(targets[window].size)
            state = trace.states[-1]

    def _update(self, n_units: int) -> None:
        self._updates += 1
        gradient = self._gradient
        momentum = self._momentum
        variance = self._variance
        gradient /= n_units
        momentum *= MOMENTUM_DECAY
        momentum += gradient
        variance *= VARIANCE_DECAY
        variance += np.square(gradient, out=gradient)
        to_mean = (1 - MOMENTUM_DECAY) / (1 - MOMENTUM_DECAY**self._updates)
        to_deviation = (
            (1 - VARIANCE_DECAY) / (1 - VARIANCE_DECAY**self._updates)
        ) ** 0.5
        # The gradient of fewer units is noisier, so it is followed less far.
        rate = (
            self.learning_rate * (n_units / (MAX_LANES * self.network.window)) ** 0.25
        )
        step = np.sqrt(variance, out=gradient)
        step += EPSILON / to_deviation
        np.divide(momentum, step, out=step)
        step *= rate * to_mean / to_deviation
        self.flat -= step


def run_forward(
    weights: Weights, inputs: np.ndarray, state: np.ndarray
) -> ForwardCache:
    """Advance ``state`` through ``inputs`` (steps by lanes). The start of a sequence clears it."""
    (steps, n_lanes), hidden, kind = inputs.shape, len(state), state.dtype
    # The logistic function of x is (1 + tanh(x / 2)) / 2.
    to_switches = np.hstack([weights.from_state, weights.from_input])[: 2 * hidden] / 2
    to_recalled = weights.from_state[2 * hidden :]
    half = np.array(0.5, kind)
    seen = _aligned_array((steps, to_switches.shape[1], n_lanes), kind)
    before = seen[:, :hidden]
    embedded = seen[:, hidden:]
    embedded[:, :-1] = weights.embeddings.take(inputs, axis=0).transpose(0, 2, 1)
    embedded[:, -1] = 1
    continuing = _continuation_mask(weights, inputs)
    switches = _aligned_array((steps, 2 * hidden, n_lanes), kind)
    recalled, proposals, states = _aligned_array((3, steps, hidden, n_lanes), kind)
    np.matmul(weights.from_input[2 * hidden :], embedded, out=proposals)
    for step, (opened, echo, proposal) in enumerate(zip(switches, recalled, proposals)):
        earlier = np.multiply(state, continuing[step], out=before[step])
        np.tanh(np.matmul(to_switches, seen[step], out=opened), out=opened)
        opened *= half
        opened += half
        update, reset = opened[:hidden], opened[hidden:]
        np.matmul(to_recalled, earlier, out=echo)
        echo *= reset
        proposal += echo
        state = np.subtract(np.tanh(proposal, out=proposal), earlier, out=states[step])
        state *= update
        state += earlier
    return ForwardCache(embedded, before, switches, recalled, proposals, states)


def run_backward(
    weights: Weights,
    inputs: np.ndarray,
    trace: ForwardCache,
    state_errors: np.ndarray,
    gradient: Weights,
) -> None:
    """Set the recurrent and input parts of ``gradient``, given the loss's slope in each state."""
    (steps, hidden, n_lanes), kind = trace.states.shape, state_errors.dtype
    continuing = _continuation_mask(weights, inputs)
    # In this order, the slopes that reach the input adjoin, and so do those that reach the state.
    slopes = _aligned_array((4 * hidden, n_lanes), kind)
    at_proposal, at_update, at_reset, at_echo = np.split(slopes, 4)
    at_input = slopes[: 3 * hidden]
    at_state = slopes[hidden:]
    to_embedded = np.roll(weights.from_input, hidden, axis=0)[:, :-1].T
    carried, spare = _aligned_array((2, hidden, n_lanes), kind, 0)
    input_errors = _aligned_array((steps, len(to_embedded), n_lanes), kind)
    from_input = np.zeros_like(weights.from_input)
    gradient.from_state[:] = 0
    for step in reversed(range(steps)):
        update, reset = trace.switches[step].reshape(2, hidden, -1)
        carried += state_errors[step]
        carried -= np.multiply(carried, update, out=at_proposal)
        np.subtract(trace.states[step], trace.before[step], out=at_update)
        at_update *= carried
        at_proposal *= np.subtract(
            1, np.square(trace.proposals[step], out=spare), out=spare
        )
        np.subtract(
            at_proposal, np.multiply(at_proposal, reset, out=at_echo), out=at_reset
        )
        at_reset *= trace.recalled[step]
        gradient.from_state[:] += at_state @ trace.before[step].T
        from_input += at_input @ trace.embedded[step].T
        np.matmul(to_embedded, at_input, out=input_errors[step])
        carried += np.matmul(weights.from_state.T, at_state, out=spare)
        carried *= continuing[step]

    gradient.from_input[:] = np.roll(from_input, -hidden, axis=0)
    units = inputs.astype(np.intp).ravel()
    for column, errors in zip(gradient.embeddings.T, input_errors.transpose(1, 0, 2)):
        column[:] = np.bincount(units, errors.ravel(), len(column))


def predict(
    weights: Weights,
    states: np.ndarray,
    targets: np.ndarray,
    gradient: Weights | None = None,
) -> tuple[np.ndarray, np.ndarray | None]:
    """The log-probability of each target, and with ``gradient`` the loss's slope in each state.

    The output parts of ``gradient`` are set as well. Targets are sorted by class, so that only the
    members of a target's own class are ever computed, in one product of adjoining rows per class.
    """
    (steps, hidden, n_lanes), kind = states.shape, states.dtype
    n_classes, class_size, _ = weights.to_member.shape
    classes, members = np.divmod(targets.ravel(), class_size)
    order = classes.argsort(kind="stable")
    places = np.empty_like(order)
    places[order] = np.arange(len(order))
    present, sizes = run_lengths(classes[order])
    edges = segment_offsets(sizes).tolist()
    runs = [*zip(present.tolist(), map(slice, edges, edges[1:]))]

    by_step = _aligned_array((steps, hidden + 1, n_lanes), kind)
    by_step[:, :-1], by_step[:, -1] = states, 1
    unsorted = by_step.transpose(0, 2, 1).reshape(len(order), -1)
    features = unsorted.take(order, axis=0)
    by_class = _aligned_array((steps, n_classes, n_lanes), kind)
    np.matmul(weights.to_class / log(2), by_step, out=by_class)
    found, class_totals = _softmax(by_class, classes.reshape(targets.shape))
    by_member = _aligned_array((len(order), class_size), kind)
    to_member = _aligned_array(
        (n_classes, hidden + 1, class_size), kind, weights.to_member.mT
    )
    to_member /= log(2)
    for number, run in runs:
        np.matmul(features[run], to_member[number], out=by_member[run])
    in_class, member_totals = _softmax(by_member[:, :, None], members[order, None])
    found += in_class.take(places).reshape(targets.shape)
    if gradient is None:
        return found, None

    features /= member_totals
    member_errors = _aligned_array(features.shape, kind)
    gradient.to_member[:] = 0
    for number, run in runs:
        np.matmul(by_member[run].T, features[run], out=gradient.to_member[number])
        np.matmul(by_member[run], weights.to_member[number], out=member_errors[run])
    member_errors /= member_totals
    by_class *= 1 / class_totals[:, None]
    gradient.to_class[:] = (by_class @ unsorted.reshape(steps, n_lanes, -1)).sum(axis=0)
    errors = np.matmul(
        weights.to_class[:, :-1].T, by_class, out=_aligned_array(states.shape, kind)
    )
    errors += member_errors.take(places, axis=0).reshape(steps, n_lanes, -1).mT[:, :-1]
    return found, errors


def _softmax(
    exponents: np.ndarray, chosen: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The log-probability of each choice along the middle axis, and the total of the odds there.

    The odds are two to the ``exponents``, which become the loss's slopes times their total.
    """
    n_outer, n_options, n_inner = exponents.shape
    cells = (np.arange(n_outer)[:, None] * n_options + chosen) * n_inner + np.arange(
        n_inner
    )
    found = exponents.take(cells)
    if exponents.max() > SAFE_EXPONENT or found.min() < -SAFE_EXPONENT:
        exponents -= exponents.max(axis=1, keepdims=True)
        found = exponents.take(cells)
    odds = np.exp2(exponents, out=exponents)
    ones = np.ones(n_options, exponents.dtype)
    totals = ones @ odds if n_inner > 1 else odds[:, :, 0] @ ones[:, None]
    odds.ravel()[cells] -= totals
    return found * log(2) - np.log(totals), totals


def _continuation_mask(weights: Weights, inputs: np.ndarray) -> np.ndarray:
    """0 where a sequence starts, and 1 elsewhere."""
    return (inputs != len(weights.embeddings) - 1).astype(
        weights.embeddings.dtype, order="C"
    )


def _aligned_array(
    shape: tuple, kind: np.dtype, content: ArrayLike | None = None
) -> np.ndarray:
    """A new array that begins on a cache line, so that no vector instruction straddles two."""
    room = np.empty(prod(shape) * kind.itemsize + CACHE_LINE_BYTES, np.uint8)
    array = np.ndarray(shape, kind, room, -room.ctypes.data % CACHE_LINE_BYTES)
    if content is not None:
        array[:] = content
    return array


def _assign_lanes(sizes: np.ndarray, n_lanes: int) -> tuple[np.ndarray, np.ndarray]:
    """The lane and first step of each sequence: longest first, each into the shortest lane."""
    lanes, first_steps = np.empty((2, len(sizes)), np.int64)
    ends = [(0, lane) for lane in range(n_lanes)]
    for sequence in np.argsort(-sizes, kind="stable").tolist():
        end, lane = ends[0]
        lanes[sequence], first_steps[sequence] = lane, end
        heapq.heapreplace(ends, (end + int(sizes[sequence]), lane))
    return lanes, first_steps
