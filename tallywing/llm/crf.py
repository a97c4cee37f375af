"""Forward-backward for a linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

Sequences are concatenated into one chain, separated by positions constrained to an extra *boundary* state (the last
state index). Its transitions therefore act as the start and stop weights. Arrays have shape (states, positions).
"""

import numpy as np

from tallywing.llm.arrays import offsets_to_segment_ids

_LANE_LENGTH = 128


def _forward_messages(potentials: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the state distribution at each position, given the preceding positions.

    The chain is split into fixed-length lanes that are processed in parallel from a uniform initial message. Each
    lane is then rerun from its predecessor's final message until the messages converge. The influence of the initial
    message decays quickly, so one very long text takes no more steps than many short ones.
    """
    num_states = len(potentials)
    lanes = np.ascontiguousarray(
        potentials.reshape(num_states, -1, _LANE_LENGTH).transpose(2, 0, 1)
    )
    messages = np.zeros_like(lanes)
    current = np.full_like(lanes[0], 1 / num_states)
    while True:
        for step, lane_potentials in enumerate(lanes):
            if (np.abs(current - messages[step]) <= 1e-5 * current).all():
                return messages.transpose(1, 2, 0).reshape(num_states, -1)
            messages[step] = current
            current = transitions.T @ (current * lane_potentials)
            current /= current.sum(axis=0)
        current = np.column_stack([messages[0, :, 0], current[:, :-1]])


class ChainPosterior:
    """The posterior over label sequences, given the emission `scores` of each label at each element."""

    def __init__(
        self, scores: np.ndarray, bounds: np.ndarray, transition_scores: np.ndarray
    ):
        self._places = np.arange(bounds[-1]) + offsets_to_segment_ids(bounds) + 1
        self._end = bounds[-1] + len(bounds)
        self._transitions = np.exp(transition_scores, dtype=np.float32)
        potentials = np.zeros(
            (len(scores) + 1, -(-self._end // _LANE_LENGTH) * _LANE_LENGTH), np.float32
        )
        potentials[-1] = 1
        potentials[-1, self._places] = 0
        for row, values in zip(potentials, np.exp(scores - scores.max(axis=0))):
            row[self._places] = values
        self._potentials = potentials
        self._forward = _forward_messages(potentials, self._transitions) * potentials
        self._backward = _forward_messages(potentials[:, ::-1], self._transitions.T)[
            :, ::-1
        ]

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label at each element."""
        joint = (self._forward[:-1] * self._backward[:-1]).take(self._places, axis=1)
        return joint / joint.sum(axis=0)

    def transition_gradient(self, labels: np.ndarray) -> np.ndarray:
        """Return the log-likelihood gradient for the transition scores: counts in `labels` minus expected counts."""
        forward = self._forward[:, : self._end - 1]
        backward = (self._potentials * self._backward)[:, 1 : self._end]
        normalizers = (forward * (self._transitions @ backward)).sum(axis=0)
        gradient = -self._transitions * ((forward / normalizers) @ backward.T)
        state_path = np.full(self._end, len(gradient) - 1)
        state_path[self._places] = labels
        np.add.at(gradient, (state_path[:-1], state_path[1:]), 1)
        return gradient
