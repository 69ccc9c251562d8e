"""A hashed maximum-entropy model for next-symbol prediction (Goodman, 2001; Mikolov et al., 2011).

Each symbol is factored into a class and a member of that class, so its probability is the product
of a softmax over classes and a softmax over members. Each feature template hashes some preceding
symbols to one row of a weight table; for the member softmax, the hash also includes the class.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from riskframe.llm.words import sizes_to_offsets

FAN_OUT = 32
NUM_SYMBOLS = FAN_OUT * FAN_OUT

# Lags of the context symbols in each template: bigram, trigram and two skip-grams.
CONTEXT_TEMPLATES = ((1,), (1, 2), (2,), (3,))

MIN_BATCH, MAX_BATCH = 1 << 11, 1 << 15

# AdaGrad's initial sum of squared gradients, which prevents large updates for rare features.
_INITIAL_ACCUMULATOR = 8.0

# Weights are clipped to this magnitude so that exponentiating a logit cannot overflow float32.
_MAX_WEIGHT = 12.0

_CUMSUM_BLOCK_SIZE = 64

# The multiplier for 32-bit Fibonacci hashing.
_FIBONACCI_MULTIPLIER = 0x9E3779B1

# The concatenated symbols of a batch of texts, and the length of each text.
Sequences = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class MaxEntropy:
    """Fixed unigram biases plus learned ``weights`` of shape (factor, template, row, outcome)."""

    class_bias: np.ndarray
    member_bias: np.ndarray
    weights: np.ndarray

    @classmethod
    def unigram(cls, frequencies: np.ndarray, row_bits: int) -> "MaxEntropy":
        """Build a model that ignores context and predicts symbols in proportion to frequency."""
        frequencies = np.maximum(frequencies, 1e-9).reshape(FAN_OUT, FAN_OUT)
        class_totals = frequencies.sum(axis=1, keepdims=True)
        return cls(
            np.log(class_totals.T / class_totals.sum()).astype(np.float32),
            np.log(frequencies / class_totals).astype(np.float32),
            np.zeros((2, len(CONTEXT_TEMPLATES), 1 << row_bits, FAN_OUT), np.float32),
        )

    def log_chances(self, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each symbol given the preceding symbols in its text."""
        log_probs = np.zeros(len(symbols))
        for factor in self._factors(symbols, _encode_contexts(symbols, sizes)):
            for chunk, exp_logits, totals in factor.softmax():
                log_probs[chunk] += np.log10(
                    exp_logits[np.arange(len(exp_logits)), factor.seen[chunk]]
                )
                log_probs[chunk] -= np.log10(totals)
        return log_probs

    def descend(self, corpus: Iterable[Sequences], rate: float) -> np.ndarray:
        """Return the weight delta from one epoch of mini-batch AdaGrad with growing batch size."""
        model = MaxEntropy(self.class_bias, self.member_bias, self.weights.copy())
        accumulators = np.full_like(self.weights, _INITIAL_ACCUMULATOR)
        batch_size = MIN_BATCH
        for symbols, sizes in corpus:
            contexts = _encode_contexts(symbols, sizes)
            start = 0
            while start < len(symbols):
                batch = slice(start, start + batch_size)
                for factor, factor_accs in zip(
                    model._factors(symbols[batch], contexts[:, batch]), accumulators
                ):
                    for table, acc, gradient in zip(
                        factor.tables, factor_accs, factor.gradients()
                    ):
                        acc += np.square(gradient)
                        gradient /= np.sqrt(acc)
                        gradient *= rate
                        table -= gradient
                start = batch.stop
                batch_size = min(batch_size + batch_size // 8, MAX_BATCH)
            model.weights.clip(-_MAX_WEIGHT, _MAX_WEIGHT, out=model.weights)
        return model.weights - self.weights

    def _factors(
        self, symbols: np.ndarray, contexts: np.ndarray
    ) -> Iterator["_Factor"]:
        """Yield the class factor, then the member factor conditioned on the class."""
        classes, members = np.divmod(symbols.astype(np.uint32), FAN_OUT)
        hash_shift = 33 - self.weights.shape[2].bit_length()
        rows = contexts * _FIBONACCI_MULTIPLIER >> hash_shift
        yield _Factor(
            self.weights[0], rows, self.class_bias, np.zeros_like(classes), classes
        )
        rows = (contexts * FAN_OUT + classes) * _FIBONACCI_MULTIPLIER >> hash_shift
        yield _Factor(self.weights[1], rows, self.member_bias, classes, members)


class _Factor(NamedTuple):
    """One softmax over a batch: weight tables, bias, their row indices and observed outcomes."""

    tables: np.ndarray
    rows: np.ndarray
    bias: np.ndarray
    bias_rows: np.ndarray
    seen: np.ndarray

    def softmax(self) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield exponentiated logits and their row sums, in chunks that fit the CPU cache."""
        for start in range(0, len(self.seen), MIN_BATCH):
            chunk = slice(start, start + MIN_BATCH)
            logits = self.bias.take(self.bias_rows[chunk], 0)
            for table, rows in zip(self.tables, self.rows):
                logits += table.take(rows[chunk], 0)
            exp_logits = np.exp(logits, out=logits)
            yield chunk, exp_logits, np.einsum("ij->i", exp_logits)

    def gradients(self) -> Iterator[np.ndarray]:
        """Return each table's negative log-likelihood gradient: expected minus observed counts."""
        residuals = np.empty((len(self.seen), FAN_OUT), np.float32)
        for chunk, exp_logits, totals in self.softmax():
            np.einsum("ij,i->ij", exp_logits, 1 / totals, out=residuals[chunk])
        residuals[np.arange(len(residuals)), self.seen] -= 1
        return (sum_by_row(residuals, rows, self.tables.shape[1]) for rows in self.rows)


def sum_by_row(values: np.ndarray, rows: np.ndarray, num_rows: int) -> np.ndarray:
    """Sum the vectors in ``values`` by row index, using differences of cumulative sums.

    The cumulative sums are computed for many blocks at once, so each step is a vectorized addition.
    """
    num_blocks = len(rows) // _CUMSUM_BLOCK_SIZE + 1
    order = np.zeros(num_blocks * _CUMSUM_BLOCK_SIZE, np.intp)
    order[1 : len(rows) + 1] = rows.astype(np.min_scalar_type(num_rows - 1)).argsort(
        kind="stable"
    )
    cumsums = values.take(order.reshape(num_blocks, _CUMSUM_BLOCK_SIZE).T, 0)
    for previous, current in pairwise(cumsums):
        current += previous
    block, offset = np.divmod(
        sizes_to_offsets(np.bincount(rows, minlength=num_rows)), _CUMSUM_BLOCK_SIZE
    )
    totals = cumsums.reshape(-1, values.shape[1]).take(offset * num_blocks + block, 0)
    totals += (cumsums[-1].cumsum(axis=0) - cumsums[-1]).take(block, 0)
    return np.diff(totals, axis=0)


def _encode_contexts(symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Encode contexts as integers, one row per template. Texts are padded with a start symbol."""
    lagged = [symbols.astype(np.uint32)]
    starts = sizes_to_offsets(sizes)[:-1]
    for _ in range(max(map(max, CONTEXT_TEMPLATES))):
        lagged.append(np.roll(lagged[-1], 1))
        lagged[-1][starts] = NUM_SYMBOLS
    codes = np.zeros((len(CONTEXT_TEMPLATES), len(symbols)), np.uint32)
    for row, lags in zip(codes, CONTEXT_TEMPLATES):
        for lag in lags:
            row *= NUM_SYMBOLS + 1
            row += lagged[lag]
    return codes
