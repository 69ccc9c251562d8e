"""Tail probabilities for the statistical tests. Each is computed once per test, not per row."""

import math
from collections.abc import Sequence


def chi_square_tail(statistic: float, dof: int) -> float:
    """Return the chi-square upper-tail probability (survival function) at ``statistic``.

    For integer degrees of freedom, the incomplete gamma function reduces to a finite sum, plus
    a normal tail term when ``dof`` is odd.
    """
    if dof == 0 or statistic <= 0:
        return 1.0
    half_stat = statistic / 2
    offset = (dof % 2) / 2
    terms = (
        math.exp(
            (offset + k) * math.log(half_stat) - half_stat - math.lgamma(offset + k + 1)
        )
        for k in range(dof // 2)
    )
    return min(
        1.0, math.fsum(terms) + (math.erfc(math.sqrt(half_stat)) if dof % 2 else 0.0)
    )


def binomial_tail_probability(successes: int, trials: int) -> float:
    """Return the probability of at least ``successes`` in ``trials`` trials with p = 0.5."""
    return sum(math.comb(trials, k) for k in range(successes, trials + 1)) / 2**trials


def benjamini_hochberg_cutoff(p_values: Sequence[float], fdr: float) -> float:
    """Return the largest p-value significant under the Benjamini-Hochberg procedure.

    ``fdr`` is the target false discovery rate. Return 0 if no p-value is significant.
    """
    ranked = enumerate(sorted(p_values), start=1)
    return max(
        (p for rank, p in ranked if p <= fdr * rank / len(p_values)), default=0.0
    )
