"""Hashes of any run of bytes in a buffer, from running sums."""

from __future__ import annotations

from functools import cache, lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C17

#: Least length of a table of powers. Workers keep their last tables, so few lengths should occur.
TABLE_BITS = 18

_MIX = [np.uint64(x) for x in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread hashes over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


@cache
def _codes() -> np.ndarray:
    return np.random.default_rng(5).integers(0, 2**64, 256, "u8")


@lru_cache(maxsize=1)
def _powers(n: int) -> np.ndarray:
    """Powers of the base, and of its inverse modulo 2**64."""
    factors = np.empty((2, n), "u8")
    factors[0], factors[1] = np.uint64(BASE), np.uint64(pow(BASE, -1, 2**64))
    factors[:, 0] = 1
    return np.multiply.accumulate(factors, axis=1)


class RunHashes:
    """Polynomial hashes modulo 2**64 over random codes of the bytes; equal runs have equal hashes wherever they stand."""

    def __init__(self, data: np.ndarray) -> None:
        power, self.inverse = _powers(1 << max(TABLE_BITS, len(data).bit_length()))
        self.sums = np.concatenate((np.zeros(1, "u8"), np.cumsum(_codes()[data] * power[: len(data)], dtype="u8")))

    def between(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return mixed((self.sums[stops] - self.sums[starts]) * self.inverse[starts])

    def every(self, length: int) -> np.ndarray:
        """Hashes of all runs of this length, by start."""
        n = max(0, len(self.sums) - length)
        return mixed((self.sums[length:] - self.sums[:n]) * self.inverse[:n]) if n else self.sums[:0]


#: Hashes of words are taken modulo this prime, twice.
PRIME = (1 << 31) - 1


def _folded(x: np.ndarray) -> np.ndarray:
    """A smaller number with the same remainder."""
    return (x & np.uint64(PRIME)) + (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _prime_factors(n: int, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random codes of the bytes, and the powers of a random base and of its inverse."""
    random = np.random.default_rng(seed)
    base = int(random.integers(1 << 16, PRIME))
    tables = []
    for factor in (base, pow(base, -1, PRIME)):
        powers = np.ones(1, "u8")
        while len(powers) < n:
            powers = np.concatenate((powers, powers * np.uint64(pow(factor, len(powers), PRIME)) % np.uint64(PRIME)))
        tables.append(powers)
    return random.integers(1, PRIME, 256, "u8"), *tables


def word_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hashes of runs by two polynomials modulo a prime.

    Modulo a power of two, long words of a few regular patterns agree under
    every base; here different words agree only by chance.
    """
    both = []
    for seed in (7, 11):
        codes, powers, inverse = _prime_factors(1 << max(TABLE_BITS, len(data).bit_length()), seed)
        sums = np.concatenate((np.zeros(1, "u8"), np.cumsum(_folded(codes[data] * powers[: len(data)]), dtype="u8")))
        both.append((sums[stops] - sums[starts]) % np.uint64(PRIME) * inverse[starts] % np.uint64(PRIME))
    return mixed(both[0] << np.uint64(32) | both[1])
