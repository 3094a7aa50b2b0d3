"""Keyed permutations over integer ranges of arbitrary size.

Based on Black and Rogaway, "Ciphers with arbitrary finite domains" (CT-RSA 2002): a Feistel network
permutes the smallest square domain covering the range, and cycle walking reapplies it until the result is in range.
"""

import hashlib
import math

_ROUNDS = 10


class FeistelPermutation:
    """A permutation of ``range(size)`` determined by a secret ``key`` and a public ``tweak``."""

    def __init__(self, key: bytes, tweak: str, size: int):
        self._size = size
        self._side = math.isqrt(size - 1) + 1
        # Sixteen extra digest bytes make the modulo bias negligible.
        self._digest_bytes = self._side.bit_length() // 8 + 17
        self._keyed = hashlib.shake_256(
            hashlib.sha256(key).digest() + f"{tweak}|{size}|".encode()
        )

    def encrypt(self, value: int) -> int:
        while True:
            left, right = divmod(value, self._side)
            for round_index in range(_ROUNDS):
                left, right = (
                    right,
                    (left + self._noise(round_index, right)) % self._side,
                )
            if (value := left * self._side + right) < self._size:
                return value

    def decrypt(self, value: int) -> int:
        while True:
            left, right = divmod(value, self._side)
            for round_index in reversed(range(_ROUNDS)):
                left, right = (
                    right - self._noise(round_index, left)
                ) % self._side, left
            if (value := left * self._side + right) < self._size:
                return value

    def shift(self, value: int, steps: int) -> int:
        """Advance ``value`` by ``steps`` in the keyed cyclic order. One step has no fixed points if ``size > 1``."""
        return self.decrypt((self.encrypt(value) + steps) % self._size)

    def _noise(self, round_index: int, half: int) -> int:
        state = self._keyed.copy()
        state.update(b"%d|%d" % (round_index, half))
        return int.from_bytes(state.digest(self._digest_bytes))
