"""Keyed permutations of finite ranges: a Feistel network with cycle walking (Black and Rogaway, 2002)."""

from __future__ import annotations

import math
from collections.abc import Sequence
from hashlib import sha256, shake_256
from typing import TypeVar

ROUNDS = 10

Symbol = TypeVar("Symbol")


class Feistel:
    """A keyed permutation per integer range and `tweak`. Set `inverse` with the same key to reverse it."""

    def __init__(self, key: str, inverse: bool = False):
        if not key:
            raise ValueError("the key must not be empty")
        self._secret = sha256(key.encode()).digest()
        self._inverse = inverse

    def permute(self, value: int, size: int, tweak: str) -> int:
        """Map `value` to its permuted value in `range(size)`."""
        modulus = math.isqrt(size - 1) + 1
        keyed_hash = shake_256(self._secret + f"{tweak}/{size}/".encode())

        def round_function(round_index: int, half: int) -> int:
            state = keyed_hash.copy()
            state.update(f"{round_index}/{half}".encode())
            return int.from_bytes(state.digest(modulus.bit_length() // 8 + 16))

        left, right = divmod(value, modulus)
        while True:
            if self._inverse:
                for round_index in reversed(range(ROUNDS)):
                    left, right = (
                        right - round_function(round_index, left)
                    ) % modulus, left
            else:
                for round_index in range(ROUNDS):
                    left, right = (
                        right,
                        (left + round_function(round_index, right)) % modulus,
                    )
            if (value := left * modulus + right) < size:
                return value

    def permute_symbols(
        self,
        symbols: Sequence[Symbol],
        alphabets: Sequence[Sequence[Symbol]],
        tweak: str,
    ) -> list[Symbol]:
        """Permute a sequence as a mixed-radix integer, so each output symbol comes from its position's alphabet."""
        value = 0
        for symbol, alphabet in zip(symbols, alphabets, strict=True):
            value = value * len(alphabet) + alphabet.index(symbol)
        value = self.permute(value, math.prod(map(len, alphabets)), tweak)
        permuted = []
        for alphabet in reversed(alphabets):
            value, index = divmod(value, len(alphabet))
            permuted.append(alphabet[index])
        return permuted[::-1]
