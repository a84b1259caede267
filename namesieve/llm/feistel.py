"""Keyed permutations over integer ranges of arbitrary size.

A value is split into two halves and passed through a Feistel network with modular addition. Cycle
walking repeats the permutation until the result falls inside the domain (Black and Rogaway,
"Ciphers with Arbitrary Finite Domains", 2002).
"""

import hmac
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

_STEPS = 10


@dataclass(frozen=True)
class Feistel:
    """A Feistel cipher with one permutation per tweak and domain. Set `inverse` to decrypt."""

    key: bytes = field(repr=False)
    inverse: bool = False

    def number(
        self,
        tweak: str,
        value: int,
        domain_size: int,
        is_valid: Callable[[int], bool] = lambda _: True,
    ) -> int:
        """Permute `value` within the valid integers in [0, `domain_size`). It must be one of them."""
        modulus = math.isqrt(domain_size - 1) + 1
        while True:
            halves = list(divmod(value, modulus))
            for round_index in (
                reversed(range(_STEPS)) if self.inverse else range(_STEPS)
            ):
                message = f"{tweak}|{domain_size}|{round_index}|{halves[1 - round_index % 2]}".encode()
                shift = int.from_bytes(hmac.digest(self.key, message, "sha256"))
                halves[round_index % 2] = (
                    halves[round_index % 2] + (-shift if self.inverse else shift)
                ) % modulus
            value = halves[0] * modulus + halves[1]
            if value < domain_size and is_valid(value):
                return value

    def choices(
        self, tweak: str, values: Sequence, domains: Sequence[Sequence]
    ) -> list:
        """Permute `values` within the Cartesian product of `domains`, such as digits or letters."""
        combined = 0
        for value, domain in zip(values, domains):
            combined = combined * len(domain) + domain.index(value)
        combined = self.number(tweak, combined, math.prod(map(len, domains)))
        result = []
        for domain in reversed(domains):
            combined, index = divmod(combined, len(domain))
            result.append(domain[index])
        return result[::-1]
