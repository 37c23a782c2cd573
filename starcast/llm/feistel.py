"""A keyed permutation of mixed-radix numbers, as a column expression."""

import hashlib
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from starcast.llm.expressions import let

NUM_ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """An alternating Feistel network whose halves are the symbols at even and odd indices.

    Each round derives a keystream from the SHA-256 digest of the key and one half, then adds it to the other half
    modulo each symbol's radix. This is a bijection on a domain of any size. Set ``backward`` to apply the inverse.
    """

    secret: str = field(repr=False)
    backward: bool = False

    def permute(self, symbols: Column, radices: Column, domain: str) -> Column:
        """Apply the cipher to an array of integers, each below its radix. Domains are permuted independently."""
        key = hashlib.sha256(f"{domain}:{self.secret}".encode()).hexdigest()
        first_round, last_round, sign = (
            (NUM_ROUNDS - 1, 0, -1) if self.backward else (0, NUM_ROUNDS - 1, 1)
        )

        def run_rounds(moduli: Column) -> Column:
            def apply_round(state: Column, round_index: Column) -> Column:
                def apply_keystream(digest: Column) -> Column:
                    def shift_symbol(symbol: Column, index: Column) -> Column:
                        offset = F.when(
                            (index + round_index) % 2 == 0,
                            F.xxhash64(digest, index) % moduli[index],
                        ).otherwise(0)
                        return F.pmod(symbol + sign * offset, moduli[index]).cast("int")

                    return F.transform(state, shift_symbol)

                fixed_half = F.filter(
                    state, lambda _, index: (index + round_index) % 2 == 1
                )
                message = F.concat_ws(
                    ":",
                    F.lit(key),
                    *[
                        part.cast("string")
                        for part in (round_index, moduli, fixed_half)
                    ],
                )
                return let(F.sha2(message, 256), apply_keystream)

            return F.aggregate(
                F.sequence(F.lit(first_round), F.lit(last_round)),
                symbols.cast("array<int>"),
                apply_round,
            )

        return let(radices, run_rounds)
