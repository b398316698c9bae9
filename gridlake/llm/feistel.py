"""Keyed format-preserving permutation of short values, implemented as Spark expressions.

Uses an alternating Feistel network over mixed-radix numbers (Bellare, Ristenpart, Rogaway and
Stegers, 2009), with SHA-256 in the round function. It is not a certified cipher such as FF1.
"""

import hashlib
import string
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    lit,
    pmod,
    sha2,
    struct,
    substring,
    to_json,
    transform,
    when,
    xxhash64,
    zip_with,
)

from gridlake.llm.arrays import count_below, let, find_matches, replace_matches

ROUNDS = 10

# Accented Latin letters with a one-to-one uppercase mapping.
_ACCENTED = "".join(
    c for c in map(chr, range(0xE0, 0x180)) if c.upper().lower() == c != c.upper()
)

# Each character is substituted within its own alphabet. Lowercase and uppercase letters share
# indices, so values that differ only in case get pseudonyms that differ only in case.
_ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    f"{_ACCENTED}ß",
    f"{_ACCENTED.upper()}ẞ",
)
_CHARACTERS = "".join(_ALPHABETS)
_BOUNDS = list(accumulate(map(len, _ALPHABETS), initial=1))


@dataclass(frozen=True, repr=False)
class FeistelCipher:
    """A permutation determined by ``key`` and ``tweak``. Set ``inverse`` to decrypt."""

    key: str
    tweak: str
    inverse: bool = False

    def permute(self, digits: Column, radices: Column) -> Column:
        """Map an array of digits, each in ``[0, radix)``, to another with the same radices."""
        derived_key = hashlib.sha256(f"{self.tweak}|{self.key}".encode()).hexdigest()
        sign = -1 if self.inverse else 1

        def apply_round(state: Column, round_index: Column, radix: Column) -> Column:
            """Shift alternating digits by a keyed hash of the remaining digits."""
            fixed_digits = F.filter(state, lambda _, i: (i + round_index) % 2 == 1)
            message = to_json(
                struct(
                    round_index.alias("n"), radix.alias("r"), fixed_digits.alias("d")
                )
            )

            def shift_digits(digest: Column) -> Column:
                def shift_digit(digit: Column, i: Column) -> Column:
                    offset = sign * pmod(xxhash64(digest, i), radix[i])
                    shifted = pmod(digit + offset, radix[i]).cast("int")
                    return when((i + round_index) % 2 == 0, shifted).otherwise(digit)

                return transform(state, shift_digit)

            return let(sha2(concat(lit(derived_key), message), 256), shift_digits)

        round_indices = lit(list(range(ROUNDS))[::sign])
        initial_state = digits.cast("array<int>")
        return let(
            radices,
            lambda r: aggregate(
                round_indices, initial_state, lambda acc, i: apply_round(acc, i, r)
            ),
        )

    def permute_characters(self, value: Column) -> Column:
        """Substitute digits and Latin letters within their own alphabets.

        Other characters stay in place and do not affect the substitution, so ``12-34`` and ``1234``
        map to the same digits.
        """
        pattern = f"[{_CHARACTERS}]"
        characters = lit(_CHARACTERS)
        bounds = lit(_BOUNDS)

        def encode_symbol(position: Column) -> Column:
            alphabet_index = count_below(bounds, position + 1)
            start = bounds[alphabet_index - 1]
            end = bounds[alphabet_index]
            return struct(
                start.alias("first"),
                (position - start).alias("digit"),
                (end - start).alias("radix"),
            )

        def build_replacements(symbols: Column) -> Column:
            digits = self.permute(symbols["digit"], symbols["radix"])
            return zip_with(
                symbols["first"],
                digits,
                lambda start, digit: substring(characters, start + digit, 1),
            )

        positions = transform(
            find_matches(value, pattern), lambda c: F.position(c, characters)
        )
        return replace_matches(
            value, pattern, let(transform(positions, encode_symbol), build_replacements)
        )
