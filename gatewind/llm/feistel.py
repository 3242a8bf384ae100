"""Format-preserving encryption with keyed permutations, implemented as SQL expressions.

A value is a list of symbols, each less than its own radix. The even and odd positions form the two
halves of a Feistel network: in each round, a keyed SHA-256 of one half shifts every symbol of the
other. This is a bijection for any radices, and running the rounds in reverse inverts it.

Based on Bellare, Ristenpart, Rogaway and Stegers, "Format-preserving encryption", 2009. This is not
the certified FF1 mode, and values from a small domain can be guessed regardless of the cipher.
"""

from __future__ import annotations

import hashlib
import string
from dataclasses import dataclass, field

from gatewind.llm.columns import let

ROUNDS = 10

_LETTERS = (
    string.ascii_lowercase,
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ",
    "αβγδεζηθικλμνξοπρστυφχψω",
    "абвгдеёжзийклмнопрстуфхцчшщъыьэюя",
)

# Characters are substituted within their own alphabet. Both cases of a letter share the same index.
ALPHABETS = (string.digits, *_LETTERS, *(letters.upper() for letters in _LETTERS))
ALPHANUMERIC = f"[{''.join(ALPHABETS)}]"


@dataclass(frozen=True)
class Cipher:
    """A permutation keyed by `secret` and `domain`. Set `inverse` to decrypt.

    Its methods take and return SQL expression strings.
    """

    secret: str = field(repr=False)
    domain: str
    inverse: bool = False

    def symbols(self, symbols: str, radices: str) -> str:
        """Encrypt or decrypt an array of two or more integers, each less than its `radices` entry."""
        key = hashlib.sha256(f"{self.domain}\0{self.secret}".encode()).hexdigest()
        first_round, last_round, sign = (
            (ROUNDS - 1, 0, "-") if self.inverse else (0, ROUNDS - 1, "+")
        )
        is_active_half = "place % 2 = round % 2"
        shifted_symbol = f"symbol {sign} pmod(xxhash64(noise, place), radices[place])"
        round_sql = let(
            f"""transform(state, (symbol, place) ->
                if({is_active_half}, pmod({shifted_symbol}, radices[place]), symbol))""",
            noise=f"""sha2(concat_ws('|', '{key}', string(round), array_join(radices, ','),
                array_join(filter(state, (symbol, place) -> NOT {is_active_half}), ',')), 256)""",
        )
        initial_state = f"CAST({symbols} AS array<bigint>)"
        final_state = f"aggregate(sequence({first_round}, {last_round}), {initial_state}, (state, round) -> {round_sql})"
        return let(final_state, radices=radices)

    def characters(self, text: str) -> str:
        """Encrypt or decrypt an `ALPHANUMERIC` string, preserving each character's alphabet."""
        alphabet_literals = ", ".join(f"'{alphabet}'" for alphabet in ALPHABETS)
        output_indices = self.symbols(
            "zip_with(alphabets, chars, (alphabet, one) -> instr(alphabet, one) - 1)",
            "transform(alphabets, alphabet -> length(alphabet))",
        )
        output_chars = f"zip_with(alphabets, {output_indices}, (own, at) -> substr(own, int(at) + 1, 1))"
        return let(
            f"concat_ws('', {output_chars})",
            chars=f"split({text}, '')",
            alphabets=f"transform(chars, one -> filter(array({alphabet_literals}), a -> contains(a, one))[0])",
        )


def extract_chars(text: str, character_class: str) -> str:
    """Build SQL that concatenates the characters of `text` matching a regex character class."""
    return f"concat_ws('', regexp_extract_all({text}, r'{character_class}', 0))"


def replace_chars(text: str, character_class: str, replacements: str) -> str:
    """Build SQL that replaces each character matching a regex class with the next in `replacements`."""
    return f"""concat_ws('', zip_with(
        split({text}, r'{character_class}'), split({replacements}, ''),
        (gap, one) -> concat_ws('', gap, one)))"""
