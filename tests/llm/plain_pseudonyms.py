"""Generate synthetic values in every format, each paired with its pseudonym from a pure-Python reference."""

import hashlib
import re
from dataclasses import dataclass
from datetime import date, timedelta
from random import Random

import xxhash

from starcast.llm.pseudonyms import alphabets


@dataclass
class ReferencePseudonymizer:
    secret: str

    def permute(self, symbols: list[int], radices: list[int], domain: str) -> list[int]:
        key = _sha256(f"{domain}:{self.secret}")
        state = list(symbols)
        for round_index in range(10):
            digest = _sha256(
                f"{key}:{round_index}:{radices}:{state[1 - round_index % 2 :: 2]}"
            )
            seed = xxhash.xxh64_intdigest(digest.encode(), 42)
            for position in range(round_index % 2, len(state), 2):
                offset = int.from_bytes(
                    xxhash.xxh64_digest(position.to_bytes(4, "little"), seed),
                    signed=True,
                )
                state[position] = (state[position] + offset) % radices[position]
        return state

    def card(self, rng: Random) -> list[str]:
        length = rng.randint(13, 19)
        original = _with_check_digit(rng.choices(range(10), k=length - 1), 0)
        pseudonym = _with_check_digit(
            original[:1] + self._digits(original[:16][1:-1], "card"),
            _luhn_sum(original[:16]),
        )
        if length > 16:
            pseudonym = _with_check_digit(
                pseudonym + self._digits(original[16:-1], "card"), 0
            )
        template = rng.choice(["", " ", "-"]).join(re.findall(".{1,4}", "#" * length))
        return [_format_digits(template, digits) for digits in (original, pseudonym)]

    def iban(self, rng: Random) -> list[str]:
        template, separator = "".join(
            rng.choices("#####AZ", k=rng.randint(11, 30))
        ), rng.choice(["", " "])
        original = rng.choices(range(10), k=template.count("#"))

        def format_iban(digits: list[int]) -> str:
            account = _format_digits(template, digits)
            remainder = (
                int("".join(str(int(char, 36)) for char in f"{account}XY00")) % 97
            )
            return separator.join(
                re.findall(".{1,4}", f"XY{98 - remainder:02}{account}")
            )

        return [format_iban(original), format_iban(self._digits(original, "iban"))]

    def phone(self, rng: Random) -> list[str]:
        template = rng.choice(
            [
                "(###) ###-####",
                "###.###.####",
                "1-###-###-####x12",
                "+4# ## #### ####",
                "+3########",
            ]
        )
        original = rng.choices(range(10), k=template.count("#"))
        return [
            _format_digits(template, digits)
            for digits in (original, self._digits(original, "phone"))
        ]

    def ssn(self, rng: Random) -> list[str]:
        choices = [
            [area for area in range(1, 900) if area != 666],
            range(1, 100),
            range(1, 10_000),
        ]
        return [
            "{:03}-{:02}-{:04}".format(*parts)
            for parts in self._drawn(rng, choices, "ssn")
        ]

    def ipv4(self, rng: Random) -> list[str]:
        choices = rng.choices([range(10), range(10, 100), range(100, 256)], k=4)
        return [
            ".".join(map(str, octets)) for octets in self._drawn(rng, choices, "ipv4")
        ]

    def email(self, rng: Random) -> list[str]:
        samples = rng.choices(
            rng.choice(["aZ7", "aéÉł", "жЖ7", "λש한क", "王のカ𠀀"]),
            k=rng.randint(1, 20),
        )
        choices = [
            next(alphabet for alphabet in alphabets() if ord(sample) in alphabet)
            for sample in samples
        ]
        return [
            "".join(map(chr, code_points)) + "@example.org"
            for code_points in self._drawn(rng, choices, "email", [1])
        ]

    def date(self, rng: Random) -> list[str]:
        epoch = date(1900, 1, 1)
        cycle_walk = [epoch + timedelta(rng.randrange(73_049))]
        while len(cycle_walk) == 1 or (cycle_walk[-1].day > 12) != (
            cycle_walk[0].day > 12
        ):
            high, low = self.permute(
                divmod((cycle_walk[-1] - epoch).days, 4297), [17, 4297], "date"
            )
            cycle_walk.append(epoch + timedelta(high * 4297 + low))
        date_format = rng.choice(
            [
                "%Y-%m-%d",
                "%Y/%m/%d",
                "%Y.%m.%d",
                "%m/%d/%Y",
                "%m-%d-%Y",
                "%d.%m.%Y",
                "%B %-d, %Y",
            ]
        )
        return [day.strftime(date_format) for day in (cycle_walk[0], cycle_walk[-1])]

    def _digits(self, digits: list[int], domain: str) -> list[int]:
        return self.permute(digits, [10] * len(digits), domain)

    def _drawn(
        self, rng: Random, choices: list, domain: str, extra_radices: tuple = ()
    ) -> list[list[int]]:
        radices = [*map(len, choices), *extra_radices]
        original = [rng.randrange(radix) for radix in radices]
        pair = original, self.permute(original, radices, domain)
        return [
            [options[symbol] for options, symbol in zip(choices, symbols)]
            for symbols in pair
        ]


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _luhn_sum(digits: list[int]) -> int:
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10


def _with_check_digit(payload: list[int], remainder: int) -> list[int]:
    return next(
        [*payload, digit]
        for digit in range(10)
        if _luhn_sum([*payload, digit]) == remainder
    )


def _format_digits(template: str, digits: list[int]) -> str:
    return template.replace("#", "{}").format(*digits)
