"""Detect direct identifiers (PII) in text: email addresses, IPv4 addresses, card numbers and phone numbers.

The patterns use possessive quantifiers and start only where a leftmost match can, so matching takes linear time
and cannot overflow the stack, even on long runs of letters or digits.
"""

import re
from collections.abc import Callable, Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    forall,
    isnotnull,
    length,
    lit,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from cohortloom.llm.arrays import find_match_spans

WORD_CHARACTERS = r"\p{L}\p{M}\p{N}"


class Detector(NamedTuple):
    """A Java regex, a cheap prefilter regex (`hint`) and a validator for each match.

    `hint` must match every text that `pattern` matches. Invalid matches are dropped without retrying their substrings.
    """

    pattern: str
    hint: str
    is_valid: Callable[[Column], Column] = isnotnull

    @classmethod
    def of_phrases(cls, phrases: Iterable[str]) -> "Detector":
        """Build a case-insensitive, whole-word detector for the given names or phrases, such as diagnoses."""
        alternatives = "|".join(
            re.escape(phrase)
            for phrase in sorted(filter(None, phrases), key=len, reverse=True)
        )
        if not alternatives:
            raise ValueError("Give at least one phrase.")
        pattern = f"(?<![{WORD_CHARACTERS}])(?iu:{alternatives})(?![{WORD_CHARACTERS}])"
        return cls(pattern, pattern)


def _digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    """Check for 12 to 19 digits with a valid Luhn checksum (every second digit is doubled and its digits summed)."""
    luhn_digits = transform(
        split(reverse(_digits(value)), ""),
        lambda digit, i: when(i % 2 == 0, digit).otherwise(
            translate(digit, "0123456789", "0246813579")
        ),
    )
    checksum = aggregate(
        luhn_digits, lit(0), lambda acc, digit: acc + digit.cast("int")
    )
    return when(length(_digits(value)).between(12, 19), checksum % 10 == 0).otherwise(
        False
    )


def _is_phone_number(value: Column) -> Column:
    return length(_digits(value)).between(9, 15)


_MAILBOX = "[A-Za-z0-9._%+-]"
# Matches @, + then a digit, a dotted quad, or 12 optionally separated digits. One leading class keeps the scan fast.
_PREFILTER_PATTERN = r"[0-9@](?:(?<=@|\+[0-9])|(?:\.[0-9]++){3}|(?:[\x20-]?[0-9]){11})"
PII_DETECTORS = {
    "email": Detector(
        rf"(?:\G|(?<!{_MAILBOX})){_MAILBOX}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _PREFILTER_PATTERN,
    ),
    "ip": Detector(
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _PREFILTER_PATTERN, _is_ip_address
    ),
    "card": Detector(r"[0-9](?:[\x20-]?[0-9])++", _PREFILTER_PATTERN, _is_card_number),
    "phone": Detector(
        r"\+[0-9][\x20().0-9-]+[0-9]", _PREFILTER_PATTERN, _is_phone_number
    ),
}


def may_mention(text: Column, detectors: Mapping[str, Detector]) -> Column:
    """Check whether any detector's prefilter matches `text`. False positives are possible; false negatives are not."""
    return text.rlike(
        "|".join(dict.fromkeys(detector.hint for detector in detectors.values()))
    )


def find_mentions(text: Column, detectors: Mapping[str, Detector]) -> Column:
    """Return all valid matches as (start, rank, end, kind, value), sorted by start, then `rank` (detector index).

    Offsets are in code points, and ends are exclusive. Matches of different kinds may overlap.
    """

    def apply_detector(rank: int, kind: str, detector: Detector) -> Column:
        valid_matches = F.filter(
            find_match_spans(text, detector.pattern),
            lambda match: detector.is_valid(match["value"]),
        )
        return transform(
            valid_matches, lambda match: to_mention(match, rank, kind, match["value"])
        )

    return sort_array(
        concat(
            *[
                apply_detector(rank, *entry)
                for rank, entry in enumerate(detectors.items())
            ]
        )
    )


def to_mention(match: Column, rank: int, kind: str, value: Column) -> Column:
    """Convert a match span to the mention struct returned by `find_mentions`."""
    fields = {
        "start": match["start"],
        "rank": lit(rank),
        "end": match["end"],
        "kind": lit(kind),
        "value": value,
    }
    return struct(*[field.alias(name) for name, field in fields.items()])
