"""PII recognizers: candidate patterns, format validators, gazetteers and context cues.

The patterns use possessive quantifiers and are anchored at the start of a character run. They match
the same text as their backtracking equivalents, but in linear time and without recursion, even on
very long runs of digits or letters.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

Test = Callable[[Column], Column]

# Common given names in English, French, German and Spanish.
GIVEN_NAMES = """
Alice Ana Andreas Anna Anne Antonio Barbara Camille Carlos Carmen Charles Claire Daniel David
Elizabeth Emma Francisco Hans Isabel James Jane Javier Jean Jennifer John José Juan Julia Karl
Klaus Laura Linda Luis Lukas Manuel Maria María Marie Mary Michael Michel Nathalie Patricia Paul
Peter Petra Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas William
""".split()
# Capitalised words from titles, institutions and places that are unlikely in a person's name.
ORDINARY_WORDS = """
All Apache Commons Company Creative Foundation General Institute License Licensed National New
North Policy Public Service Software South States Terms The This United University Version
""".split()
# Words indicating that the following number or code is probably not PII.
NEGATIVE_CUES = (
    "build checksum commit isbn md5 order release sha sha1 sha256 sku version".split()
)
# Words that precede a person's name.
NAME_CUES = (
    "contact dear dr frau herr madame monsieur mr mrs ms name prof señor señora".split()
)
STREET_TYPES = "Avenue Ave Boulevard Drive Lane Road Rd Street St".split()
TOP_LEVEL_DOMAINS = "com de edu es fr gov io net org uk".split()
KEY_PREFIXES = "AKIA ghp_ glpat- sk- sk_live_ xoxb- xoxp-".split()


def any_of(words: list[str]) -> str:
    """Build a regex that matches any of the words."""
    return f"(?:{'|'.join(words)})"


@dataclass(frozen=True)
class Recognizer:
    """Proposes the leftmost non-overlapping matches of ``pattern`` as spans of one ``kind``.

    A match that passes ``base`` is PII regardless of the labeler votes. Labelers vote using the
    ``well_formed`` validator, the ``listed`` gazetteer pattern and ``cues`` in the preceding words.
    ``needs`` is a prefilter naming what a text must contain to be searched: an at sign or a digit.
    """

    kind: str
    pattern: str
    cues: list[str]
    needs: str | None = "digit"
    base: Test | None = None
    well_formed: Test | None = None
    listed: str | None = None


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column, min_digits: int) -> Column:
    """Check that the value has ``min_digits`` to 19 digits and a valid Luhn checksum."""
    reversed_digits = F.split(F.reverse(_extract_digits(value)), "")
    weighted = F.transform(
        reversed_digits,
        lambda d, i: F.when(i % 2 == 0, d).otherwise(
            F.translate(d, "0123456789", "0246813579")
        ),
    )
    total = F.aggregate(weighted, F.lit(0), lambda acc, d: acc + d.cast("int"))
    return F.when(
        F.length(_extract_digits(value)).between(min_digits, 19), total % 10 == 0
    ).otherwise(False)


def _is_ipv4_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: octet.rlike("^0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})$"),
    )


def _has_phone_length(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(8, 15)


def _is_iban(value: Column) -> Column:
    """Validate the IBAN checksum: with its first four characters moved last, it is 1 modulo 97."""
    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(....)(.*)$", "$2$1")
    numbers = F.transform(F.split(rotated, ""), lambda c: F.conv(c, 36, 10).cast("int"))
    remainder = F.aggregate(
        numbers,
        F.lit(0),
        lambda acc, n: (acc * F.when(n > 9, 100).otherwise(10) + n) % 97,
    )
    return remainder == 1


_CARD_ISSUER_PATTERN = r"^(?:4[0-9]|5[1-5]|3[47]|6[05])(?:[\x20-]?[0-9]){13,14}$"
_CARD_CUES = "amex card carte karte mastercard tarjeta visa".split()
_PHONE_CUES = "call fax mobile phone tel telefon telephone teléfono téléphone".split()

RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        cues="contact correo courriel email mail write".split(),
        needs="at_sign",
        base=F.isnotnull,
        well_formed=lambda value: value.rlike(r"\.[A-Za-z]{2,}+$"),
        listed=rf"(?i)\.{any_of(TOP_LEVEL_DOMAINS)}$",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        cues="address client host ip server".split(),
        base=_is_ipv4_address,
        well_formed=_is_ipv4_address,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?+[0-9])++",
        cues=_CARD_CUES,
        base=lambda value: _passes_luhn(value, 16),
        well_formed=lambda value: _passes_luhn(value, 15),
        listed=_CARD_ISSUER_PATTERN,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        cues=_PHONE_CUES,
        base=_has_phone_length,
        well_formed=_has_phone_length,
        listed=r"^\+(?:1|33|34|44|49)[\x20(.-]",
    ),
    # The greedy patterns above also consume an adjacent number; these two match fixed formats.
    Recognizer(
        "card",
        r"(?<![0-9])[0-9]{4}([\x20-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])",
        cues=_CARD_CUES,
        well_formed=lambda value: _passes_luhn(value, 16),
        listed=_CARD_ISSUER_PATTERN,
    ),
    Recognizer(
        "phone",
        r"(?<![0-9])(?:\+[0-9]{1,3}[\x20.-]?)?(?:\([0-9]{3}\)\x20?|[0-9]{3}[.-])"
        r"[0-9]{3}[.-][0-9]{4}(?![0-9])",
        cues=_PHONE_CUES,
        well_formed=lambda value: value.startswith("+")
        | _extract_digits(value).rlike("^[2-9]..[2-9]"),
    ),
    Recognizer(
        "national_id",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        cues="id security social ssn".split(),
        well_formed=lambda value: ~value.rlike("^(?:000|666|9)|-00-|-0000"),
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}(?:\x20?[0-9]{1,3})?\b",
        cues="account compte cuenta iban konto".split(),
        well_formed=_is_iban,
        listed="^(?:AT|BE|CH|DE|ES|FR|GB|IT|NL)",
    ),
    Recognizer(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{20,}+",
        cues="bearer key passwd password secret token".split(),
        listed=f"^{any_of(KEY_PREFIXES)}",
    ),
    Recognizer(
        "street",
        r"(?<![0-9.])[0-9]{1,5}(?:\x20\p{Lu}\p{Ll}++){2,4}+",
        cues="address at lives ship".split(),
        listed=rf"\x20{any_of(STREET_TYPES)}$",
    ),
    Recognizer(
        "name",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!(?iu:{any_of(NAME_CUES)})\x20)"
        r"\p{Lu}\p{Ll}++(?:\x20\p{Lu}\p{Ll}++){1,2}+",
        cues=NAME_CUES,
        needs=None,
        listed=rf"(?:^|\x20){any_of(GIVEN_NAMES)}\x20",
    ),
)

KINDS = tuple(dict.fromkeys(recognizer.kind for recognizer in RECOGNIZERS))
BASE_KINDS = tuple(recognizer.kind for recognizer in RECOGNIZERS if recognizer.base)


def labeler_votes(candidate: Column) -> dict[str, Column]:
    """Return each labeler's vote on a candidate: 1 for PII, -1 for not PII, 0 to abstain."""
    value = candidate.value
    before = candidate.before
    after = candidate.after
    is_partial_token = before.rlike(r"(?:[\p{L}0-9]|[0-9]\.)\z") | after.rlike(
        r"^(?:\p{L}|\.?[0-9])"
    )
    votes = {
        "regex_form": F.when(candidate.well_formed, 1).when(~candidate.well_formed, -1),
        "regex_filler": F.when(value.rlike(r"^(\w)(?:\1|\W)++$"), -1),
        "gazetteer_listed": F.when(candidate.listed, 1),
        "gazetteer_ordinary": F.when(value.rlike(rf"\b{any_of(ORDINARY_WORDS)}\b"), -1),
        "context_cue": F.when(candidate.cued, 1),
        "context_counter_cue": F.when(follows_cue(before, NEGATIVE_CUES), -1),
        "context_glued": F.when(is_partial_token, -1),
    }
    return {name: vote.otherwise(0) for name, vote in votes.items()}


def candidate_features(candidate: Column) -> dict[str, Column]:
    """Return extra binary features that let the span classifier decide when labelers abstain."""
    flags = {
        "long": F.length(candidate.value) >= 12,
        "spaced": candidate.value.contains(" "),
        "assigned": candidate.before.rlike(r"""[:=]\s*["']?\z"""),
        "quoted": candidate.after.rlike("""^["'>]"""),
    }
    return {name: flag.cast("int") for name, flag in flags.items()}


def follows_cue(preceding_text: Column, cues: list[str]) -> Column:
    """Check whether the preceding text ends with a cue, optionally followed by one short word."""
    return preceding_text.rlike(
        rf"(?iu)(?<!\p{{L}}){any_of(cues)}(?:\x20\p{{L}}{{1,6}})?[^\p{{L}}0-9]*\z"
    )
