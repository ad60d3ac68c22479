"""PII type definitions: candidate regexes and the rules used by the labeling functions.

Patterns use Java regex syntax. Possessive quantifiers and lookbehinds ensure that a run of any
length is scanned once and without recursion.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from sightline.llm.columns import find_all, let, total


@dataclass(frozen=True)
class PiiType:
    """Detection rules for one PII type. A labeling function abstains if its rule is unset.

    ``finder`` is a high-recall candidate regex, applied only to texts that contain a character from
    ``needs``. ``valid`` checks the strict format and returns null to abstain; for a ``certain``
    type, a valid span is always reported. ``listed`` and ``excluded`` are the positive and negative
    gazetteer patterns, and ``cues`` are context words that typically precede the span.
    """

    name: str
    finder: str
    needs: str
    cues: str
    valid: Callable[[Column], Column] | None = None
    listed: str | None = None
    excluded: str | None = None
    certain: bool = False


def any_of(words: str) -> str:
    """Build a regex alternation from space-separated words; ``_`` denotes a space within one."""
    return f"(?:{'|'.join(word.replace('_', ' ') for word in words.split())})"


def _extract_digits(span: Column) -> Column:
    return find_all(span, "[0-9]").cast("array<int>")


def _is_valid_card(span: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        doubled = F.transform(F.reverse(digits), lambda digit, i: digit * (1 + i % 2))
        checksum = total(
            doubled, lambda value: F.when(value > 9, value - 9).otherwise(value)
        )
        return F.size(digits).between(14, 19) & (checksum % 10 == 0)

    return let(_extract_digits(span), passes_luhn)


def _is_valid_iban(span: Column) -> Column:
    rotated = F.regexp_replace(span, "^(....)(.*)$", "$2$1")
    values = F.transform(
        find_all(rotated, "[A-Z0-9]"), lambda c: F.conv(c, 36, 10).cast("int")
    )

    def mod97_step(remainder: Column, value: Column) -> Column:
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    return F.aggregate(values, F.lit(0), mod97_step) == 1


def _regex_validator(pattern: str) -> Callable[[Column], Column]:
    return lambda span: span.rlike(pattern)


_DIGITS = "0123456789"
_OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_EMAIL_LOCAL_CHAR_PATTERN = "[A-Za-z0-9._%+-]"
_CARD_CUES = "amex card credit debit mastercard visa"
_CARD_ISSUER_PATTERN = "^(?=4|5[1-5]|3[47]|6011)[0-9](?:[ -]?[0-9]){12,15}$"
_COUNTRY_CODE_PATTERN = r"(?:\+[0-9]{1,3}[ .-]?)"
_AREA_CODE_PATTERN = r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])"
_PHONE_CUES = "call cell dial fax mobile phone tel telephone whatsapp"

# Common given names in English, German, French and Spanish.
_GIVEN_NAMES = (
    "Alice Andrew Anna Anthony Antonio Barbara Carlos Carmen Charles Christopher Daniel David"
    " Elizabeth Emily Emma Francisco Hans James Jane Jean Jennifer Jessica John José Joseph Juan"
    " Julia Karen Klaus Laura Linda Luis Manuel Maria Marie Mary Matthew Michael Michel Nancy"
    " Olivia Patricia Paul Peter Pierre Richard Robert Sarah Sophie Susan Thomas Ursula William"
)
# Nouns indicating that a capitalised phrase names a place, an institution or a document.
_NON_PERSON_WORDS = (
    "Airport Avenue Bridge City College Company County Foundation Hospital Inc Institute Island"
    " Lake License Museum Park River Road School Street University"
)

# Negative context: words that precede a non-PII number or code, and units that follow one.
NON_PII_CUES = "build checksum commit hash invoice isbn item order release revision section sha sku version"
UNITS = "% cm eur gb kb kg km mb mm ms px usd"

PII_TYPES = (
    PiiType(
        "email",
        finder=rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR_PATTERN})){_EMAIL_LOCAL_CHAR_PATTERN}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        cues="contact e-mail email mail mailto",
        valid=lambda span: F.lit(True),
        listed=rf"(?i)\.{any_of('com de edu es fr gov io net org uk')}$",
        excluded="(?i)^no-?reply@",
        certain=True,
    ),
    PiiType(
        "ip",
        finder=r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        needs=_DIGITS,
        cues="address client gateway host ip login server",
        valid=_regex_validator(rf"^{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}$"),
        excluded=r"^(?:0|127|255)\.",
        certain=True,
    ),
    PiiType(
        "card",
        finder="[0-9](?:[ -]?[0-9]){12,}+",
        needs=_DIGITS,
        cues=_CARD_CUES,
        valid=_is_valid_card,
        listed=_CARD_ISSUER_PATTERN,
        certain=True,
    ),
    PiiType(
        "phone",
        finder=r"\+[0-9][ ().0-9-]+[0-9]",
        needs="+",
        cues=_PHONE_CUES,
        valid=lambda span: F.size(_extract_digits(span)).between(10, 15),
        listed=rf"^\+{any_of('1 33 34 39 44 49 52 55 61 81 86 91')}",
        certain=True,
    ),
    # "pan" and "tel" use fixed digit groupings, so they also match a number followed by another.
    PiiType(
        "pan",
        finder=r"[0-9](?<![0-9].)(?:[0-9]{13,18}+|[0-9]{3}(?:[ -][0-9]{4}){3})(?![0-9])",
        needs=_DIGITS,
        cues=_CARD_CUES,
        valid=_is_valid_card,
        listed=_CARD_ISSUER_PATTERN,
    ),
    PiiType(
        "tel",
        finder=rf"(?=[+(0-9])(?<![\w+.(-]){_COUNTRY_CODE_PATTERN}?{_AREA_CODE_PATTERN}[0-9]{{3}}[ .-][0-9]{{4}}\b",
        needs=_DIGITS,
        cues=_PHONE_CUES,
        valid=_regex_validator(
            rf"^{_COUNTRY_CODE_PATTERN}|^(?:\([2-9]..\) ?|[2-9]..[.-])[2-9]..[.-]"
        ),
        excluded=r"^\(?8(?:00|66|77|88)",
    ),
    PiiType(
        "ssn",
        finder=r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        needs=_DIGITS,
        cues="social_security ssn taxpayer",
        valid=_regex_validator("^(?!000|666|9)...-(?!00)..-(?!0000)"),
    ),
    PiiType(
        "iban",
        finder=r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9][A-Z0-9]{0,2})?\b",
        needs=_DIGITS,
        cues="account bank iban transfer",
        valid=_is_valid_iban,
        listed=f"^{any_of('AT BE CH DE ES FR GB IE IT NL PL PT SE')}",
    ),
    PiiType(
        "secret",
        finder=r"(?<![\w-])(?=[A-Za-z_-]*+[0-9]|A[KS]IA)(?=[0-9_-]*+[A-Za-z])[\w-]{16,}+",
        needs=_DIGITS + "KI",
        cues="api_key apikey bearer credential key passwd password secret token",
        listed="^(?:A[KS]IA[A-Z0-9]{16}$|AIza|gh[opsu]_|glpat-|sk[-_]|xox[abps]-)",
        excluded="(?i)example|placeholder|x{6}",
    ),
    PiiType(
        "password",
        finder=r"(?<=[=:]|[=:][ \"']|[=:] [\"'])[^\s\"'=:/][^\s\"']{5,}+",
        needs="=:",
        cues="passphrase passwd password pwd",
        valid=lambda span: F.when(span.rlike(r"^[a-z]++[.,;]?$"), False),
        excluded=r"(?i)^[*<$%{]|^(?:hidden|optional|required)\W*$",
    ),
    PiiType(
        "address",
        finder=r"[0-9](?<![\w.,-].)[0-9]{0,4}+(?: \p{Lu}\p{Ll}++){2,4}+",
        needs=_DIGITS,
        cues="address lives_at resides_at ship_to",
        listed=f" {any_of('Ave Avenue Blvd Boulevard Court Drive Lane Rd Road St Street Way')}$",
    ),
    PiiType(
        "name",
        finder=r"\p{Lu}(?<!\p{L}.)\p{Ll}++(?: \p{Lu}\.)?(?: \p{Lu}\p{Ll}++){1,2}+",
        needs=" ",
        cues="dear dr mr mrs ms name name_is patient regards signed sincerely",
        listed=rf"\b{any_of(_GIVEN_NAMES)} ",
        excluded=rf"\b{any_of(_NON_PERSON_WORDS)}\b",
    ),
)
