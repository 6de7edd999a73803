"""Detection patterns, validators and labeling rules for each kind of personal data (PII)."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskmill.llm.expressions import Pattern, any_word_regex
from riskmill.llm.word_lists import GIVEN_NAMES


class PiiKind(NamedTuple):
    """Detection rules for one PII kind. ``pattern`` finds matches and the other rules assess them.

    Matches that fail ``check`` are never reported. If ``certain`` is set, those that pass are always
    reported. ``shape`` is a regex for the typical format. ``listed`` is the gazetteer regex; if
    ``partial`` is set, the gazetteer abstains when it does not match. ``introduced_by`` lists
    context keywords that commonly precede a match.
    """

    pattern: Pattern
    shape: str
    listed: str
    introduced_by: str
    check: Callable[[Column], Column] = lambda value: F.lit(True)
    certain: bool = False
    partial: bool = False


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _has_digit_count(min_digits: int, max_digits: int) -> Callable[[Column], Column]:
    return lambda value: F.length(_extract_digits(value)).between(
        min_digits, max_digits
    )


def _is_valid_ipv4(value: Column) -> Column:
    return ~value.rlike("[1-9][0-9]{3}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9]")


def _is_valid_card_number(value: Column) -> Column:
    """Check that the value has 12 to 19 digits and a valid Luhn checksum."""
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    reversed_digits = F.split(F.reverse(_extract_digits(value)), "").cast("array<int>")
    terms = F.transform(
        reversed_digits, lambda d, i: F.when(i % 2 == 1, doubled[d]).otherwise(d)
    )
    total = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
    return F.when(_has_digit_count(12, 19)(value), total % 10 == 0).otherwise(False)


_DIGIT = "[0-9]"
_LOCAL_PART = "[A-Za-z0-9._%+-]"
_EMAIL_TLD_REGEX = any_word_regex("com org net edu gov info io de fr es uk") + "$"
_STREET_SUFFIXES = "Street|Avenue|Road|Boulevard|Lane|Drive|Court|Place|St|Ave|Rd|Blvd"

# The lookbehinds and possessive quantifiers do not change the matches. They keep matching time
# linear and stack depth constant on very long runs of letters or digits.
PII_KINDS = (
    PiiKind(
        Pattern(
            "email",
            rf"(?:\G|(?<!{_LOCAL_PART})){_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
            needs="@",
        ),
        shape=r"^[A-Za-z0-9][^@]{0,63}@.*\.[A-Za-z]{2,}$",
        listed=_EMAIL_TLD_REGEX,
        introduced_by="email mail mailto contact write reach",
        certain=True,
    ),
    PiiKind(
        Pattern("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", needs=_DIGIT),
        shape=r"^[1-9][0-9]{0,2}(\.(0|[1-9][0-9]{0,2})){3}$",
        listed=r"^(?!(0|10|127|192\.168|255)\.)",
        introduced_by="ip address host client login",
        check=_is_valid_ipv4,
        certain=True,
    ),
    PiiKind(
        Pattern("card", r"[0-9](?:[\x20-]?[0-9])++", needs=_DIGIT),
        shape=r"^[0-9]{4}([ -]?[0-9]{4}){3}$|^[0-9]{4}[ -]?[0-9]{6}[ -]?[0-9]{5}$",
        listed="^(3[457]|4|5[1-5]|6011|62|65)",
        introduced_by="card visa mastercard amex credit debit",
        check=_is_valid_card_number,
        certain=True,
    ),
    PiiKind(
        Pattern("phone", r"\+[0-9][\x20().0-9-]+[0-9]", needs=_DIGIT),
        shape=r"^\+[0-9]{1,3}([ .-]?\(?[0-9]{1,4}\)?){2,6}$",
        listed=r"^\+(1|2[07]|3[0-69]|4[013-9]|5[1-8]|6[0-6]|7|8[1246]|9[0-8])",
        introduced_by="call phone tel telephone mobile cell fax",
        check=_has_digit_count(9, 15),
        certain=True,
    ),
    PiiKind(
        Pattern(
            "local_phone",
            r"(?<![0-9+(])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
            needs=_DIGIT,
        ),
        shape=r"[.-][0-9]{4}$",
        listed=r"^\(?[2-9][0-8]",
        introduced_by="call phone tel telephone mobile cell fax",
    ),
    PiiKind(
        Pattern(
            "ssn",
            r"(?<![0-9-])[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}(?![0-9-])",
            needs=_DIGIT,
        ),
        shape="-..-",
        listed="^(?!000|666|9)....(?!00)...(?!0000)",
        introduced_by="ssn social security taxpayer",
    ),
    PiiKind(
        Pattern(
            "spelled_email",
            rf"(?i)(?<!{_LOCAL_PART}){_LOCAL_PART}++ ?[(\[]at[)\]] ?[a-z0-9-]++"
            r"(?:(?:\.| ?[(\[]dot[)\]] ?)[a-z0-9-]++)++",
            needs=r"[(\[]",
        ),
        shape=r"(?i)\(at\)|\[at\]",
        listed=_EMAIL_TLD_REGEX,
        introduced_by="email mail contact write reach",
    ),
    PiiKind(
        Pattern(
            "street",
            rf"\b[0-9]{{1,5}}(?: \p{{Lu}}\p{{Ll}}++){{1,3}} (?:{_STREET_SUFFIXES})\b",
            _DIGIT,
        ),
        shape="^[1-9]",
        listed=any_word_regex("street avenue road boulevard lane ave rd blvd") + "$",
        introduced_by="address lives live living resides ship deliver home",
    ),
    PiiKind(
        Pattern(
            "name",
            r"\p{Lu}(?<!\p{L}.)\p{Ll}++(?<!Mr|Ms|Mrs|Dr|Dear) \p{Lu}\p{Ll}++(?!\p{L})",
        ),
        shape=r"^\p{L}{3,12} \p{L}{2,15}$",
        listed="^" + any_word_regex(GIVEN_NAMES) + " ",
        introduced_by="mr mrs ms dr prof dear name named patient signed regards sincerely",
        partial=True,
    ),
)
