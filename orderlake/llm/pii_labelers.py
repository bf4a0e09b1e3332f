"""PII candidate patterns and the weak-supervision labeling functions that vote on each candidate span.

Each labeler either votes for a fixed label or abstains. Labelers use a regex on the span, a gazetteer, or the
surrounding context. Patterns use Java regex syntax. Possessive quantifiers and anchoring at the start of a
character run prevent catastrophic backtracking and unbounded recursion.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# A predicate on a span struct with ``value``, ``before`` and ``after`` fields.
Test = Callable[[Column], Column]

# Gazetteers: common given names and surnames in English, German, French and Spanish.
GIVEN_NAMES = """
    alice andreas anna antonio barbara bob carlos carmen charles claire daniel david elizabeth emily emma francisco
    george hans helen isabel james jane javier jean jennifer jessica john jose joseph juan julia karen klaus laura
    linda lucia luis manuel margaret maria marie mary michael nicolas olivia patricia paul peter pierre richard robert
    sabine sarah sophie stefan susan thomas ursula william wolfgang
"""
SURNAMES = """
    anderson becker bernard brown clark davis doe dubois dupont durand fernandez fischer garcia garcía gonzalez harris
    hernandez hoffmann jackson johnson jones laurent lee lefebvre lewis lopez martin martinez meyer miller moore moreau
    müller perez robinson rodriguez sanchez schmidt schneider schulz smith taylor thompson wagner walker weber williams
    wilson
"""
# Titles that precede a name, and capitalised words that indicate a phrase is not a person's name.
TITLES = "dear dr frau herr madame miss mme monsieur mr mrs ms prof señor señora sincerely sr sra"
NAME_STOPWORDS = "and avenue city company general inc license new north of public road south states street the university"
STREET_TYPES = (
    "ave avenue blvd boulevard court drive lane place rd road square st street way"
)
EMAIL_TLDS = "com de edu es fr gov info io net org uk"

# Issuer prefixes of the major card networks, selected country calling codes, and well-known access key prefixes.
CARD_ISSUERS = "2[2-7]|3[0-8]|4|5[1-5]|6011|62|65"
CALLING_CODES = "1|3[1-49]|4[13-9]|5[2-7]|61|7|8[126]|91"
KEY_PREFIXES = "AKIA|AIza|gh[pousr]_|[ps]k[_-]|xox[abp]-"


@dataclass(frozen=True, eq=False)
class PiiDetector:
    """The candidate pattern for one PII type, with its positive and negative labelers.

    ``clue`` is a cheap prefilter pattern that matches every text containing a candidate. A candidate that
    satisfies ``certain`` is treated as PII regardless of the votes.
    """

    kind: str
    clue: str
    pattern: str
    supporters: Mapping[str, Test]
    objectors: Mapping[str, Test]
    certain: Test | None = None


def _any_of(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _matches_pattern(pattern: str) -> Test:
    return lambda span: span["value"].rlike(pattern)


def _contains_word(words: str) -> Test:
    return _matches_pattern(rf"(?iu)(?<!\p{{L}}){_any_of(words)}(?!\p{{L}})")


def _preceded_by(words: str, max_words_between: int = 2) -> Test:
    pattern = rf"(?iu)(?<!\p{{L}}){_any_of(words)}(?:\P{{L}}++\p{{L}}++){{0,{max_words_between}}}\P{{L}}*+\z"
    return lambda span: span["before"].rlike(pattern)


def _negate(predicate: Test) -> Test:
    return lambda span: ~predicate(span)


def _is_inside_word(span: Column) -> Column:
    return span["before"].rlike(r"[\p{L}\p{N}]\z") | span["after"].rlike(
        r"^[\p{L}\p{N}]"
    )


def _extract_digits(span: Column) -> Column:
    return F.regexp_replace(span["value"], "[^0-9]", "")


def _is_ip_address(span: Column) -> Column:
    return span["value"].rlike(
        r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])?(?:\.|\z)){4}\z"
    )


def _is_card_number(span: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        value = digit.cast("INT")
        return (
            F.when(index % 2 == 0, value)
            .when(value < 5, 2 * value)
            .otherwise(2 * value - 9)
        )

    terms = F.transform(F.split(F.reverse(_extract_digits(span)), ""), luhn_term)
    return F.length(_extract_digits(span)).between(14, 19) & (
        F.aggregate(terms, F.lit(0), lambda a, b: a + b) % 10 == 0
    )


def _is_international_phone(span: Column) -> Column:
    return span["value"].startswith("+") & F.length(_extract_digits(span)).between(
        10, 15
    )


def _is_iban(span: Column) -> Column:
    def update_mod97(remainder: Column, char: Column) -> Column:
        value = F.conv(char, 36, 10).cast("INT")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.regexp_replace(
        F.replace(span["value"], F.lit(" ")), "^(....)(.*)", "$2$1"
    )
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_mod97) == 1


_DIGIT = "[0-9]"
_LOCAL_PART = "[A-Za-z0-9._%+-]"
_SPELLED_AT = r"[\[(](?i:at)[\])]"
_SPELLED_DOT = r"(?: ?[\[(](?i:dot)[\])] ?|\.)"
_CAPITALISED = r"\p{Lu}\p{Ll}++"
_NO_TITLE = f"(?!(?iu:{_any_of(TITLES)}) )"

_EMAIL_LABELERS = {
    "gazetteer: mail domain": _matches_pattern(rf"(?i)\b{_any_of(EMAIL_TLDS)}\z"),
    "context: mail word": _preceded_by(
        "contact correo courriel email mail mailto write"
    ),
}
_NEGATIVE_NUMBER_LABELERS = {
    "context: serial word": _preceded_by(
        "build invoice isbn order release serial sku tracking version", 1
    ),
    "context: inside a word": _is_inside_word,
}

DETECTORS = (
    PiiDetector(
        "email",
        "@",
        rf"(?:\G|(?<!{_LOCAL_PART})){_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        {
            "regex: lettered ending": _matches_pattern(r"\.[A-Za-z]{2,}+\z"),
            **_EMAIL_LABELERS,
        },
        {"regex: file name": _matches_pattern(r"\.(?:gif|jpe?g|png|svg)\z")},
        certain=lambda span: F.lit(True),
    ),
    PiiDetector(
        "ip",
        _DIGIT,
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        {
            "regex: octets": _is_ip_address,
            "context: network word": _preceded_by("address client host ip server"),
        },
        {"regex: large part": _negate(_is_ip_address), **_NEGATIVE_NUMBER_LABELERS},
        certain=_is_ip_address,
    ),
    PiiDetector(
        "card",
        _DIGIT,
        r"[0-9](?:[ -]?[0-9]){11,}+",
        {
            "regex: check digit": _is_card_number,
            "gazetteer: issuer": _matches_pattern(f"^(?:{CARD_ISSUERS})"),
            "context: card word": _preceded_by(
                "amex card carte karte mastercard tarjeta visa"
            ),
        },
        {
            "regex: wrong check digit": _negate(_is_card_number),
            **_NEGATIVE_NUMBER_LABELERS,
        },
        certain=_is_card_number,
    ),
    PiiDetector(
        "phone",
        _DIGIT,
        r"\+[0-9][ ().0-9-]+[0-9]|(?<![0-9][.-]?)(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![.-]?[0-9])",
        {
            "regex: dialling form": lambda span: _is_international_phone(span)
            | span["value"].rlike(r"^\(|^\d+-\d+-"),
            "gazetteer: calling code": _matches_pattern(
                rf"^\+(?:{CALLING_CODES})|^\(?[2-9]"
            ),
            "context: phone word": _preceded_by(
                "call cell dial fax mobile phone tel telefon teléfono téléphone"
            ),
        },
        {
            "regex: wrong length": lambda span: ~F.length(
                _extract_digits(span)
            ).between(10, 15),
            **_NEGATIVE_NUMBER_LABELERS,
        },
        certain=_is_international_phone,
    ),
    PiiDetector(
        "email",
        _SPELLED_AT,
        rf"(?<!{_LOCAL_PART}){_LOCAL_PART}++ ?{_SPELLED_AT} ?[A-Za-z0-9-]++(?:{_SPELLED_DOT}[A-Za-z0-9-]++)++",
        {
            "regex: lettered ending": _matches_pattern(r"\b[A-Za-z]{2,6}\z"),
            **_EMAIL_LABELERS,
        },
        {},
    ),
    PiiDetector(
        "national_id",
        _DIGIT,
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        {
            "regex: issued range": _matches_pattern(
                r"^(?!000|666|9)...-(?!00)..-(?!0000)"
            ),
            "context: identity word": _preceded_by("id security ssn taxpayer"),
        },
        _NEGATIVE_NUMBER_LABELERS,
    ),
    PiiDetector(
        "iban",
        _DIGIT,
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b",
        {
            "regex: check digits": _is_iban,
            "context: bank word": _preceded_by("account bank compte cuenta iban konto"),
        },
        {"regex: wrong check digits": _negate(_is_iban)},
    ),
    PiiDetector(
        "secret",
        _DIGIT,
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{12,}+",
        {
            "gazetteer: key prefix": _matches_pattern(f"^(?:{KEY_PREFIXES})"),
            "context: secret word": _preceded_by(
                "apikey bearer key passwd password secret token", 1
            ),
            "context: assigned": lambda span: span["before"].rlike(r"""[=:] ?["']\z"""),
        },
        {
            "context: digest word": _preceded_by(
                "checksum commit digest etag hash md sha uuid", 1
            )
        },
    ),
    PiiDetector(
        "birth_date",
        _DIGIT,
        r"(?<![0-9./-])(?:[12][0-9]{3}-[01][0-9]-[0-3][0-9]|[0-3]?[0-9][./][0-3]?[0-9][./][12][0-9]{3})(?![0-9])",
        {
            "context: birth word": _preceded_by(
                "birth birthday born dob geboren nacida nacido née"
            )
        },
        {"context: publishing word": _preceded_by("posted published released updated")},
    ),
    PiiDetector(
        "address",
        _DIGIT,
        rf"(?<![\w.-])[0-9]{{1,5}}(?: {_CAPITALISED}){{2,4}}+",
        {
            "gazetteer: street type": _contains_word(STREET_TYPES),
            "context: address word": _preceded_by("address lives living resides ship"),
        },
        {"regex: repeated word": _matches_pattern(r"( \p{L}++)\1(?!\p{L})")},
    ),
    PiiDetector(
        "name",
        " ",
        rf"(?={_CAPITALISED} \p{{Lu}})(?<!\p{{L}}){_NO_TITLE}{_CAPITALISED}(?: {_CAPITALISED}){{1,2}}+",
        {
            "gazetteer: given name": _contains_word(GIVEN_NAMES),
            "gazetteer: surname": _contains_word(SURNAMES),
            "context: title": _preceded_by(rf"{TITLES} name\sis name:", 0),
        },
        {
            "gazetteer: common word": _contains_word(NAME_STOPWORDS),
            "regex: repeated word": _matches_pattern(r"^(\p{L}++) \1(?!\p{L})"),
            "context: headline": lambda span: span["after"].rlike(r"^ (?:\p{Lu}|\z)")
            | (span["before"] == " "),
        },
    ),
)

# Span features that the final classifier uses in addition to the labeler votes.
SHAPE_FEATURES: Mapping[str, Test] = {
    "long": lambda span: F.length(span["value"]) > 16,
    "spaced": lambda span: span["value"].contains(" "),
    "after a colon": lambda span: span["before"].rlike(r": ?\z"),
    "ends a clause": lambda span: span["after"].rlike(r"^[,.;\n]"),
}
