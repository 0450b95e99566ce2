"""PII kind definitions: candidate patterns and the labelers that vote on each candidate.

The patterns are written so that Java matches them in linear time and without recursion.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventweir.functions.columns import let

LABELERS = ("rule", "layout", "known_term", "harmless_term", "cue", "counter_cue")


def _any_of(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


# Gazetteers: common given and family names, words that indicate a non-person name, and street types.
_GIVEN_NAMES = _any_of(
    "Ahmed Alice Ana Andrea Anna Antonio Barbara Bob Carlos Carmen Charles Claire Daniel David "
    "Elizabeth Emily Emma Fatima Hans James Jane Jean Jennifer Jessica John José Joseph Juan Julia "
    "Karen Klaus Laura Linda Lisa Luis Maria Marie Mark Mary María Michael Mohammed Olivia "
    "Patricia Paul Peter Pierre Priya Richard Robert Sarah Sophie Susan Thomas Wei William"
)
_FAMILY_NAMES = _any_of(
    "Anderson Bernard Brown Chen Davis Doe Dubois Dupont Fernández Fischer Garcia García González "
    "Johnson Jones Khan Kim Kumar Lee López Martin Martínez Meyer Miller Müller Nguyen Patel "
    "Rodriguez Schmidt Schneider Singh Smith Taylor Wang Weber Williams Wilson Zhang"
)
_IMPERSONAL_WORDS = _any_of(
    "Airport Avenue Bank City College Commons Company Foundation Hospital Inc Institute License "
    "Ltd Museum Public Road School Software States Street University"
)
_STREET_TYPES = _any_of(
    "Avenue Ave Boulevard Blvd Court Drive Lane Place Road Rd Street St Way"
)
_TITLES = (
    "Dear Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra"
)

# Context words indicating that the following number or name does not identify a person.
_COUNTER_CUES = (
    "build invoice isbn item model order product release serial sku ticket version"
)

_NEVER_MATCH = r"\A(?!)"
_CAPITALISED = r"\p{Lu}\p{Ll}{1,24}+"


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII.

    `pattern` finds candidates, and `needs` is a cheaper prefilter regex that every candidate
    matches. Candidates that pass the optional validation `rule` are base spans. The `layout`,
    `known` and `harmless` regexes are matched against the candidate, and the keywords in `cues`
    against the text immediately before it.
    """

    name: str
    pattern: str
    needs: str
    rule: Callable[[Column], Column] | None = None
    layout: str = _NEVER_MATCH
    known: str = _NEVER_MATCH
    harmless: str = _NEVER_MATCH
    cues: str = _NEVER_MATCH

    def votes(self, match: Column) -> Column:
        """Return an array of votes in `LABELERS` order: 1 (positive), -1 (negative) or 0 (abstain)."""
        value, context = match["value"], match["before"]

        def vote(condition: Column, label: int) -> Column:
            return F.when(condition, label).otherwise(0)

        def is_preceded_by(words: str) -> Column:
            return context.rlike(rf"(?iU)\b{_any_of(words)}\b(?:\W+\w+){{0,2}}\W*$")

        return F.array(
            F.when(self.rule(value), 1).otherwise(-1) if self.rule else F.lit(0),
            vote(value.rlike(rf"\A(?:{self.layout})\z"), 1),
            vote(value.rlike(self.known), 1),
            vote(value.rlike(self.harmless), -1),
            vote(is_preceded_by(self.cues), 1),
            vote(is_preceded_by(_COUNTER_CUES), -1),
        )


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _has_valid_octets(value: Column) -> Column:
    return value.rlike(r"\A(?:0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})(?:\.|\z)){4}\z")


def _passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    def is_valid(digits: Column) -> Column:
        terms = F.transform(F.split(F.reverse(digits), ""), weight_digit)
        checksum = F.aggregate(terms, F.lit(0), lambda a, b: a + b)
        return F.when(F.length(digits).between(12, 19), checksum % 10 == 0).otherwise(
            False
        )

    return let(_extract_digits(value), is_valid)


PII_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        rule=lambda value: F.lit(True),
        layout=r"[A-Za-z0-9][^@]{0,63}@.{1,250}\.[A-Za-z]{2,24}",
        known=rf"(?i)@{_any_of('aol gmail gmx hotmail icloud mail outlook proton yahoo')}",
        harmless=rf"(?i)\A{_any_of('admin git info no-?reply postmaster sales support')}@",
        cues="contact correo courriel e-?mail mail mailto reach write",
    ),
    PiiKind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        needs="[0-9]",
        rule=_has_valid_octets,
        layout=r"[1-9][0-9]{1,2}(?:\.(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})){3}",
        harmless=r"\A(?:0|127|255)\.",
        cues="address client host ip login server",
    ),
    PiiKind(
        "card",
        r"[0-9](?:[ -]?[0-9]){11,}+",
        needs="[0-9]",
        rule=_passes_luhn,
        layout=r"[0-9]{4}([ -])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})",
        known=r"\A(?:3[47]|4|5[1-5]|6011|65).{12,18}\z",
        cues="amex card carte credit debit karte kreditkarte mastercard tarjeta visa",
    ),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        needs="[0-9]",
        rule=lambda value: F.length(_extract_digits(value)).between(9, 15),
        layout=r"\+[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?(?:[ .-][0-9]{2,8}){2,4}",
        known=r"\A\+(?:1|33|34|44|49|61|81|86|91).{8,18}\z",
        cues="call cell fax mobile phone tel telefon teléfono téléphone",
    ),
    PiiKind(
        "local_phone",
        r"[(0-9](?<![\w+(.-].)(?<![0-9)] .)(?:[0-9]{2,4}\) ?|[0-9]{2,3}[ .-])"
        r"[0-9]{3,4}[ .-][0-9]{4}(?![ .-]?[0-9])",
        needs="[0-9]",
        layout=r"\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}|[0-9]{3}([.-])[0-9]{3}\1[0-9]{4}",
        harmless=r"\A\(?8(?:00|33|44|55|66|77|88)\b",
        cues="call cell fax mobile phone tel telefon teléfono téléphone",
    ),
    PiiKind(
        "spelled_email",
        r"(?i)(?<![\w.+-])[\w.+-]{1,64}+ ?[\[(]at[\])] ?[\w-]{1,63}+"
        r"(?:(?: ?[\[(]dot[\])] ?| dot |\.)[\w-]{1,63}+){1,6}",
        needs=r"[\[(](?i:at)[\])]",
        layout=r"(?i).+dot.+",
        known=rf"(?i)\b{_any_of('com de edu es fr net org uk')}\z",
        cues="contact correo courriel e-?mail mail reach write",
    ),
    PiiKind(
        "national_id",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        needs="[0-9]",
        layout=r"(?!000|666|9).{3}-(?!00).{2}-(?!0000).{4}",
        cues="security ssn tax taxpayer",
    ),
    PiiKind(
        "birth_date",
        r"[0-9](?<!\w.)(?:[0-9]{3}-[0-9]{2}-[0-9]{2}|[0-9]?[./][0-9]{1,2}[./][0-9]{4})(?!\w)",
        needs="[0-9]",
        cues="birth birthday born dob geboren nacida nacido né née",
    ),
    PiiKind(
        "address",
        rf"[0-9](?<!\w.)[0-9]{{0,4}}(?: {_CAPITALISED}){{1,3}} {_STREET_TYPES}\b",
        needs="[0-9]",
        known=rf" {_STREET_TYPES}\z",
        cues="address home lives resides ship",
    ),
    PiiKind(
        "name",
        rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}{{1,24}}+(?= \p{{Lu}})"
        rf"(?<!\b{_any_of(f'{_TITLES} Ask Call Contact Hello Hi The')})"
        rf"(?: {_CAPITALISED}(?!\p{{L}})){{1,2}}",
        needs="",
        layout=rf"(?:\S+ )?{_GIVEN_NAMES} .+",
        known=rf" {_FAMILY_NAMES}\z",
        harmless=rf"\b{_IMPERSONAL_WORDS}\b",
        cues=f"{_TITLES} name patient regards signed sincerely",
    ),
)
