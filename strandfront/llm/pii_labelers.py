"""PII kinds and the labelers (labeling functions) that vote on each candidate.

Each kind has a permissive regex that generates candidates. Labelers vote true, false or null (abstain): one
validates the format, one checks gazetteers of known values, and one checks the words preceding the candidate.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    conv,
    forall,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    translate,
    when,
)

from strandfront.llm.columns import total

Labeler = Callable[[Column], Column]

# Common given names.
GIVEN_NAMES = """
    Adam Ahmed Aisha Alan Albert Alejandro Alex Alexander Ali Alice Amanda Amy Ana Andrea Andreas Andrew Angela
    Anna Anne Anthony Antoine Antonio Barbara Ben Benjamin Betty Bob Brian Camille Carlos Carmen Carol Catherine
    Charles Charlotte Chris Christian Christine Christopher Claire Claudia Daniel David Deborah Diana Diego
    Donald Edward Elena Elizabeth Emily Emma Eric Eva Fatima Felix Fernando Francisco Frank François Gabriel
    George Giulia Grace Hannah Hans Helen Henry Hiroshi Isabel Isabelle Ivan Jack Jacob Jacques James Jan Jane
    Jason Javier Jean Jennifer Jessica Johannes John Jonathan Jorge Jose Joseph Joshua José Juan Julia Julie
    Jürgen Karen Karl Kate Kevin Klaus Laura Lena Linda Lisa Louis Lucas Lucia Lucía Luis Lukas Manuel Marc Marco
    Margaret Maria Marie Mark Marta Martin Mary María Matthew Melissa Michael Michel Michelle Miguel Mohammed
    Monika Nancy Nathalie Nicolas Nicole Olga Oliver Olivia Omar Pablo Patricia Patrick Paul Pedro Peter Petra
    Philippe Pierre Priya Rachel Rahul Rebecca Richard Robert Rosa Ryan Sabine Samuel Sandra Sara Sarah Sofia
    Sophie Stefan Stephanie Stephen Steven Susan Thomas Tom Ursula Wei William Wolfgang Yuki
""".split()
# Common family names.
FAMILY_NAMES = """
    Adams Allen Anderson Bauer Becker Bernard Brown Campbell Chen Clark Davis Doe Dubois Dupont Durand Evans
    Fernandez Fernández Fischer Garcia García Gonzalez González Harris Hernandez Hoffmann Ivanov Jackson Johnson
    Jones Khan Kim Kumar Laurent Lee Lefebvre Leroy Lewis Lopez López Martin Martinez Martínez Meyer Miller
    Moore Moreau Mueller Murphy Müller Nelson Nguyen Patel Perez Pérez Roberts Robinson Rodriguez Rodríguez Rossi
    Sanchez Schmidt Schneider Schulz Silva Singh Smith Suzuki Sánchez Tanaka Taylor Thompson Torres Wagner Walker
    Wang Weber Williams Wilson Wright Zhang
""".split()
# Words indicating that a capitalised phrase names a place, organisation or work rather than a person.
NON_PERSON_WORDS = """
    Airport Avenue Bank Center City College Commons Company Corporation County Foundation Group Hospital Hotel Inc
    Institute Island Lake License Ltd Museum Park Public River Road Saint San Santa School States Station Street
    University
""".split()
# Street types.
STREET_WORDS = "Avenida Avenue Ave Blvd Boulevard Calle Court Drive Lane Place Rd Road Rue Square St Street Way".split()
# Common top-level domains, and file extensions that can be mistaken for one.
TOP_LEVEL_DOMAINS = "au br ca ch cn co com de edu es eu fr gov in info io it jp net nl org ru uk us".split()
FILE_EXTENSIONS = "css gif jpeg jpg js png svg webp".split()
# Codes of countries that use IBANs.
IBAN_COUNTRIES = (
    "AT BE CH CZ DE DK ES FI FR GB GR HU IE IT LU NL NO PL PT RO SE TR".split()
)
# Prefixes of the major card networks, and of private or reserved IP ranges.
CARD_ISSUER_PATTERN = "4|5[1-5]|2[2-7]|3[04-8]|6[025]"
RESERVED_IP_PATTERN = r"(0|10|127|255|192\.168|169\.254|172\.(1[6-9]|2[0-9]|3[01]))\."

_TITLES = "Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Mme|Monsieur|Madame|Sr|Sra|Señor|Señora"
_CAPITALISED_WORD_PATTERN = r"\p{Lu}\p{Ll}++(?:[-']?\p{Lu}\p{Ll}++)?"
_PHONE_CUES = (
    "phone|tel|telephone|telefon|téléphone|teléfono|mobile|cell|fax|call|reach|whatsapp"
)
_EMAIL_CUES = "e-?mail|mail|contact|write|reach|courriel|correo"
_NUMBER_NEGATIVE_CUES = (
    "order|invoice|isbn|serial|tracking|part|sku|ticket|version|build|release"
)


def _abstain(value: Column) -> Column:
    return lit(None).cast("boolean")


@dataclass(frozen=True)
class PiiKind:
    """A kind of PII. For a ``base`` kind a valid format is sufficient; other kinds are decided by the votes.

    ``mark`` is a cheap prefilter regex that matches within every candidate, so most texts can skip ``pattern``.
    """

    name: str
    mark: str
    pattern: str
    cues: str
    counter_cues: str = _NUMBER_NEGATIVE_CUES
    by_format: Labeler = _abstain
    by_gazetteer: Labeler = _abstain
    base: bool = False

    def by_context(self, preceding_text: Column) -> Column:
        """Vote based on cues in the last few words before a candidate, within the same sentence."""
        gap_pattern = r"\b\W{0,4}(\w+[ :#=]+){0,3}\W?\z"
        return _vote(
            preceding_text.rlike(rf"(?iu)\b({self.cues}){gap_pattern}"),
            preceding_text.rlike(rf"(?iu)\b({self.counter_cues}){gap_pattern}"),
        )


def _vote(positive: Column, negative: Column) -> Column:
    """Return true if only ``positive`` holds, false if only ``negative`` holds, and null (abstain) otherwise."""
    return when(positive != negative, positive)


def _make_pattern_labeler(
    positive_pattern: str, negative_pattern: str = "(?!)"
) -> Labeler:
    """Build a labeler that votes false on ``negative_pattern``, else true on ``positive_pattern``, else abstains."""
    return lambda value: when(value.rlike(negative_pattern), False).when(
        value.rlike(positive_pattern), True
    )


def _regex_alternation(words: list[str]) -> str:
    return f"(?:{'|'.join(words)})"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: octet.rlike("^0*+(1?[0-9]{0,2}|2[0-4][0-9]|25[0-5])$"),
    )


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    checksum = total(transform(split(reverse(_extract_digits(value)), ""), luhn_term))
    return length(_extract_digits(value)).between(13, 19) & (checksum % 10 == 0)


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


def _is_iban(value: Column) -> Column:
    def mod97_step(remainder: Column, char: Column) -> Column:
        return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

    rotated = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)$", "$2$1")
    return aggregate(split(rotated, ""), lit(0), mod97_step) == 1


# The base patterns use lookbehinds and possessive quantifiers. These do not change the matches, but keep
# matching time linear and stack depth constant on very long inputs.
PII_KINDS = (
    PiiKind(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _EMAIL_CUES,
        "src|url|import|install",
        by_format=lambda value: lit(True),
        by_gazetteer=_make_pattern_labeler(
            rf"(?i)\.{_regex_alternation(TOP_LEVEL_DOMAINS)}$",
            rf"(?i)\.({_regex_alternation(FILE_EXTENSIONS)}|[0-9]+)$",
        ),
        base=True,
    ),
    PiiKind(
        "ip",
        "[0-9]",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        "ip|address|host|client|server|login|logged|connected",
        by_format=_is_ipv4_address,
        by_gazetteer=_make_pattern_labeler("(?!)", f"^{RESERVED_IP_PATTERN}"),
        base=True,
    ),
    PiiKind(
        "card",
        "[0-9]",
        r"[0-9](?:[ -]?[0-9]){12,}+",
        "card|visa|mastercard|amex|credit|debit|kreditkarte|carte|tarjeta",
        by_format=_is_card,
        by_gazetteer=lambda value: value.rlike(f"^({CARD_ISSUER_PATTERN})"),
        base=True,
    ),
    PiiKind(
        "phone",
        "[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _PHONE_CUES,
        by_format=_is_phone,
        by_gazetteer=_make_pattern_labeler(
            r"^\+(1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])", r"^\+0"
        ),
        base=True,
    ),
    PiiKind(
        "telephone",
        "[0-9]",
        r"(?=[(0-9])(?<![\w+.-])(?<![0-9)] )"
        r"(?:(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}|0[0-9]{1,4}(?:[ /.-][0-9]{2,8}){1,4})"
        r"(?![ .-]?[0-9])",
        _PHONE_CUES,
        by_format=lambda value: _vote(
            value.rlike(r"^\(|^...([.-])...\1....$"), ~_is_phone(value)
        ),
    ),
    PiiKind(
        "ssn",
        "[0-9]",
        r"(?=[0-9])(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        "ssn|social security|taxpayer",
        by_format=lambda value: ~value.rlike("^(000|666|9)|-00-|0000$"),
    ),
    PiiKind(
        "iban",
        "[0-9]",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        "iban|account|konto|compte|cuenta|transfer",
        by_format=_is_iban,
        by_gazetteer=_make_pattern_labeler(f"^{_regex_alternation(IBAN_COUNTRIES)}"),
    ),
    PiiKind(
        "birthdate",
        "[0-9]",
        r"(?=[0-9])(?<![\w./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})\b",
        "born|birth|birthday|dob|geboren|née?|naci(do|da|ó)",
        "published|updated|posted|released|due|since|until",
    ),
    PiiKind(
        "address",
        "[0-9]",
        rf"(?=[0-9])(?<![\w.,-])[0-9]{{1,5}}(?: {_CAPITALISED_WORD_PATTERN}){{2,4}}",
        "address|lives?|living|resides?|moved|ship|deliver(ed)?|adresse|dirección",
        by_gazetteer=lambda value: value.rlike(
            rf" {_regex_alternation(STREET_WORDS)}$|^[0-9]+ (Avenida|Calle|Rue) "
        ),
    ),
    PiiKind(
        "mailbox",
        r"[\[({]",
        r"(?<![\w.+-])[\w.+-]++ ?[\[({](?i:at)[\])}] ?[\w-]++(?:(?:\.| ?[\[({](?i:dot)[\])}] ?)[\w-]++)++",
        _EMAIL_CUES,
        by_format=_make_pattern_labeler(r"(?i)\Wdot\W"),
        by_gazetteer=_make_pattern_labeler(
            rf"(?i)\W{_regex_alternation(TOP_LEVEL_DOMAINS)}$"
        ),
    ),
    PiiKind(
        "name",
        "",
        rf"(?=\p{{Lu}})(?<![\p{{L}}0-9])(?={_CAPITALISED_WORD_PATTERN} \p{{Lu}})(?!(?:{_TITLES}|Dear) )"
        rf"(?:(?={_regex_alternation(GIVEN_NAMES)} )|(?!\S+ {_regex_alternation(GIVEN_NAMES)} \p{{Lu}}))"
        rf"{_CAPITALISED_WORD_PATTERN}(?: \p{{Lu}}\.)?(?: {_CAPITALISED_WORD_PATTERN}){{1,2}}",
        f"{_TITLES}|name|named|dear|contact|signed|regards|sincerely|patient|heiße|appelle|llamo",
        by_format=_make_pattern_labeler(r" \p{Lu}\. ", r"^(\S+) \1( |$)"),
        by_gazetteer=_make_pattern_labeler(
            rf"^{_regex_alternation(GIVEN_NAMES)} | {_regex_alternation(FAMILY_NAMES)}$",
            rf"\b{_regex_alternation(NON_PERSON_WORDS)}\b",
        ),
    ),
)
